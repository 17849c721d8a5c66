"""Hand-built polls for the lifecycle, tombstone, stage-event and cap rules.

All pods, applications and stages below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.operators import api_changes as api
from tidewater.operators import feed as feed_ops
from tidewater.operators import metrics
from tidewater.operators import pod_changes as pods_ops
from tidewater.operators import sales as ops
from tidewater.operators import snapshots as snap
from tidewater.sources.object_store import object_store_conf
from tidewater.sources.polls import API_POLL_SCHEMA, POD_POLL_SCHEMA

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def pod(name, phase, labels=None, containers=None):
    status = {"phase": phase}
    if containers is not None:
        status["containerStatuses"] = containers
    return {"metadata": {"name": name, "labels": labels or {}}, "status": status}


EXEC = {"spark-role": "executor", "spark-app-selector": "app-1", "spark-exec-id": "1"}
DRIVER = {"spark-role": "driver", "spark-app-selector": "app-1"}


def pod_polls(spark, polls):
    """polls: (poll_id, seconds after T0, ok, [pods] or None)."""
    rows = []
    for pid, secs, ok, items in polls:
        ts = T0 + dt.timedelta(seconds=secs)
        payload = json.dumps({"items": items}) if ok else "error: timed out"
        rows.append(("ns", pid, ts, ts, ok, payload))
    return spark.createDataFrame(rows, POD_POLL_SCHEMA)


def lifecycle(spark, polls):
    raw = pod_polls(spark, polls)
    numbered = pods_ops.numbered_polls(raw)
    lst = pods_ops.listings(raw, numbered)
    ev = pods_ops.lifecycle_events(lst, numbered).orderBy("event_seq").collect()
    return [(e.poll_id, e.kind, e.cause) for e in ev], pods_ops.pod_state(lst, numbered)


def test_executor_pending_running_succeeded_missing(spark):
    e = "exec-1"
    events, _ = lifecycle(spark, [(1, 0, True, [pod(e, "Pending", EXEC)]),
                                  (2, 1, True, [pod(e, "Running", EXEC)]),
                                  (3, 2, True, [pod(e, "Running", EXEC)]),
                                  (4, 3, True, [pod(e, "Succeeded", EXEC)]),
                                  (5, 4, True, [])])
    assert events == [(1, "creating", "phase"), (2, "started", "phase"),
                      (4, "destroyed", "phase"), (5, "destroyed", "missing")]


def test_return_after_gap_and_failed_poll(spark):
    d = "drv"
    events, _ = lifecycle(spark, [(1, 0, True, [pod(d, "Running", DRIVER)]),
                                  (2, 1, True, []),
                                  (3, 2, True, [pod(d, "Running", DRIVER)])])
    assert events == [(1, "started", "phase"), (2, "destroyed", "missing"), (3, "started", "phase")]
    events, _ = lifecycle(spark, [(1, 0, True, [pod(d, "Running", DRIVER)]),
                                  (2, 1, False, None),
                                  (3, 2, True, [pod(d, "Running", DRIVER)])])
    assert events == [(1, "started", "phase")]


def test_tombstone_kept_at_five_seconds_dropped_after(spark):
    base = [(1, 0, True, [pod("p", "Running", EXEC), pod("q", "Running")]),
            (2, 10, True, [pod("q", "Running")])]
    _, state = lifecycle(spark, base + [(3, 15, True, [pod("q", "Running")])])
    got = {r.name: r.status for r in state.collect()}
    assert got == {"p": "removing", "q": "Running"}
    _, state = lifecycle(spark, base + [(3, 16, True, [pod("q", "Running")])])
    assert {r.name for r in state.collect()} == {"q"}


def test_role_and_readiness_rules(spark):
    items = [pod("a", "Running", {"spark-role": "executor", "app": "minio"}, [{"ready": True}]),
             pod("spark-operator-x", "Running", {}, []),
             pod("c", "Running", {"app": "minio", "role": "driver"}, [{"ready": True}, {}]),
             {"metadata": {}, "status": {}}]
    snaps = snap.pod_role_readiness(snap.pod_snapshots(pod_polls(spark, [(1, 0, True, items)])))
    got = {r.pos: (r.name, r.role, r.ready) for r in snaps.collect()}
    assert got == {0: ("a", "executor", True), 1: ("spark-operator-x", "operator", False),
                   2: ("c", "minio", False), 3: ("unknown", "unknown", False)}


def api_polls(spark, polls):
    """polls: (poll_id, seconds, stages list or None, jobs list or None)."""
    rows = []
    for pid, secs, stages, jobs in polls:
        ts = T0 + dt.timedelta(seconds=secs)
        rows.append(("ns", pid, ts, ts, True, json.dumps([{"id": "app-1"}]),
                     None if jobs is None else json.dumps(jobs),
                     None if stages is None else json.dumps(stages), "[]"))
    return spark.createDataFrame(rows, API_POLL_SCHEMA)


def stage(i, status, shuffle, name=None):
    s = {"stageId": i, "attemptId": 0, "status": status, "shuffleWriteBytes": shuffle}
    if name is not None:
        s["name"] = name
    return s


def test_shuffle_onset_and_completion_rules(spark):
    polls = [(1, 0, [stage(1, "ACTIVE", 0), stage(2, "ACTIVE", 9), stage(3, "COMPLETE", 0, "count")], None),
             (2, 1, [stage(1, "ACTIVE", 9), stage(2, "ACTIVE", 9), stage(3, "COMPLETE", 0, "count")], None),
             (3, 2, None, None),   # a failed stage fetch is not an observation
             (4, 3, [stage(1, "COMPLETE", 9)], None)]
    ev = api.app_events(snap.parse_api_polls(api_polls(spark, polls))).orderBy("event_seq").collect()
    assert [(e.poll_id, e.type, e.message) for e in ev] == [
        (1, "spark", "[OK] Connected to Spark Driver API"),
        (1, "stage", "[OK] Stage 3 completed (count)"),
        (2, "shuffle", "[SHUFFLE] Stage 1 triggered — data exchange between executors"),
        (4, "stage", "[OK] Stage 1 completed (Stage 1)")]


def test_caps_jobs_and_recent_events(spark):
    jobs = [{"jobId": i, "status": "RUNNING"} for i in range(21)]
    rows = snap.job_snapshots(snap.parse_api_polls(api_polls(spark, [(1, 0, None, jobs)]))).collect()
    assert sorted(r.job_id for r in rows) == list(range(20))
    feed = spark.createDataFrame([("ns", i, T0, "00:00:00", "pod", f"m{i}") for i in range(1, 52)],
                                 "scope string, event_seq long, ts timestamp, time string, type string, "
                                 "message string")
    recent = feed_ops.recent_events(feed, 50).collect()
    assert len(recent) == 50 and min(r.event_seq for r in recent) == 2
    assert [r.event_seq for r in feed_ops.events_since(feed, 50).collect()] == [51]


def test_row_count(spark):
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    assert ops.row_count(df).first().n_rows == 10


def test_object_store_settings_from_environment():
    # Made-up credentials for the test.
    conf = object_store_conf("http://minio:9000", path_style=True, tls=False,
                             environ={"AWS_ACCESS_KEY_ID": "key-id", "AWS_SECRET_ACCESS_KEY": "secret"})
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://minio:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "key-id"
    assert "spark.hadoop.fs.s3a.access.key" not in object_store_conf("http://x", environ={})


def test_one_mistyped_field_leaves_the_rest_of_a_listing(spark):
    raw = pod_polls(spark, [(1, 0, True, [pod("a", "Running", EXEC, [{"name": "m", "ready": "yes"}]),
                                          pod("b", "Running", EXEC, [{"name": "m", "ready": True}])])])
    rows = snap.pod_snapshots(raw).orderBy("pos").collect()
    assert [(r.name, r.containers, r.ready) for r in rows] == [("a", 1, False), ("b", 1, True)]


def test_app_overview_keeps_every_scope_and_the_last_lists(spark):
    ts = T0
    apps, jobs = '[{"id":"app-1"}]', '[{"jobId":1,"status":"RUNNING"},{"jobId":0,"status":"SUCCEEDED"}]'
    stages = '[{"stageId":0,"attemptId":0,"status":"ACTIVE"}]'
    polls = spark.createDataFrame(
        [{"scope": scope, "poll_id": n, "poll_ts": ts, "landed_ts": ts, "driver_found": found, "applications": a,
          "jobs": j, "stages": s, "executors": None}
         for scope, n, found, a, j, s in [("ns", 1, True, apps, jobs, stages), ("ns", 2, True, apps, None, stages),
                                          ("api-only", 3, True, apps, jobs, None), ("api-only", 4, False, None, None, None)]],
        API_POLL_SCHEMA)
    minio = pod("minio-0", "Running", {"app": "minio"})
    raw = pod_polls(spark, [(1, 0, True, [pod("driver-1", "Running", DRIVER), minio])]).union(
        pod_polls(spark, [(2, 0, True, [])]).withColumn("scope", F.lit("empty")))
    numbered = pods_ops.numbered_polls(raw)
    state = pods_ops.pod_state_with_entry(pods_ops.listings(raw, numbered), numbered)
    parsed = snap.parse_api_polls(polls)
    found = metrics.app_overview(state, raw, parsed, snap.job_snapshots(parsed), snap.stage_snapshots(parsed))
    assert {tuple(row) for row in found.collect()} == {
        ("ns", "driver-1", "Running", True, True, "spark active", "app-1", 2, 1),
        ("api-only", None, None, False, False, "idle", "app-1", 2, 0),
        ("empty", None, None, False, False, "idle", None, 0, 0)}
