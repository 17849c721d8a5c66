"""Snapshot, metric and pod-history reports against direct re-statements of their rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import brute
from tidewater.functions.bytes import byte_label
from tidewater.operators import metrics
from tidewater.plans import telemetry_reports as t

WHICH = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=WHICH)
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, brute.load(f"{d}/pod_polls.parquet"), brute.load(f"{d}/api_polls.parquet")


def _arr(text):
    return brute._arr(text)


def connected_polls(api):
    out = []
    for r in api:
        apps = _arr(r["applications"])
        if r["driver_found"] and apps:
            out.append((r, apps[0].get("id")))
    return out


def exp_executors(api):
    rows = []
    for r, app in connected_polls(api):
        ex = _arr(r["executors"])
        if ex is None:
            continue
        for pos, e in enumerate(ex):
            if e.get("id") is None:
                continue
            g = lambda k: e.get(k) or 0
            rows.append(dict(scope=r["scope"], poll_id=r["poll_id"], poll_ts=r["poll_ts"], app_id=app,
                             pos=pos, executor_id=str(e["id"]), is_active=bool(e.get("isActive") or False),
                             total_tasks=g("totalTasks"), active_tasks=g("activeTasks"),
                             completed_tasks=g("completedTasks"), total_shuffle_read=g("totalShuffleRead"),
                             total_shuffle_write=g("totalShuffleWrite"), total_input_bytes=g("totalInputBytes"),
                             total_output_bytes=g("totalOutputBytes"), memory_used=g("memoryUsed"),
                             max_memory=g("maxMemory")))
    return rows


def _cmp(got_df, expected, cols):
    got = sorted(tuple(_n(r[c]) for c in cols) for r in got_df.collect())
    exp = sorted(tuple(_n(e[c]) for c in cols) for e in expected)
    assert got == exp


def _n(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def test_executor_snapshots(spark, tables):
    d, _, api = tables
    exp = exp_executors(api)
    _cmp(t.executor_snapshots(spark, d), exp, list(exp[0]) if exp else ["poll_id"])


def test_job_and_stage_snapshots(spark, tables):
    d, _, api = tables
    jobs, stages = [], []
    for r, app in connected_polls(api):
        for pos, j in enumerate((_arr(r["jobs"]) or [])[:20] if _arr(r["jobs"]) is not None else []):
            if j.get("jobId") is None or j.get("status") is None:
                continue
            jobs.append(dict(poll_id=r["poll_id"], app_id=app, pos=pos, job_id=j["jobId"], status=j["status"],
                             num_tasks=j.get("numTasks") or 0, num_completed_tasks=j.get("numCompletedTasks") or 0,
                             stage_ids=j.get("stageIds") or []))
        st = _arr(r["stages"])
        for pos, s in enumerate((st or [])[:20]):
            if s.get("stageId") is None or s.get("status") is None:
                continue
            stages.append(dict(poll_id=r["poll_id"], pos=pos, stage_id=s["stageId"], attempt_id=s.get("attemptId") or 0,
                               name=s.get("name") or "", status=s["status"],
                               num_complete_tasks=s.get("numCompleteTasks") or 0,
                               shuffle_write_bytes=s.get("shuffleWriteBytes") or 0))
    _cmp(t.job_snapshots(spark, d), jobs, list(jobs[0]))
    _cmp(t.stage_snapshots(spark, d), stages, list(stages[0]))


def test_metrics(spark, tables):
    d, _, api = tables
    ex = exp_executors(api)
    # task progress
    prog = [dict(poll_id=e["poll_id"], executor_id=e["executor_id"],
                 progress=e["completed_tasks"] / e["total_tasks"],
                 label=f"{e['completed_tasks']}/{e['total_tasks']}") for e in ex if e["total_tasks"] > 0]
    _cmp(t.task_progress(spark, d), prog, ["poll_id", "executor_id", "progress", "label"])
    # io deltas
    last, deltas = {}, []
    for e in sorted((e for e in ex if e["executor_id"] != "driver"), key=lambda e: e["poll_id"]):
        k = (e["scope"], e["app_id"], e["executor_id"])
        p = last.get(k, {"total_input_bytes": 0, "total_output_bytes": 0, "total_shuffle_write": 0})
        di, do, ds = (e["total_input_bytes"] - p["total_input_bytes"], e["total_output_bytes"] - p["total_output_bytes"],
                      e["total_shuffle_write"] - p["total_shuffle_write"])
        deltas.append(dict(poll_id=e["poll_id"], executor_id=e["executor_id"], input_delta=di, output_delta=do,
                           shuffle_write_delta=ds, read_active=di > 0, write_active=do > 0, shuffle_active=ds > 0))
        last[k] = e
    _cmp(t.executor_io_deltas(spark, d), deltas, list(deltas[0]))
    # shuffle io with labels
    sio = [dict(poll_id=e["poll_id"], executor_id=e["executor_id"],
                label=f"R:{label(e['total_shuffle_read'])} W:{label(e['total_shuffle_write'])}")
           for e in ex if e["executor_id"] != "driver" and (e["total_shuffle_read"] > 0 or e["total_shuffle_write"] > 0)]
    _cmp(t.executor_shuffle_io(spark, d), sio, ["poll_id", "executor_id", "label"])
    # memory peaks
    peaks = {}
    for e in ex:
        k = (e["scope"], e["app_id"], e["executor_id"])
        peaks.setdefault(k, []).append(e)
    exp = []
    for k, rows in peaks.items():
        mm = max(r["max_memory"] for r in rows)
        pk = max(r["memory_used"] for r in rows)
        exp.append(dict(executor_id=k[2], app_id=k[1], snapshots=len({r["poll_id"] for r in rows}),
                        peak_memory_used=pk, max_memory=mm, peak_fraction=pk / mm if mm else None,
                        final_completed_tasks=max(rows, key=lambda r: (r["poll_id"], r["pos"]))["completed_tasks"]))
    _cmp(t.executor_memory_peaks(spark, d), exp, list(exp[0]))
    # shuffle summary
    summ = []
    for r, app in connected_polls(api):
        exs = _arr(r["executors"])
        st = _arr(r["stages"])
        writes = None if exs is None else [(e.get("totalShuffleWrite") or 0) for e in exs if e.get("id") is not None]
        active = None if st is None else any(
            s.get("status") == "ACTIVE" and (s.get("shuffleWriteBytes") or 0) > 0
            for s in st[:20] if s.get("stageId") is not None and s.get("status") is not None)
        summ.append(dict(poll_id=r["poll_id"], has_shuffle=None if writes is None else any(w > 0 for w in writes),
                         active_shuffle=active, total_shuffle_write=None if writes is None else sum(writes)))
    _cmp(t.shuffle_summary(spark, d), summ, list(summ[0]))


def label(v):
    if not v:
        return "0 B"
    units = ["B", "KB", "MB", "GB", "TB", "PB"]
    i = 0
    while i < 5 and 1024 ** (i + 1) <= v:
        i += 1
    x = v / 1024 ** i
    return f"{math.floor(x * 10 + 0.5) / 10:.1f} {units[i]}"


def test_byte_labels(spark):
    vals = [None, 0, 1, 512, 1023, 1024, 1280, 1536, 2**30, 5 * 2**40, 3 * 2**50, 2**62, 1048575]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    got = [r.l for r in df.select(byte_label(df.v).alias("l")).collect()]
    assert got[:7] == ["0 B", "0 B", "1.0 B", "512.0 B", "1023.0 B", "1.0 KB", "1.3 KB"]
    assert got[8] == "1.0 GB" and got[9] == "5.0 TB" and got[10] == "3.0 PB" and got[11] == "4096.0 PB"
    assert got == [label(v) for v in vals]


def test_pod_histories(spark, tables):
    d, pods, _ = tables
    succ = brute.successful_pod_polls(pods)
    by_scope = {}
    for r, items in succ:
        by_scope.setdefault(r["scope"], []).append((r, items))
    # active driver
    exp_drv = []
    for r, items in succ:
        nb = [i for i in items if i["labels"].get("app") == "jupyter-spark" and i["phase"] == "Running"]
        dr = [i for i in items if i["labels"].get("spark-role") == "driver" and i["phase"] == "Running"]
        pick = (nb[0]["name"], "client") if nb else (dr[0]["name"], "cluster") if dr else (None, None)
        exp_drv.append(dict(poll_id=r["poll_id"], driver_pod=pick[0], mode=pick[1]))
    _cmp(t.active_driver(spark, d), exp_drv, ["poll_id", "driver_pod", "mode"])
    # lifetimes
    life = []
    for scope, polls in by_scope.items():
        open_ = {}
        for i, (r, items) in enumerate(polls):
            names = {}
            for it in items:
                names[it["name"]] = it
            for n, it in names.items():
                if n in open_:
                    s = open_[n]
                    s.update(last_seen=r["poll_ts"], polls=s["polls"] + 1, last_phase=it["phase"], role=it["role"])
                else:
                    open_[n] = dict(scope=scope, name=n, first_poll_id=r["poll_id"], first_seen=r["poll_ts"],
                                    last_seen=r["poll_ts"], polls=1, first_phase=it["phase"],
                                    last_phase=it["phase"], role=it["role"])
            for n in list(open_):
                if n not in names:
                    life.append(dict(open_.pop(n), ended=True))
        life += [dict(s, ended=False) for s in open_.values()]
    _cmp(t.pod_lifetimes(spark, d), life, list(life[0]))
    # startup latency
    lat = {}
    for r, items in succ:
        for it in items:
            k = (r["scope"], it["name"])
            e = lat.setdefault(k, dict(scope=k[0], name=k[1], role=it["role"], first_seen=r["poll_ts"],
                                       first_pending=None, first_running=None))
            if it["phase"] == "Pending" and e["first_pending"] is None:
                e["first_pending"] = r["poll_ts"]
            if it["phase"] == "Running" and e["first_running"] is None:
                e["first_running"] = r["poll_ts"]
    for e in lat.values():
        fp, fr = e["first_pending"], e["first_running"]
        e["startup_seconds"] = (fr - fp).total_seconds() if fp and fr and fr >= fp else None
    _cmp(t.pod_startup_latency(spark, d), list(lat.values()), list(next(iter(lat.values()))))
    # executor churn
    churn = {}
    for r, items in succ:
        running = {}
        for it in items:
            if it["role"] != "executor":
                continue
            k = (r["scope"], it["labels"].get("spark-app-selector"))
            c = churn.setdefault(k, dict(scope=k[0], app_id=k[1], names=set(), failed=set(), max_running=0,
                                         first_seen=r["poll_ts"], last_seen=r["poll_ts"]))
            c["names"].add(it["name"])
            if it["phase"] == "Failed":
                c["failed"].add(it["name"])
            if it["phase"] == "Running":
                running.setdefault(k, set()).add(it["name"])
            c["last_seen"] = r["poll_ts"]
        for k, names in running.items():
            churn[k]["max_running"] = max(churn[k]["max_running"], len(names))
    exp = [dict(scope=c["scope"], app_id=c["app_id"], executor_pods=len(c["names"]), failed_pods=len(c["failed"]),
                max_running=c["max_running"], first_seen=c["first_seen"], last_seen=c["last_seen"])
           for c in churn.values()]
    _cmp(t.app_executor_churn(spark, d), exp, list(exp[0]))


def test_poll_quality(spark, tables, data_root):
    d, pods, api = tables
    import pyarrow.parquet as pq
    exp = []
    for source, rows, path in (("pods", pods, "pod_polls"), ("api", api, "api_polls")):
        landed = pq.read_table(f"{d}/{path}.parquet").to_pylist()
        for scope in {r["scope"] for r in rows}:
            rs = [r for r in rows if r["scope"] == scope]
            if source == "pods":
                ok = lambda r: bool(r["ok"]) and brute._obj(r["payload"]) is not None
            else:
                ok = lambda r: bool(r["driver_found"]) and bool(brute._arr(r["applications"]))
            gaps = [(b["poll_ts"] - a["poll_ts"]).total_seconds() for a, b in zip(rs, rs[1:])]
            n_rows = sum(1 for r in landed if r["scope"] == scope)
            exp.append(dict(scope=scope, source=source, rows=n_rows, polls=len(rs), repeated_rows=n_rows - len(rs),
                            failed=sum(not ok(r) for r in rs),
                            late=sum((r["landed_ts"] - r["poll_ts"]).total_seconds() > 60 for r in rs),
                            max_gap_seconds=max(gaps) if gaps else None, gaps_over_5s=sum(g > 5 for g in gaps)))
    _cmp(t.poll_quality_report(spark, d), exp, list(exp[0]))


def test_arrays_are_parsed_whole_and_entry_by_entry(spark):
    """Texts made up for the test."""
    from tidewater.functions.json_schemas import parse_array
    cases = {'[{"id":"a"},{"id":"b"}]': ["a", "b"], ' [ ] ': [], '[{"id":"a"}] xx': None, '[{"id":"a"}][]': None,
             '[{"id":"a"}': None, '{"id":"a"}': None, "null": None, "": None, None: None, "[{}]": [None],
             '[{"id":"a"},5,"x",null,[1],{"id":"b"}]': ["a", None, None, None, None, "b"],
             '[{"id":"a","n":"x"},{"id":"b","n":2}]': ["a", "b"], '[5]': [None], '[{"id":"a"}],[{"id":"b"}]': None}
    table = spark.createDataFrame(list(enumerate(cases)), "k int, text string")
    parsed = table.select("k", parse_array(F.col("text"), "array<struct<id: string, n: int>>").alias("found"))
    found = {row.k: None if row.found is None else [entry and entry.id for entry in row.found] for row in parsed.collect()}
    assert found == dict(enumerate(cases.values()))


def test_live_pods_meet_their_executors(spark):
    """By both labels, or by number where a pod does not name its executor."""
    app, other = {"spark-app-selector": "a"}, {"spark-app-selector": "b"}
    pods = spark.createDataFrame(
        [("s", "p1", 1, "Running", {**app, "spark-exec-id": "7"}), ("s", "p2", 2, "Running", {}), ("s", "p3", 3, "removing", app),
         ("s", "p4", 4, "Pending", {**other, "spark-exec-id": "7"}), ("s", "p5", 5, "Running", app), ("t", "p1", 2, "Running", {})],
        "scope string, name string, num int, status string, labels map<string, string>")
    counters = "completed_tasks total_tasks memory_used max_memory total_input_bytes total_shuffle_read total_shuffle_write"
    executors = spark.createDataFrame(
        [("s", 1, "a", "5", 9, *range(7)), ("s", 2, "a", "7", 4, *range(7)), ("s", 2, "a", "2", 0, *range(7)),
         ("s", 2, "a", "3", 1, *range(7))],
        "scope string, poll_id bigint, app_id string, executor_id string, active_tasks int, "
        + ", ".join(f"{name} bigint" for name in counters.split()))
    found = {(row.scope, row.name): (row.label, row.busy, row.total_shuffle_write)
             for row in metrics.executor_overview(pods, executors).collect()}
    assert found == {("s", "p1"): ("4 active", True, 6), ("s", "p2"): ("0 active", False, 6),
                     ("s", "p3"): ("shutting down...", False, 6), ("s", "p4"): ("starting...", False, None),
                     ("s", "p5"): ("idle", False, None), ("t", "p1"): ("idle", False, None)}
