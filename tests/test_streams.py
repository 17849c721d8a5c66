"""Streams fed in landing rounds, each a restart from the checkpoint, against a walk over the polls."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from tidewater.operators import run_history as rh
from tidewater.sources.eventlog import parse_event_lines
from tidewater.streaming import telemetry_streams as ts
from tidewater.streaming.batch_store import BatchStore


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def _rounds(df, key, root, rounds=3):
    cuts = df.select(key.alias("_k")).approxQuantile("_k", [i / rounds for i in range(1, rounds)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(rounds):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (key >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (key < F.lit(bounds[i + 1]))
        yield lambda cond=cond, i=i: df.filter(cond).write.mode("append").parquet(f"{root}/round={i}")


def _drive(df, key, start):
    landing = tempfile.mkdtemp(prefix="landing-")
    for land in _rounds(df, key, landing):
        land()
        start(landing).awaitTermination()


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/sf0.01"


def _coarse(source, target, seconds=40):
    """The polls of a table with their landing times rounded up, so that many land at once."""
    table = pq.read_table(source).to_pandas()
    table["landed_ts"] = table["landed_ts"].dt.ceil(f"{seconds}s")
    pq.write_table(pa.Table.from_pandas(table, preserve_index=False), target, coerce_timestamps="us")
    return target


def _land(spark, table, folder, rounds, whole=False):
    """Callables that land a table in order of landing times, later polls first among equal ones.
    Rounds cut through equal landing times unless these are to stay ``whole``."""
    polls = pq.read_table(table).to_pandas().sort_values(["landed_ts", "poll_id"], ascending=[True, False])
    cuts = [k * len(polls) // rounds for k in range(rounds + 1)]
    if whole:
        times = polls["landed_ts"].reset_index(drop=True)
        cuts[1:-1] = [int(times.searchsorted(times[cut])) for cut in cuts[1:-1]]
    schema = spark.read.parquet(table).schema

    def land(k):
        part = pa.Table.from_pandas(polls[cuts[k]:cuts[k + 1]], preserve_index=False)
        path = tempfile.mkdtemp(prefix="part-") + "/part.parquet"
        pq.write_table(part, path, coerce_timestamps="us")
        spark.read.schema(schema).parquet(path).write.mode("append").parquet(f"{folder}/round={k}")

    return [lambda k=k: land(k) for k in range(rounds)]


@pytest.fixture(scope="module", params=["as landed", "many at once"])
def tables(request, d):
    if request.param == "as landed":
        return {name: f"{d}/{name}.parquet" for name in ("pod_polls", "api_polls")}
    folder = tempfile.mkdtemp(prefix="coarse-")
    return {name: _coarse(f"{d}/{name}.parquet", f"{folder}/{name}.parquet") for name in ("pod_polls", "api_polls")}


def _follow(spark, table, start):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    for land in _land(spark, table, landing, 4):
        land()
        start(spark, landing, f"{out}/store", f"{out}/checkpoint").awaitTermination()
    return f"{out}/store"


def test_pod_lifecycle_stream(spark, tables):
    store = _follow(spark, tables["pod_polls"], ts.start_pod_lifecycle_stream)
    events, states = brute.pod_walk(brute.load_in_time(tables["pod_polls"]))
    cols = ("scope", "event_seq", "poll_id", "name", "role", "kind", "cause", "message")
    assert _rows(ts.pod_events_table(spark, store), cols) == sorted(
        (tuple(e[c] for c in cols) for e in events), key=lambda t: tuple((v is None, str(v)) for v in t))
    found = {(r.scope, r.name, r.status, r.role, r.ready, r.last_seen_poll_id)
             for r in ts.pod_state_table(spark, store).collect()}
    assert found == {(scope, name, pod["status"], pod["role"], pod["ready"], pod["last_seen_poll_id"])
                     for scope, pods in states.items() for name, pod in pods.items()}


def test_app_events_stream(spark, tables):
    store = _follow(spark, tables["api_polls"], ts.start_app_events_stream)
    cols = ("scope", "event_seq", "poll_id", "type", "message")
    assert _rows(ts.app_events_table(spark, store), cols) == sorted(
        (tuple(e[c] for c in cols) for e in brute.api_walk(brute.load_in_time(tables["api_polls"]))),
        key=lambda t: tuple((v is None, str(v)) for v in t))


def test_io_deltas_stream(spark, tables):
    found = ts.io_deltas_table(spark, _follow(spark, tables["api_polls"], ts.start_io_deltas_stream))
    assert sorted(map(tuple, found.collect())) == sorted(brute.io_walk(brute.load_in_time(tables["api_polls"])))


def _feed(spark, tables, order):
    """The sink after landings in ``order``: p and a land a third of either table, d drains it,
    which is only done between two landing times."""
    out, uris = tempfile.mkdtemp(prefix="sink-"), [tempfile.mkdtemp(prefix="landing-") for _ in range(2)]
    whole = "d" in order.rstrip("d")
    steps = {step: iter(_land(spark, tables[name], uri, 3, whole))
             for step, name, uri in zip("pa", ("pod_polls", "api_polls"), uris)}
    for step in order:
        if step == "d":
            ts.drain_event_sink(spark, f"{out}/store")
        else:
            next(steps[step])()
            ts.start_event_sink_stream(spark, *uris, f"{out}/store", f"{out}/checkpoint").awaitTermination()
    return ts.event_sink_table(spark, f"{out}/store").collect()


@pytest.mark.parametrize("order", ["pppaaad", "aapapp" + "dd", "papdada" + "pd"])
def test_event_sink(spark, tables, order):
    """Either table may land first. After a drain the stream goes on and repeats nothing."""
    pods, _ = brute.pod_walk(brute.load_in_time(tables["pod_polls"]))
    expected = brute.feed(pods, brute.api_walk(brute.load_in_time(tables["api_polls"])))
    found = _feed(spark, tables, order)
    content = lambda row: (row["scope"], row["ts"].replace(tzinfo=None), row["time"], row["type"], row["message"])
    assert sorted(map(content, found)) == sorted(map(content, expected))
    numbers = sorted((row.scope, row.event_seq) for row in found)
    assert numbers == sorted((row["scope"], row["event_seq"]) for row in expected)
    if order.index("d") >= 6:
        assert {(row["event_seq"], *content(row)) for row in found} == {(row["event_seq"], *content(row)) for row in expected}


def test_run_history_stream(spark, d):
    lines = spark.read.parquet(f"{d}/run_log_lines.parquet")
    out = tempfile.mkdtemp(prefix="history-stream-")
    _drive(lines, F.col("line_no"),
           lambda landing: ts.start_run_history_stream(spark, landing, f"{out}/store", f"{out}/ckpt"))
    cols = rh.RUN_HISTORY_COLUMNS
    assert _rows(ts.run_history_table(spark, f"{out}/store"), cols) == _rows(
        rh.run_history(parse_event_lines(lines)), cols)


def test_raw_landings_lose_and_double_no_poll(spark, scratch_dir):
    """Records made up for the test: one torn and landed whole later, one landed twice, one hours late."""
    record = lambda k, more="": ('{"scope":"ns","poll_id":%d,"poll_ts":"2026-01-01T00:00:0%d.000001Z","landed_ts":'
                                 '"2026-01-01T0%d:00:09Z"%s}' % (k, k, 3 * (k == 2), more))
    pod = ',"ok":true,"payload":"{\\"items\\":[]}"'
    files = [{"pods": [record(1, pod), record(3)[:40]], "api": [record(1, ',"driver_found":true,"applications":"[{}]"')]},
             {"pods": [record(3, ',"ok":true,"payload":"{\\"items"'), record(1, pod), "", record(2, pod)], "api": ["[1]"]}]
    run = [f"{scratch_dir}/{name}" for name in ("pods", "api", "store", "checkpoint")]
    for k, landed in enumerate(files):
        for name, lines in landed.items():
            os.makedirs(f"{scratch_dir}/{name}", exist_ok=True)
            with open(f"{scratch_dir}/{name}/{k}.json", "w") as file:
                file.write("\n".join(lines))
        ts.start_poll_landing_stream(spark, *run).awaitTermination()
    found = {(r.source, r.poll_id, r.success, r.late) for r in ts.landed_poll_ledger(spark, run[2]).collect()}
    assert found == {("pods", 1, True, False), ("pods", 2, True, True), ("pods", 3, False, False), ("api", 1, True, False)}
    assert ts.landed_poll_ledger(spark, run[2]).count() == 4
    torn = {(r.source, os.path.basename(r.file), r.line) for r in ts.torn_records(spark, run[2]).collect()}
    assert torn == {("pods", "0.json", record(3)[:40]), ("api", "1.json", "[1]")}


def test_storing_a_micro_batch_takes_two_jobs(spark, scratch_dir):
    """One writes the rows, and one the commit record; a stream of small files pays for each job in every batch."""
    store, context = BatchStore(spark, scratch_dir), spark.sparkContext
    context.setJobGroup(scratch_dir, "one micro-batch")
    try:
        store.write("rows", spark.range(3), 7)
        store.commit(7)
        jobs = context.statusTracker().getJobIdsForGroup(scratch_dir)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 2
    assert sorted(r.id for r in store.appended("rows").collect()) == [0, 1, 2]
    assert store.committed().first().batch_id == 7
