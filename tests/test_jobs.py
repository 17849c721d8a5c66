import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.functions.ordering import with_previous
from tidewater.operators import pod_changes as pods_ops
from tidewater.plans import telemetry_jobs as jobs
from tidewater.plans import telemetry_reports as t
from tidewater.sources.parquet import persisted


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_merge_by_landing_batches_equals_one_shot_state(spark, data_root, which):
    d = f"{data_root}/{which}"
    polls = spark.read.parquet(f"{d}/pod_polls.parquet")
    # Cut by landed time, so hours-late polls arrive after later polls of their scope.
    secs = polls.withColumn("s", F.unix_seconds("landed_ts"))
    cuts = secs.approxQuantile("s", [0.3, 0.6, 0.9], 0.0)
    bounds = [None, *cuts, None]
    store = tempfile.mkdtemp(prefix="store-")
    state = None
    for i in range(len(bounds) - 1):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("s") >= bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("s") < bounds[i + 1])
        batch = secs.filter(cond).drop("s")
        state = jobs.merge_pod_polls(spark, batch, store, i + 1)
        if i == 1:
            state = jobs.merge_pod_polls(spark, batch, store, i + 1)
    cols = pods_ops.STATE_COLUMNS
    assert _rows(state, cols) == _rows(t.pod_state(spark, d), cols)


def test_feed_takes_late_polls_in(spark, sf001):
    """Polls missing from the first run come between stored ones in the second; a third finds nothing new."""
    path = tempfile.mkdtemp(prefix="feed-") + "/feed"
    pods, api = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("pod_polls", "api_polls"))
    in_time = F.col("poll_id") % 4 != 1
    before = jobs.activity_feed_job(spark, pods.filter(in_time), api.filter(in_time), path).count()
    cols = ["scope", "event_seq", "ts", "type", "message"]
    expected = _rows(t.activity_feed_rows(spark, sf001).select(cols), cols)
    assert 0 < before != len(expected)
    assert _rows(jobs.activity_feed_job(spark, pods, api, path), cols) == expected
    stored = spark.read.parquet(path).count()
    assert _rows(jobs.activity_feed_job(spark, pods, api, path), cols) == expected
    assert spark.read.parquet(path).count() == stored


def test_snapshot_ingest_stores_copies_once(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    pods = spark.read.parquet(f"{odd_dir}/pod_polls.parquet")
    api = spark.read.parquet(f"{odd_dir}/api_polls.parquet")
    ledger = jobs.telemetry_snapshot_ingest(spark, pods, api, out)
    assert ledger.count() == ledger.select("source", "poll_id").distinct().count()
    assert ledger.count() == (pods.select("poll_id").distinct().count()
                              + api.select("poll_id").distinct().count())
    snaps = spark.table("pod_snapshots")
    assert snaps.count() == snaps.select("poll_id", "pos").distinct().count()


def test_readers_get_one_whole_run_and_can_go_back(spark, scratch_dir):
    from tidewater.plans.sales_etl import read_sales_tables, sales_etl_typed, switch_sales_readers
    header = "order_id,customer_id,product,category,quantity,unit_price,order_date,region\n"
    for name, lines in (("a", "1,C1,Pen,Office,2,1.50,2025-01-02,North\n"), ("b", "2,C2,Ink,Office,1,4.00,2025-01-03,East\n")):
        os.makedirs(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/orders.csv", "w") as file:
            file.write(header + lines)
    seen = lambda: {row.table_name: (row["rows"], row.revenue) for row in read_sales_tables(spark).collect()}
    first = sales_etl_typed(spark, f"{scratch_dir}/a", f"{scratch_dir}/out")
    one = {name: (1, 3.0) for name in ("clean_sales", "region_category_stats", "customer_stats")}
    assert seen() == one
    for _ in range(2):
        sales_etl_typed(spark, [f"{scratch_dir}/a", f"{scratch_dir}/b"], f"{scratch_dir}/out")
        assert seen() == {name: (2, 7.0) for name in one}
    assert spark.table("clean_sales").columns == first.clean.columns
    switch_sales_readers(spark, f"{scratch_dir}/out", first.version)
    assert seen() == one


def test_joins_over_all_polls_are_never_broadcast(spark, sf001, capsys):
    """The files of polls are small, their rows many: no side of these joins may pass through the driver."""
    raw = spark.read.parquet(f"{sf001}/pod_polls.parquet")
    polls = persisted(pods_ops.numbered_polls(raw))
    listed = persisted(pods_ops.listings(raw, polls))
    for joined in (with_previous(polls, ["scope"], "seq", ["poll_id"]), pods_ops.lifecycle_event_rows(listed, polls),
                   pods_ops.pod_deletions(listed, polls), pods_ops.pod_phase_events(listed)):
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_state_document_holds_each_scope_s_state(spark, sf001):
    docs = {r.scope: json.loads(r.document) for r in t.state_document(spark, sf001).collect()}
    pods = {(scope, name, pod["status"]) for scope, doc in docs.items() for name, pod in doc["pods"].items()}
    assert pods == {(r.scope, r.name, r.status) for r in t.pod_state(spark, sf001).collect()} != set()
    events = {(scope, e["event_seq"], e["message"]) for scope, doc in docs.items() for e in doc["events"]}
    assert events == {(r.scope, r.event_seq, r.message) for r in t.recent_events(spark, sf001).collect()} != set()
