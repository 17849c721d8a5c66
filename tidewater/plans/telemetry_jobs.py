"""Batch telemetry jobs that publish tables.

Each job takes landed polls as DataFrames and an output folder, writes its
tables there and replaces those of the same names in the catalog, so a rerun
leaves the same tables; it returns its main table as stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ordering import number_by_id, shuffled
from tidewater.operators import api_changes as api
from tidewater.operators import feed as feed_ops
from tidewater.operators import pod_changes as pods_ops
from tidewater.operators import snapshots as snap
from tidewater.sources.parquet import parquet_overwrite, persisted


def _publish(df: DataFrame, out_dir: str, table: str) -> DataFrame:
    return parquet_overwrite(df, f"{out_dir.rstrip('/')}/{table}", table)


def telemetry_snapshot_ingest(spark: SparkSession, pod_polls: DataFrame, api_polls: DataFrame,
                              out_dir: str) -> DataFrame:
    """Poll ledger plus pod, job, stage and executor snapshot tables; copies stored once."""
    parsed = snap.parse_api_polls(api_polls)
    main = _publish(snap.poll_ledger(pod_polls, api_polls), out_dir, "poll_ledger")
    _publish(snap.pod_snapshots(pod_polls), out_dir, "pod_snapshots")
    _publish(snap.job_snapshots(parsed), out_dir, "job_snapshots")
    _publish(snap.stage_snapshots(parsed), out_dir, "stage_snapshots")
    _publish(snap.executor_snapshots(parsed), out_dir, "executor_snapshots")
    return main


def pod_lifecycle_job(spark: SparkSession, pod_polls: DataFrame, out_dir: str) -> DataFrame:
    """Pod lifecycle events and the current pod state table."""
    polls = pods_ops.numbered_polls(pod_polls)
    lst = pods_ops.listings(pod_polls, polls)
    main = _publish(pods_ops.lifecycle_events(lst, polls).select(*pods_ops.LIFECYCLE_COLUMNS), out_dir, "pod_events")
    _publish(pods_ops.pod_state(lst, polls), out_dir, "pod_state")
    return main


def spark_app_events_job(spark: SparkSession, api_polls: DataFrame, out_dir: str) -> DataFrame:
    """Connection, shuffle and stage events plus job, stage and executor snapshots."""
    parsed = snap.parse_api_polls(api_polls)
    main = _publish(api.app_events(parsed).select(*api.APP_EVENT_COLUMNS), out_dir, "app_events")
    _publish(snap.job_snapshots(parsed), out_dir, "job_snapshots")
    _publish(snap.stage_snapshots(parsed), out_dir, "stage_snapshots")
    _publish(snap.executor_snapshots(parsed), out_dir, "executor_snapshots")
    return main


def events_of_polls(pod_polls: DataFrame, api_polls: DataFrame) -> DataFrame:
    """All feed events that the polls show, not numbered yet."""
    polls = pods_ops.numbered_polls(pod_polls)
    lst = pods_ops.listings(pod_polls, polls)
    return feed_ops.feed_events(pods_ops.lifecycle_event_rows(lst, polls),
                                api.app_event_rows(snap.parse_api_polls(api_polls)))


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_feed(events: DataFrame, feed_path: str) -> None:
    """Append what changed since the last run to the stored feed.

    A poll that lands late can bring events into the past, and take away others that had been
    put down to a later poll. Stored rows are never rewritten: each says that an event came
    (``change`` 1) or went (-1). The difference between the events and what is stored is one
    aggregation, and nothing is appended if there is none.
    """
    columns = events.columns
    rows = events.withColumn("change", F.lit(1))
    stored = _read_if_present(events.sparkSession, feed_path)
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("change", -F.col("change")))
    changes = rows.groupBy(*columns).agg(F.sum("change").cast("int").alias("change")).filter("change <> 0")
    changes.write.mode("append").parquet(feed_path)


def read_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """The stored feed as it stands: every event once, numbered per scope."""
    stored = spark.read.parquet(feed_path)
    columns = [c for c in stored.columns if c != "change"]
    return feed_ops.number_events(stored.groupBy(*columns).agg(F.sum("change").alias("n")).filter("n > 0").drop("n"))


def activity_feed_job(spark: SparkSession, pod_polls: DataFrame, api_polls: DataFrame,
                      feed_path: str) -> DataFrame:
    """Bring the stored activity feed up to date with all polls landed so far, and read it."""
    append_feed(events_of_polls(pod_polls, api_polls), feed_path)
    return read_feed(spark, feed_path)


def state_document(pod_polls: DataFrame, api_polls: DataFrame, recent: int = 50) -> DataFrame:
    """One JSON document per scope, as a monitor page would fetch it.

    Fields: pods (current state by name), connected, app_id, jobs and stages
    (first 20 of the last connected poll), executors (of the scope's last
    poll that listed any) and the newest ``recent`` feed events. Every part
    is bounded per scope, so each scope's row stays small. Payloads are parsed
    once, into tables that all parts read.
    """
    from tidewater.operators import metrics
    parsed = persisted(snap.parse_api_polls(api_polls))
    polls = persisted(pods_ops.numbered_polls(pod_polls))
    lst = persisted(pods_ops.listings(pod_polls, polls))
    state = pods_ops.pod_state(lst, polls)
    pods_doc = state.groupBy("scope").agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct("name", F.struct("status", "role", "ready", "created", "last_seen_poll_id"))))).alias("pods"))
    last_conn = F.broadcast(parsed.filter("connected").groupBy("scope").agg(F.max("poll_id").alias("poll_id")))
    last_any = parsed.groupBy("scope").agg(F.max_by("connected", "poll_id").alias("connected"))
    conn_poll = parsed.join(last_conn, ["scope", "poll_id"]).select("scope", "poll_id", "app_id")
    jobs = (snap.job_snapshots(parsed).join(last_conn, ["scope", "poll_id"])
            .groupBy("scope").agg(F.array_sort(F.collect_list(F.struct(
                "pos", "job_id", "status", "num_tasks", "num_completed_tasks", "stage_ids"))).alias("jobs")))
    stages = (snap.stage_snapshots(parsed).join(last_conn, ["scope", "poll_id"])
              .groupBy("scope").agg(F.array_sort(F.collect_list(F.struct(
                  "pos", "stage_id", "attempt_id", "name", "status", "num_tasks", "num_complete_tasks",
                  "shuffle_read_bytes", "shuffle_write_bytes"))).alias("stages")))
    execs = (metrics.latest_executors(snap.executor_snapshots(parsed))
             .groupBy("scope").agg(F.array_sort(F.collect_list(F.struct(
                 "pos", "executor_id", "is_active", "active_tasks", "completed_tasks", "total_tasks",
                 "memory_used", "max_memory", "total_shuffle_read", "total_shuffle_write"))).alias("executors")))
    feed = feed_ops.activity_feed(pods_ops.lifecycle_event_rows(lst, polls), api.app_event_rows(parsed))
    events = (feed_ops.recent_events(feed, recent).groupBy("scope")
              .agg(F.array_sort(F.collect_list(F.struct("event_seq", "time", "type", "message")))
                   .alias("events")))
    scopes = (polls.select("scope").unionByName(parsed.select("scope")).distinct())
    doc = scopes
    for part in (pods_doc, last_any, conn_poll, jobs, stages, execs, events):
        doc = doc.join(shuffled(part), "scope", "left")
    body = F.struct(
        F.coalesce("pods", F.create_map().cast(pods_doc.schema["pods"].dataType)).alias("pods"),
        F.coalesce("connected", F.lit(False)).alias("connected"), "app_id",
        F.coalesce("jobs", F.array()).alias("jobs"), F.coalesce("stages", F.array()).alias("stages"),
        F.coalesce("executors", F.array()).alias("executors"),
        F.coalesce("events", F.array()).alias("events"))
    return doc.select("scope", F.to_json(body).alias("document"))


# ------------------------------------------------------------------ merge by batches

def merge_pod_polls(spark: SparkSession, batch: DataFrame, store_dir: str, batch_id: int) -> DataFrame:
    """Merge one batch of landed pod polls into the stored current-pod table.

    The store keeps two compact tables besides the state: the ledger of
    successful polls and each pod's last listing. Pod state depends only on
    those two, so a poll landing late simply joins the ledger (and may
    become a pod's last listing) and takes its place in poll order. Batch
    ``k`` reads the tables of the last committed batch before ``k`` and
    commits its own, so rerunning a batch produces the same result.
    Returns the state table after this batch.
    """
    from tidewater.streaming.batch_store import BatchStore
    store = BatchStore(spark, store_dir)
    ledger = snap.successful_pod_polls(batch)
    last = pods_ops.last_listings(pods_ops.listings(batch, number_by_id(ledger, ["scope"], "poll_id")))
    prev_ledger, prev_last = store.state("ledger", batch_id), store.state("listings", batch_id)
    if prev_ledger is not None:
        ledger = ledger.unionByName(prev_ledger)
        last = last.unionByName(prev_last)
    ledger = store.write("ledger", ledger.dropDuplicates(["poll_id"]), batch_id)
    last = store.write("listings", last.groupBy("scope", "name")
                       .agg(F.max_by(F.struct(*[c for c in last.columns if c not in ("scope", "name")]),
                                     "poll_id").alias("l"))
                       .select("scope", "name", "l.*"), batch_id)
    state = pods_ops.pod_state_from_last(last, number_by_id(ledger, ["scope"], "poll_id"))
    state = store.write("state", state.select(*pods_ops.STATE_COLUMNS), batch_id)
    store.commit(batch_id)
    return state


def pod_state_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored current-pod table after the last committed batch."""
    from tidewater.streaming.batch_store import BatchStore
    return BatchStore(spark, store_dir).latest("state")
