"""Telemetry streams: landed polls and event-log lines processed as they arrive.

Every job reads its landing folder as a file stream under an explicit schema. Changes from
one poll to the next are found by ``poll_walks``, which keeps what it knows of each scope in
Spark's state store; results go to tables in a ``BatchStore``. A micro-batch costs what its
own polls cost, however long the history is.

The newest landing time of a scope can still get more polls, so what follows from it stays
open: such rows are stored apart and replaced with the scope's next polls. Tables are read
with both, and equal the batch jobs over all polls that are not late, however the input is
cut. A poll is late when one of its scope with a higher number landed strictly earlier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.functions.bytes import clock_time
from tidewater.functions.json_schemas import parse_object
from tidewater.operators import api_changes as api
from tidewater.operators import feed as feed_ops
from tidewater.operators import pod_changes as pods_ops
from tidewater.operators import run_history as rh
from tidewater.operators import snapshots as snap
from tidewater.sources.eventlog import parse_event_lines
from tidewater.sources.polls import API_POLL_SCHEMA, POD_POLL_SCHEMA
from tidewater.streaming import poll_walks
from tidewater.streaming.batch_store import BatchStore


def read_stream(spark: SparkSession, uri: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(uri)


def _run(df: DataFrame, handler, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# ------------------------------------------------------------------ polls, ready to be followed

def _poll(source: str, usable: str, items: Column) -> Column:
    """A poll as the JSON text that ``poll_walks`` reads."""
    whole = {"ignoreNullFields": "false"}
    return F.to_json(F.struct(
        F.lit(source).alias("source"), "poll_id", F.unix_micros("poll_ts").alias("poll_us"),
        F.unix_micros("landed_ts").alias("landed_us"), F.col(usable).alias("usable"),
        F.to_json(items, whole).alias("items")), whole).alias("poll")


def pod_polls_to_follow(pod_polls: DataFrame) -> DataFrame:
    """``scope`` and ``poll`` of landed pod listings, with what lifecycle and state need of each pod."""
    def pod(item: Column, place: Column) -> Column:
        name, phase, created, labels, _, ready = snap.pod_fields(item)
        role = snap.role_expr(labels, name)
        return F.struct(place.alias("pos"), name.alias("name"), phase.alias("phase"), role.alias("role"),
                        pods_ops.phase_kind(phase, role).alias("kind"), ready.alias("ready"),
                        F.unix_micros(created).alias("created_us"))

    return snap.parse_pod_polls(pod_polls).select("scope", _poll("pods", "success", F.transform("doc.items", pod)))


def api_polls_to_follow(api_polls: DataFrame) -> DataFrame:
    """``scope`` and ``poll`` of landed API polls, with the first stages that each lists."""
    def stage(entry: Column, place: Column) -> Column:
        return F.struct(place.alias("pos"), F.col("app_id"), entry["stageId"].alias("stage_id"),
                        F.coalesce(entry["attemptId"], F.lit(0)).alias("attempt_id"), entry["name"].alias("raw_name"),
                        entry["status"].alias("status"), F.coalesce(entry["shuffleWriteBytes"], F.lit(0)).alias("written"))

    stages = F.filter(F.transform(F.slice("stages", 1, snap.FIRST_ENTRIES), stage),
                      lambda entry: entry["stage_id"].isNotNull() & entry["status"].isNotNull())
    return snap.parse_api_rows(api_polls).select("scope", _poll("api", "connected", stages))


def executor_polls_to_follow(api_polls: DataFrame) -> DataFrame:
    """``scope`` and ``poll`` of landed API polls, with the byte counters of their executors."""
    def executor(entry: Column) -> Column:
        return F.struct(F.col("app_id"), entry["id"].alias("executor_id"), *[
            F.coalesce(entry[total], F.lit(0)).alias(name) for name, total in (
                ("input", "totalInputBytes"), ("output", "totalOutputBytes"), ("shuffle_write", "totalShuffleWrite"))])

    executors = F.transform(F.filter("executors", lambda entry: entry["id"] != "driver"), executor)
    return snap.parse_api_rows(api_polls).select("scope", _poll("api", "connected", executors))


def _follower(walk_type: type) -> Callable:
    """Reads a scope's polls. Its rows are ``settled``, ``open`` or ``state``, and one names the ``scope``."""
    def read(memory: dict | None, polls: list[dict]) -> tuple[dict, list[dict]]:
        memory, settled, later, walk = poll_walks.follow(walk_type, memory, polls)
        kinds = ("settled", settled), ("open", later), ("state", walk.state())
        return memory, [{"what": "scope"}, *[row | {"what": what} for what, rows in kinds for row in rows]]

    return read


def _keep(store: BatchStore, batch_id: int, rows: DataFrame, events: list, state: list | None = None) -> None:
    """Append settled rows; replace the open ones, and the state, of the scopes that got new polls."""
    rows = rows.persist()
    scopes = rows.filter("what = 'scope'").select("scope")
    store.write("settled", rows.filter("what = 'settled'").select(*events), batch_id)
    store.merge("open", rows.filter("what = 'open'").select(*events), scopes, batch_id)
    if state:
        store.merge("state", rows.filter("what = 'state'").select(*state), scopes, batch_id)
    store.commit(batch_id)
    rows.unpersist()


def _kept(spark: SparkSession, store_dir: str) -> DataFrame:
    """Settled rows and those still open."""
    store = BatchStore(spark, store_dir)
    return store.appended("settled").unionByName(store.latest("open"))


def _poll_ts() -> Column:
    return F.timestamp_micros("poll_us").alias("poll_ts")


# ------------------------------------------------------------------ pod lifecycle

POD_ROWS = ("scope string, what string, event_seq bigint, poll_id bigint, poll_us bigint, name string, role string, "
            "kind string, cause string, phase string, ready boolean, created_us bigint, last_seen_poll_id bigint")


def _pod_message() -> Column:
    role, name = F.col("role"), F.col("name")
    return (F.when(F.col("cause") == "missing", pods_ops.absence_message(role, name))
            .otherwise(pods_ops.phase_message(F.col("kind"), role, name)))


def start_pod_lifecycle_stream(spark: SparkSession, landing_uri: str, store_dir: str, checkpoint: str,
                               available_now: bool = True, interval: str = "10 seconds",
                               max_files: int | None = None) -> StreamingQuery:
    """Lifecycle events and the current state of every pod, kept up to date as listings land."""
    store = BatchStore(spark, store_dir)
    polls = pod_polls_to_follow(read_stream(spark, landing_uri, POD_POLL_SCHEMA, max_files))
    events = ["scope", "event_seq", "poll_id", _poll_ts(), "name", "role", "kind", "cause",
              _pod_message().alias("message")]
    state = ["scope", "name", F.col("phase").alias("status"), "role", "ready",
             F.timestamp_micros("created_us").alias("created"), "last_seen_poll_id"]
    return _run(poll_walks.walk_scopes(polls, _follower(poll_walks.PodWalk), POD_ROWS),
                lambda rows, batch_id: _keep(store, batch_id, rows, events, state), checkpoint, available_now, interval)


def pod_events_table(spark: SparkSession, store_dir: str) -> DataFrame:
    return _kept(spark, store_dir)


def pod_state_table(spark: SparkSession, store_dir: str) -> DataFrame:
    return BatchStore(spark, store_dir).latest("state")


# ------------------------------------------------------------------ Spark API events

APP_ROWS = ("scope string, what string, event_seq bigint, poll_id bigint, poll_us bigint, type string, kind string, "
            "stage_id int, raw_name string")


def _app_message() -> Column:
    return (F.when(F.col("type") == "shuffle", api.shuffle_message(F.col("stage_id")))
            .when(F.col("type") == "stage", api.completion_message(F.col("stage_id"), F.col("raw_name")))
            .when(F.col("kind") == "connect", api.CONNECT_MESSAGE).otherwise(api.DISCONNECT_MESSAGE))


def start_app_events_stream(spark: SparkSession, landing_uri: str, store_dir: str, checkpoint: str,
                            available_now: bool = True, interval: str = "10 seconds",
                            max_files: int | None = None) -> StreamingQuery:
    """Connection, shuffle and stage events as API polls land."""
    store = BatchStore(spark, store_dir)
    polls = api_polls_to_follow(read_stream(spark, landing_uri, API_POLL_SCHEMA, max_files))
    events = ["scope", "event_seq", "poll_id", _poll_ts(), "type", _app_message().alias("message")]
    return _run(poll_walks.walk_scopes(polls, _follower(poll_walks.AppWalk), APP_ROWS),
                lambda rows, batch_id: _keep(store, batch_id, rows, events), checkpoint, available_now, interval)


def app_events_table(spark: SparkSession, store_dir: str) -> DataFrame:
    return _kept(spark, store_dir)


# ------------------------------------------------------------------ executor I/O deltas

IO_ROWS = ("scope string, what string, poll_id bigint, app_id string, executor_id string, input_delta bigint, "
           "output_delta bigint, shuffle_write_delta bigint")


def start_io_deltas_stream(spark: SparkSession, landing_uri: str, store_dir: str, checkpoint: str,
                           available_now: bool = True, interval: str = "10 seconds",
                           max_files: int | None = None) -> StreamingQuery:
    """How far each executor's byte counters rose from one poll to the next.

    Counters of an executor that no poll has listed for ``poll_walks.FORGET_AFTER`` are
    forgotten, so finished applications leave the state.
    """
    store = BatchStore(spark, store_dir)
    polls = executor_polls_to_follow(read_stream(spark, landing_uri, API_POLL_SCHEMA, max_files))
    active = [(F.col(f"{counter}_delta") > 0).alias(f"{name}_active") for name, counter in (
        ("read", "input"), ("write", "output"), ("shuffle", "shuffle_write"))]
    rises = ["scope", "poll_id", "app_id", "executor_id", "input_delta", "output_delta", "shuffle_write_delta", *active]
    return _run(poll_walks.walk_scopes(polls, _follower(poll_walks.CounterWalk), IO_ROWS),
                lambda rows, batch_id: _keep(store, batch_id, rows, rises), checkpoint, available_now, interval)


def io_deltas_table(spark: SparkSession, store_dir: str) -> DataFrame:
    return _kept(spark, store_dir)


# ------------------------------------------------------------------ snapshot ingest

def start_poll_ingest_stream(spark: SparkSession, pod_uri: str, api_uri: str, out_dir: str,
                             checkpoint_dir: str, available_now: bool = True,
                             interval: str = "10 seconds", max_files: int | None = None) -> list[StreamingQuery]:
    """Keep the pod, job, stage and executor snapshot tables current.

    A poll that lands twice is stored once, however late either copy lands: the
    state store keeps the number of every poll seen, and no poll is too old. Each
    micro-batch appends its snapshot rows as a committed batch of a
    ``BatchStore`` (``<out>/pods`` and ``<out>/api``).
    """
    out = out_dir.rstrip("/")
    pod_store, api_store = BatchStore(spark, f"{out}/pods"), BatchStore(spark, f"{out}/api")
    pods = (read_stream(spark, pod_uri, POD_POLL_SCHEMA, max_files)
            .dropDuplicates(["poll_id"]))
    apis = (read_stream(spark, api_uri, API_POLL_SCHEMA, max_files)
            .dropDuplicates(["poll_id"]))

    def pod_batch(df, bid):
        pod_store.write("pod_snapshots", snap.pod_snapshots(df), bid)
        pod_store.commit(bid)

    def api_batch(df, bid):
        parsed = snap.parse_api_polls(df).persist()
        api_store.write("job_snapshots", snap.job_snapshots(parsed), bid)
        api_store.write("stage_snapshots", snap.stage_snapshots(parsed), bid)
        api_store.write("executor_snapshots", snap.executor_snapshots(parsed), bid)
        api_store.commit(bid)
        parsed.unpersist()

    cp = checkpoint_dir.rstrip("/")
    return [_run(pods, pod_batch, f"{cp}/pods", available_now, interval),
            _run(apis, api_batch, f"{cp}/api", available_now, interval)]


def snapshot_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A snapshot table kept by ``start_poll_ingest_stream`` (committed batches only)."""
    side = "pods" if name == "pod_snapshots" else "api"
    return BatchStore(spark, f"{out_dir.rstrip('/')}/{side}").appended(name)


# ------------------------------------------------------------------ raw landings

def _landed_records(spark: SparkSession, uri: str, source: str, schema: StructType,
                    success: Callable[[Column], Column], max_files: int | None) -> DataFrame:
    """A ledger row for each JSON record in a landing folder, or ``file`` and ``torn`` for what is none."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    fields = ", ".join(f"{field.name}: {field.dataType.simpleString()}" for field in schema.fields)
    lines = (reader.load(uri).filter(F.col("value").rlike(r"\S"))
             .select("value", F.col("_metadata.file_path").alias("path"), parse_object(F.col("value"), fields).alias("r")))
    torn = F.col("r.poll_id").isNull()
    return lines.select(
        "r.scope", F.lit(source).alias("source"), "r.poll_id", "r.poll_ts", "r.landed_ts", success(F.col("r")).alias("success"),
        snap.landed_late("r.landed_ts", "r.poll_ts").alias("late"), F.when(torn, F.col("path")).alias("file"),
        F.when(torn, F.col("value")).alias("torn"))


def start_poll_landing_stream(spark: SparkSession, pod_uri: str, api_uri: str, store_dir: str, checkpoint: str,
                              available_now: bool = True, interval: str = "10 seconds",
                              max_files: int | None = None) -> StreamingQuery:
    """Keep the poll ledger from folders of raw JSON files, one record a line.

    A record cut off while its file was written is stored apart, with the file it came from;
    the ledger takes the poll from the copy that lands whole. A poll counts once, however late
    its copies land: Spark's state store keeps the number of every poll, but nothing else of it.
    """
    store = BatchStore(spark, store_dir)
    records = (_landed_records(spark, pod_uri, "pods", POD_POLL_SCHEMA,
                               lambda r: snap.pod_poll_success(r["ok"], r["payload"]), max_files)
               .unionByName(_landed_records(spark, api_uri, "api", API_POLL_SCHEMA,
                                            lambda r: snap.api_poll_success(r["driver_found"], r["applications"]), max_files)))

    def keep(rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        store.write("ledger", rows.filter("torn is null").drop("file", "torn"), batch_id)
        store.write("torn", rows.filter("torn is not null").select("source", "file", F.col("torn").alias("line")), batch_id)
        store.commit(batch_id)
        rows.unpersist()

    return _run(records.dropDuplicates(["source", "poll_id", "file", "torn"]), keep, checkpoint, available_now, interval)


def landed_poll_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per poll that has landed whole."""
    return BatchStore(spark, store_dir).appended("ledger")


def torn_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """The lines that are no records, with their files."""
    return BatchStore(spark, store_dir).appended("torn")


# ------------------------------------------------------------------ activity-feed sink

FEED_ROWS = ("scope string, what string, key string, source int, event_seq bigint, poll_id bigint, poll_us bigint, "
             "type string, kind string, cause string, role string, name string, stage_id int, raw_name string")
EVENT_KEY = ["scope", "source", "key"]


def _read_feed(memory: dict | None, polls: list[dict]) -> tuple[dict, list[dict]]:
    memory, released, waiting = poll_walks.follow_feed(memory, polls)
    return memory, [{"what": "scope"}, *[row | {"what": "released"} for row in released],
                    *[row | {"what": "waiting"} for row in waiting]]


def _deliver(store: BatchStore, store_id: int, events: DataFrame) -> DataFrame:
    """Append ``events`` to the feed, numbered after each scope's last one; returns what was written."""
    last = store.state("last_seq", store_id)
    order = Window.partitionBy("scope").orderBy("ts", "source", "poll_id", "event_seq")
    rows = events.withColumn("n", F.row_number().over(order))
    rows = rows.withColumn("last", F.lit(0)) if last is None else rows.join(last, "scope", "left")
    feed = store.write("feed", rows.select(
        "scope", (F.coalesce("last", F.lit(0)) + F.col("n")).cast("long").alias("event_seq"), "ts",
        clock_time(F.col("ts")).alias("time"), "type", "message"), store_id)
    newest = feed.groupBy("scope").agg(F.max("event_seq").alias("last"))
    store.merge("last_seq", newest, newest.select("scope"), store_id)
    return feed


def _store_feed(store: BatchStore, batch_id: int, rows: DataFrame) -> None:
    """Deliver released events, unless a drain did so before, and keep those that wait.

    Micro-batches have even numbers in the store, which leaves the odd ones to drains.
    """
    store_id = 2 * batch_id
    message = F.when(F.col("source") == 0, _pod_message()).otherwise(_app_message())
    rows = rows.select(*EVENT_KEY, "what", "event_seq", "poll_id", F.timestamp_micros("poll_us").alias("ts"),
                       F.coalesce("type", F.lit("pod")).alias("type"), message.alias("message")).persist()
    released = rows.filter("what = 'released'").drop("what")
    drained = store.state("drained", store_id)
    if drained is not None:
        store.write("drained", drained.join(released, EVENT_KEY, "left_anti"), store_id)
        released = released.join(drained, EVENT_KEY, "left_anti")
    _deliver(store, store_id, released)
    store.merge("waiting", rows.filter("what = 'waiting'").drop("what"),
                rows.filter("what = 'scope'").select("scope"), store_id)
    store.commit(store_id)
    rows.unpersist()


def start_event_sink_stream(spark: SparkSession, pod_uri: str, api_uri: str, store_dir: str,
                            checkpoint: str, available_now: bool = True, interval: str = "10 seconds",
                            max_files: int | None = None) -> StreamingQuery:
    """Deliver every activity-feed event once, in the order of time, from two landing folders.

    An event waits until both kinds of polls have got as far as its time in its scope, since an
    earlier one could still come. ``drain_event_sink`` delivers the rest once landings are closed.
    """
    store = BatchStore(spark, store_dir)
    polls = (pod_polls_to_follow(read_stream(spark, pod_uri, POD_POLL_SCHEMA, max_files))
             .unionByName(api_polls_to_follow(read_stream(spark, api_uri, API_POLL_SCHEMA, max_files))))
    return _run(poll_walks.walk_scopes(polls, _read_feed, FEED_ROWS),
                lambda rows, batch_id: _store_feed(store, batch_id, rows), checkpoint, available_now, interval)


def drain_event_sink(spark: SparkSession, store_dir: str) -> DataFrame:
    """Deliver the events that still wait, and return the feed.

    The stream may go on afterwards; what has been delivered here does not come again. Events
    can't be taken back, so all polls with the newest landing time should have landed."""
    store = BatchStore(spark, store_dir)
    last = store.committed().agg(F.max("batch_id")).first()[0]
    if last % 2 == 0:
        store_id = last + 1
        waiting, drained = store.state("waiting", store_id), store.state("drained", store_id)
        new = waiting if drained is None else waiting.join(drained, EVENT_KEY, "left_anti")
        _deliver(store, store_id, new)
        store.write("waiting", waiting, store_id)
        store.write("drained", waiting.select(*EVENT_KEY), store_id)
        store.commit(store_id)
    return event_sink_table(spark, store_dir)


def event_sink_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The events delivered so far."""
    return BatchStore(spark, store_dir).appended("feed").select(*feed_ops.FEED_COLUMNS)


# ------------------------------------------------------------------ run history

def run_history_step(spark: SparkSession, store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of event-log lines into the stored per-stage partial totals."""
    ev = parse_event_lines(batch)
    tasks = rh.task_ends(ev).groupBy(*rh.STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if("failed").alias("failed_tasks"),
        F.sum("input_bytes").alias("input_bytes"), F.sum("output_bytes").alias("output_bytes"),
        F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"), F.max("finished").alias("finished"))
    done = (ev.filter(F.col("valid") & (F.col("ev.Event") == rh.STAGE_DONE))
            .select("app_id", F.col("ev.`Stage Info`.`Stage ID`").alias("stage_id"),
                    F.col("ev.`Stage Info`.`Stage Attempt ID`").alias("attempt_id"),
                    F.struct(F.col("line_no"), F.col("ev.`Stage Info`.`Failure Reason`").alias("failure"),
                             F.col("ev.`Stage Info`.`Number of Tasks`").alias("num_tasks")).alias("d"),
                    "finished"))
    jobs = (ev.filter(F.col("valid") & (F.col("ev.Event") == rh.JOB_START))
            .select("app_id", F.col("ev.`Job ID`").alias("job_id"),
                    F.explode(F.col("ev.`Stage IDs`")).alias("stage_id")))
    zero = F.lit(0).cast("bigint")
    part = (tasks.join(done.groupBy(*rh.STAGE_KEY).agg(F.max_by("d", "d.line_no").alias("d"),
                                                       F.max("finished").alias("f2")), rh.STAGE_KEY, "full")
            .select(*rh.STAGE_KEY, *[F.coalesce(c, zero).alias(c) for c in
                                     ("tasks", "failed_tasks", "input_bytes", "output_bytes",
                                      "shuffle_read_bytes", "shuffle_write_bytes")],
                    F.coalesce("finished", "f2").alias("finished"), "d"))
    prev = store.state("stage_parts", batch_id)
    if prev is not None:
        part = part.unionByName(prev)
    merged = part.groupBy(*rh.STAGE_KEY).agg(
        *[F.sum(c).alias(c) for c in ("tasks", "failed_tasks", "input_bytes", "output_bytes",
                                      "shuffle_read_bytes", "shuffle_write_bytes")],
        F.max("finished").alias("finished"), F.max_by("d", "d.line_no").alias("d"))
    stage_jobs = jobs.groupBy("app_id", "stage_id").agg(F.min("job_id").alias("job_id"))
    prev_jobs = store.state("stage_jobs", batch_id)
    if prev_jobs is not None:
        stage_jobs = (stage_jobs.unionByName(prev_jobs).groupBy("app_id", "stage_id")
                      .agg(F.min("job_id").alias("job_id")))
    merged = store.write("stage_parts", merged, batch_id)
    stage_jobs = store.write("stage_jobs", stage_jobs, batch_id)
    table = (merged.join(stage_jobs, ["app_id", "stage_id"], "left")
             .select("app_id", "stage_id", "attempt_id", "job_id", "finished",
                     F.when(F.col("d").isNull(), F.lit(None).cast("string"))
                     .when(F.col("d.failure").isNotNull(), F.lit("FAILED"))
                     .otherwise(F.lit("COMPLETE")).alias("status"),
                     F.col("d.num_tasks").alias("num_tasks"), "tasks", "failed_tasks", "input_bytes",
                     "output_bytes", "shuffle_read_bytes", "shuffle_write_bytes"))
    store.write("run_history", table, batch_id)
    store.commit(batch_id)


LOG_LINE_SCHEMA = "log_path string, line_no bigint, line string"


def start_run_history_stream(spark: SparkSession, landing_uri: str, store_dir: str, checkpoint: str,
                             available_now: bool = True, interval: str = "10 seconds",
                             max_files: int | None = None) -> StreamingQuery:
    store = BatchStore(spark, store_dir)
    reader = spark.readStream.schema(LOG_LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return _run(reader.parquet(landing_uri), lambda df, bid: run_history_step(spark, store, df, bid),
                checkpoint, available_now, interval)


def run_history_table(spark: SparkSession, store_dir: str) -> DataFrame:
    return BatchStore(spark, store_dir).latest("run_history")
