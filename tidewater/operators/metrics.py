"""Workload metrics from executor, stage and pod snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.bytes import byte_label
from tidewater.functions.ordering import join_null_safe, number_by_id, with_previous
from tidewater.operators.snapshots import FIRST_ENTRIES

EXECUTOR_KEY = ["scope", "app_id", "executor_id"]
#: Dynamic allocation gives an executor back after so many idle seconds.
IDLE_TIMEOUT = 120


def format_bytes(executors: DataFrame) -> DataFrame:
    """Readable labels for the memory and byte counters of executor snapshots."""
    return executors.select(
        "poll_id", "pos", "executor_id",
        byte_label(F.col("memory_used")).alias("memory_used_label"),
        byte_label(F.col("max_memory")).alias("max_memory_label"),
        byte_label(F.col("total_input_bytes")).alias("input_label"),
        byte_label(F.col("total_shuffle_read")).alias("shuffle_read_label"),
        byte_label(F.col("total_shuffle_write")).alias("shuffle_write_label"))


def task_progress(executors: DataFrame) -> DataFrame:
    """Completed / total tasks and a 'done/total' label for snapshots with tasks."""
    return (executors.filter(F.col("total_tasks") > 0)
            .select("scope", "poll_id", "app_id", "executor_id",
                    (F.col("completed_tasks").cast("double") / F.col("total_tasks")).alias("progress"),
                    F.format_string("%d/%d", "completed_tasks", "total_tasks").alias("label")))


def executor_io_deltas(executors: DataFrame) -> DataFrame:
    """Per non-driver executor snapshot: rise of input, output and shuffle-write
    counters since its previous snapshot (0 before the first)."""
    ex = number_by_id(executors.filter(F.col("executor_id") != "driver"), EXECUTOR_KEY, "poll_id")
    cur = with_previous(ex, EXECUTOR_KEY, "seq",
                        ["total_input_bytes", "total_output_bytes", "total_shuffle_write"])

    def delta(c):
        return F.col(c) - F.coalesce(F.col("prev_" + c), F.lit(0).cast("bigint"))

    return (cur.select("scope", "poll_id", "app_id", "executor_id",
                       delta("total_input_bytes").alias("input_delta"),
                       delta("total_output_bytes").alias("output_delta"),
                       delta("total_shuffle_write").alias("shuffle_write_delta"))
            .withColumn("read_active", F.col("input_delta") > 0)
            .withColumn("write_active", F.col("output_delta") > 0)
            .withColumn("shuffle_active", F.col("shuffle_write_delta") > 0))


def shuffle_peers(executors: DataFrame) -> DataFrame:
    """Per executor snapshot whose shuffle output rose: how many other executors the same
    poll lists. They are counted per poll, never paired."""
    listed = (executors.filter(F.col("executor_id") != "driver").groupBy("poll_id")
              .agg((F.count_distinct("executor_id") - 1).alias("peers")))
    return (executor_io_deltas(executors).filter("shuffle_active").join(listed, "poll_id")
            .select("scope", "poll_id", "app_id", "executor_id", "shuffle_write_delta", "peers"))


def executor_idle_time(executors: DataFrame) -> DataFrame:
    """Per executor: time seen, idle, idle at a stretch, and idle beyond ``IDLE_TIMEOUT``.

    A stretch is a run of consecutive snapshots without active tasks. Inside one, the
    number among all snapshots and that among idle ones rise together, so their
    difference names it.
    """
    seen = number_by_id(
        executors.filter(F.col("executor_id") != "driver")
        .select(*EXECUTOR_KEY, "poll_id", "poll_ts", (F.col("active_tasks") == 0).alias("idle")),
        EXECUTOR_KEY, "poll_id")
    seconds = (F.unix_micros(F.max("poll_ts")) - F.unix_micros(F.min("poll_ts"))) / 1e6
    stretches = (number_by_id(seen.filter("idle"), EXECUTOR_KEY, "poll_id", "idle_seq")
                 .groupBy(*EXECUTOR_KEY, (F.col("seq") - F.col("idle_seq")).alias("stretch"))
                 .agg(seconds.alias("seconds")))
    idle = stretches.groupBy(*EXECUTOR_KEY).agg(
        F.sum("seconds").alias("idle_seconds"), F.max("seconds").alias("longest_idle_seconds"),
        F.sum(F.greatest(F.col("seconds") - IDLE_TIMEOUT, F.lit(0.0))).alias("overstay_seconds"))
    whole = seen.groupBy(*EXECUTOR_KEY).agg(seconds.alias("seen_seconds"))
    return join_null_safe(whole, idle, EXECUTOR_KEY, "left").select(
        *EXECUTOR_KEY, "seen_seconds", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in (
            "idle_seconds", "longest_idle_seconds", "overstay_seconds")])


def shuffle_summary(parsed_api: DataFrame) -> DataFrame:
    """Per connected poll, from that poll's own lists (no join, no carry-over)."""
    execs = F.filter("executors", lambda e: e["id"].isNotNull())
    writes = F.transform(execs, lambda e: F.coalesce(e["totalShuffleWrite"], F.lit(0).cast("bigint")))
    stages = F.filter(F.slice("stages", 1, FIRST_ENTRIES),
                      lambda s: s["stageId"].isNotNull() & s["status"].isNotNull())
    return (parsed_api.filter("connected").select(
        "scope", "poll_id", "poll_ts", "app_id",
        F.exists(writes, lambda w: w > 0).alias("has_shuffle"),
        F.exists(stages, lambda s: (s["status"] == "ACTIVE")
                 & (F.coalesce(s["shuffleWriteBytes"], F.lit(0).cast("bigint")) > 0)).alias("active_shuffle"),
        F.aggregate(writes, F.lit(0).cast("bigint"), lambda acc, w: acc + w).alias("total_shuffle_write")))


def executor_shuffle_io(executors: DataFrame) -> DataFrame:
    """Non-driver snapshots with shuffle reads or writes, labelled 'R:<read> W:<write>'."""
    return (executors.filter((F.col("executor_id") != "driver")
                             & ((F.col("total_shuffle_read") > 0) | (F.col("total_shuffle_write") > 0)))
            .select("scope", "poll_id", "app_id", "executor_id",
                    F.col("total_shuffle_read").alias("shuffle_read"),
                    F.col("total_shuffle_write").alias("shuffle_write"),
                    F.concat(F.lit("R:"), byte_label(F.col("total_shuffle_read")), F.lit(" W:"),
                             byte_label(F.col("total_shuffle_write"))).alias("label")))


def executor_memory_peaks(executors: DataFrame) -> DataFrame:
    """Per executor of an application: snapshots, peak memory, limit, first/last poll."""
    g = executors.groupBy(*EXECUTOR_KEY).agg(
        F.count_distinct("poll_id").alias("snapshots"),
        F.max("memory_used").alias("peak_memory_used"),
        F.max("max_memory").alias("max_memory"),
        F.min("poll_ts").alias("first_poll_ts"),
        F.max("poll_ts").alias("last_poll_ts"),
        F.max_by("completed_tasks", F.struct("poll_id", "pos")).alias("final_completed_tasks"))
    return g.select(*EXECUTOR_KEY, "snapshots", "peak_memory_used", "max_memory",
                    F.when(F.col("max_memory") != 0,
                           F.col("peak_memory_used") / F.col("max_memory")).alias("peak_fraction"),
                    "first_poll_ts", "last_poll_ts", "final_completed_tasks")


def latest_executors(executors: DataFrame) -> DataFrame:
    """Executor snapshots of each scope's last poll that has any."""
    last = executors.groupBy("scope").agg(F.max("poll_id").alias("poll_id"))
    return executors.join(F.broadcast(last), ["scope", "poll_id"])


def executor_overview(live_pods: DataFrame, executors: DataFrame) -> DataFrame:
    """Live executor pods with the metrics of their executor, a label and a busy flag.

    A pod meets its executor by application label and ``spark-exec-id`` label. One
    without the latter meets the executor whose id is its number, whatever the application.
    """
    latest = latest_executors(executors).select(
        F.col("scope").alias("_scope"), F.col("app_id").alias("_app_id"), F.col("executor_id").alias("_executor_id"),
        "active_tasks", "completed_tasks", "total_tasks", "memory_used", "max_memory", "total_input_bytes",
        "total_shuffle_read", "total_shuffle_write", F.lit(True).alias("_has"))
    labelled = F.try_element_at("labels", F.lit("spark-exec-id"))
    pods = live_pods.select(
        "scope", "name", "num", "status", labelled.isNull().alias("by_number"),
        F.try_element_at("labels", F.lit("spark-app-selector")).alias("app_id"),
        F.coalesce(labelled, F.col("num").cast("string")).alias("executor_id"))
    joined = pods.join(latest, (F.col("scope") == F.col("_scope")) & (F.col("executor_id") == F.col("_executor_id"))
                       & (F.col("by_number") | (F.col("app_id") == F.col("_app_id"))), "left")
    label = (F.when(F.col("status") == "removing", F.lit("shutting down..."))
             .when(F.col("_has"), F.format_string("%d active", F.col("active_tasks")))
             .when(F.col("status") == "Pending", F.lit("starting..."))
             .otherwise(F.lit("idle")))
    busy = (F.col("status") == "Running") & F.coalesce(F.col("active_tasks") > 0, F.lit(False))
    return joined.select("scope", "name", "num", "status", label.alias("label"), busy.alias("busy"),
                         "active_tasks", "completed_tasks", "total_tasks", "memory_used",
                         "max_memory", "total_input_bytes", "total_shuffle_read",
                         "total_shuffle_write")


def app_overview(state: DataFrame, pod_scopes: DataFrame, parsed_api: DataFrame, jobs: DataFrame,
                 stages: DataFrame) -> DataFrame:
    """One row per scope: driver or notebook pod, storage, connection, app id, counts.

    ``pod_scopes`` names the scopes with pod polls, so that one whose pods are all gone
    stays in. Jobs and stages are counted in the last connected poll that has their list.
    """
    w = Window.partitionBy("scope").orderBy("entry_seq", "entry_pos", "name")
    drivers = (state.filter(F.col("role").isin("jupyter", "driver"))
               .withColumn("_r", F.row_number().over(w)).filter("_r = 1")
               .select("scope", F.col("name").alias("driver_pod"),
                       F.col("status").alias("driver_status")))
    storage = state.groupBy("scope").agg(F.bool_or(
        (F.col("role") == "minio") & (F.col("status") == "Running")).alias("storage_running"))
    pods_side = (pod_scopes.select("scope").distinct().join(storage, "scope", "left")
                 .join(drivers, "scope", "left"))
    connected_poll = F.when(F.col("connected"), F.col("poll_id"))
    last = parsed_api.groupBy("scope").agg(
        F.max_by("connected", "poll_id").alias("connected"),
        F.max_by("app_id", connected_poll).alias("app_id"),
        F.max(F.when(F.col("jobs").isNotNull(), connected_poll)).alias("_jobs_poll"),
        F.max(F.when(F.col("stages").isNotNull(), connected_poll)).alias("_stages_poll"))
    job_n = jobs.groupBy(F.col("poll_id").alias("_jobs_poll")).agg(F.count(F.lit(1)).alias("jobs"))
    stage_n = stages.groupBy(F.col("poll_id").alias("_stages_poll")).agg(F.count(F.lit(1)).alias("stages"))
    api_side = last.join(job_n, "_jobs_poll", "left").join(stage_n, "_stages_poll", "left")
    connected = F.coalesce("connected", F.lit(False))
    return pods_side.join(api_side, "scope", "full").select(
        "scope", "driver_pod", "driver_status",
        F.coalesce("storage_running", F.lit(False)).alias("storage_running"), connected.alias("connected"),
        F.when(connected, F.lit("spark active")).otherwise(F.lit("idle")).alias("mode_label"),
        "app_id", F.coalesce("jobs", F.lit(0).cast("bigint")).alias("jobs"),
        F.coalesce("stages", F.lit(0).cast("bigint")).alias("stages"))
