"""Landed telemetry polls -> poll ledgers and snapshot tables.

Landed rows of one poll can appear twice (identical copies). Payloads are
parsed with narrow schemas in the scan stage, before any shuffle, so only the
fields the snapshots need travel; copies are then dropped on the narrow rows
(``poll_id`` plus the array position), never on the raw multi-kilobyte text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_schemas import (
    APPLICATIONS_SCHEMA, EXECUTORS_SCHEMA, JOBS_SCHEMA, POD_LIST_SCHEMA, STAGES_SCHEMA,
    parse_array, parse_object)

LATE_AFTER_SECONDS = 60
FIRST_ENTRIES = 20
POLL_KEY = ["scope", "poll_id", "poll_ts"]


def landed_late(landed_ts: Column | str = "landed_ts", poll_ts: Column | str = "poll_ts") -> Column:
    """Whether a poll landed more than ``LATE_AFTER_SECONDS`` after it was taken."""
    return (F.unix_micros(landed_ts) - F.unix_micros(poll_ts)) > LATE_AFTER_SECONDS * 1_000_000


# --------------------------------------------------------------------------- pods

def parse_pod_polls(pod_polls: DataFrame) -> DataFrame:
    """Per landed row: key columns, ``success`` and the parsed listing ``doc``."""
    doc = parse_object(F.col("payload"), POD_LIST_SCHEMA)
    return (pod_polls.select("scope", "poll_id", "poll_ts", "landed_ts", "ok", doc.alias("doc"))
            .withColumn("success", F.coalesce(F.col("ok"), F.lit(False)) & F.col("doc").isNotNull()))


def pod_poll_success(ok: Column, payload: Column) -> Column:
    """Whether a pod listing succeeded: its command did, and it is a JSON object."""
    return F.coalesce(ok, F.lit(False)) & parse_object(payload, POD_LIST_SCHEMA).isNotNull()


def api_poll_success(driver_found: Column, applications: Column) -> Column:
    """Whether an API poll reached an application: a driver was found, and it lists one at least."""
    return (F.coalesce(driver_found, F.lit(False))
            & F.coalesce(F.size(parse_array(applications, APPLICATIONS_SCHEMA)) > 0, F.lit(False)))


def ledger_rows(polls: DataFrame, source: str, success: Column) -> DataFrame:
    """One ledger row per landed poll, copies included."""
    return polls.select("scope", F.lit(source).alias("source"), "poll_id", "poll_ts", "landed_ts",
                        success.alias("success"), landed_late().alias("late"))


def pod_ledger_rows(pod_polls: DataFrame) -> DataFrame:
    return ledger_rows(pod_polls, "pods", pod_poll_success(F.col("ok"), F.col("payload")))


def api_ledger_rows(api_polls: DataFrame) -> DataFrame:
    return ledger_rows(api_polls, "api", api_poll_success(F.col("driver_found"), F.col("applications")))


def pod_poll_ledger(pod_polls: DataFrame) -> DataFrame:
    """One row per distinct pod poll: scope, poll_id, poll_ts, landed_ts, success, late."""
    return pod_ledger_rows(pod_polls).drop("source").dropDuplicates(["poll_id"])


def successful_pod_polls(pod_polls: DataFrame) -> DataFrame:
    """Distinct successful pod polls: scope, poll_id, poll_ts."""
    return pod_poll_ledger(pod_polls).filter("success").select(*POLL_KEY)


def role_expr(labels: Column, name: Column) -> Column:
    """Pod role by first match: the spark-role label's value (any value), then
    the app label (minio, spark-history, jupyter-spark), then an operator name
    prefix, else 'unknown'. A plain 'role' label is not read."""
    app = F.try_element_at(labels, F.lit("app"))
    return (F.when(F.map_contains_key(labels, "spark-role"),
                   F.try_element_at(labels, F.lit("spark-role")))
            .when(app == "minio", F.lit("minio"))
            .when(app == "spark-history", F.lit("history"))
            .when(app == "jupyter-spark", F.lit("jupyter"))
            .when(name.startswith("spark-operator"), F.lit("operator"))
            .otherwise(F.lit("unknown")))


def pod_snapshots(pod_polls: DataFrame) -> DataFrame:
    """One row per pod listed in each successful poll, with defaults applied.

    Columns: scope, poll_id, poll_ts, pos, name, phase, created, labels,
    containers, ready.
    """
    return pod_items(pod_polls).dropDuplicates(["poll_id", "pos"])


def pod_fields(item: Column) -> list[Column]:
    """name, phase, created, labels, containers and ready of one listed pod, with defaults."""
    statuses = item["status"]["containerStatuses"]
    containers = F.coalesce(F.size(statuses), F.lit(0))
    return [
        F.coalesce(item["metadata"]["name"], F.lit("unknown")).alias("name"),
        F.coalesce(item["status"]["phase"], F.lit("Unknown")).alias("phase"),
        F.try_to_timestamp(item["metadata"]["creationTimestamp"]).alias("created"),
        F.coalesce(item["metadata"]["labels"], F.create_map().cast("map<string,string>")).alias("labels"),
        containers.cast("int").alias("containers"),
        ((containers > 0) & F.coalesce(F.forall(statuses, lambda s: F.coalesce(s["ready"], F.lit(False))),
                                       F.lit(False))).alias("ready")]


def pod_items(pod_polls: DataFrame) -> DataFrame:
    """Pod snapshot rows before landed copies of a poll are dropped (no shuffle)."""
    parsed = parse_pod_polls(pod_polls).filter("success")
    items = parsed.select(*POLL_KEY, F.posexplode(F.coalesce(
        F.col("doc.items"), F.array().cast("array<struct<metadata: struct<name: string, "
                                           "labels: map<string, string>, creationTimestamp: string>, "
                                           "status: struct<phase: string, containerStatuses: "
                                           "array<struct<ready: boolean>>>>>"))).alias("pos", "item"))
    return items.select(*POLL_KEY, F.col("pos").cast("int").alias("pos"), *pod_fields(F.col("item")))


def with_roles(pods: DataFrame) -> DataFrame:
    """Add ``role`` to pod snapshots."""
    return pods.withColumn("role", role_expr(F.col("labels"), F.col("name")))


def pod_role_readiness(pods: DataFrame) -> DataFrame:
    """scope, poll_id, pos, name, role, ready per pod snapshot."""
    return with_roles(pods).select("scope", "poll_id", "pos", "name", "role", "ready")


# ---------------------------------------------------------------------- Spark API

def parse_api_polls(api_polls: DataFrame) -> DataFrame:
    """``parse_api_rows`` with landed copies of a poll dropped."""
    return parse_api_rows(api_polls).dropDuplicates(["poll_id"])


def parse_api_rows(api_polls: DataFrame) -> DataFrame:
    """Per landed API poll: key, landed_ts, connected, app_id and parsed lists.

    Connected = a driver was found and the application list is a non-empty
    JSON array; the application is its first entry. The lists are parsed
    with narrow schemas and are null when missing or not a JSON array.
    """
    apps = parse_array(F.col("applications"), APPLICATIONS_SCHEMA)
    return api_polls.select(
        "scope", "poll_id", "poll_ts", "landed_ts",
        (F.coalesce(F.col("driver_found"), F.lit(False))
         & F.coalesce(F.size(apps) > 0, F.lit(False))).alias("connected"),
        F.get(apps, 0)["id"].alias("app_id"),
        parse_array(F.col("jobs"), JOBS_SCHEMA).alias("jobs"),
        parse_array(F.col("stages"), STAGES_SCHEMA).alias("stages"),
        parse_array(F.col("executors"), EXECUTORS_SCHEMA).alias("executors"))


def api_poll_ledger(api_polls: DataFrame) -> DataFrame:
    """One row per distinct API poll: scope, poll_id, poll_ts, landed_ts, success, late."""
    return api_ledger_rows(api_polls).drop("source").dropDuplicates(["poll_id"])


def _connected(parsed: DataFrame, list_col: str) -> DataFrame:
    return parsed.filter(F.col("connected") & F.col(list_col).isNotNull())


def job_snapshots(parsed_api: DataFrame) -> DataFrame:
    """The first 20 jobs (array order) of each connected poll; entries without id or status skipped."""
    rows = _connected(parsed_api, "jobs").select(
        *POLL_KEY, "app_id",
        F.posexplode(F.slice("jobs", 1, FIRST_ENTRIES)).alias("pos", "j"))
    return (rows.filter(F.col("j.jobId").isNotNull() & F.col("j.status").isNotNull())
            .select(*POLL_KEY, "app_id", F.col("pos").cast("int").alias("pos"),
                    F.col("j.jobId").alias("job_id"), F.col("j.status").alias("status"),
                    F.coalesce("j.numTasks", F.lit(0)).alias("num_tasks"),
                    F.coalesce("j.numCompletedTasks", F.lit(0)).alias("num_completed_tasks"),
                    F.coalesce("j.stageIds", F.array().cast("array<int>")).alias("stage_ids")))


def stage_entries(parsed_api: DataFrame) -> DataFrame:
    """The first 20 stage attempts of each connected poll, keeping the raw name (may be null)."""
    rows = _connected(parsed_api, "stages").select(
        *POLL_KEY, "app_id",
        F.posexplode(F.slice("stages", 1, FIRST_ENTRIES)).alias("pos", "s"))
    zero = F.lit(0)
    return (rows.filter(F.col("s.stageId").isNotNull() & F.col("s.status").isNotNull())
            .select(*POLL_KEY, "app_id", F.col("pos").cast("int").alias("pos"),
                    F.col("s.stageId").alias("stage_id"),
                    F.coalesce("s.attemptId", zero).alias("attempt_id"),
                    F.col("s.name").alias("raw_name"),
                    F.col("s.status").alias("status"),
                    F.coalesce("s.numTasks", zero).alias("num_tasks"),
                    F.coalesce("s.numCompleteTasks", zero).alias("num_complete_tasks"),
                    F.coalesce("s.inputBytes", zero.cast("bigint")).alias("input_bytes"),
                    F.coalesce("s.outputBytes", zero.cast("bigint")).alias("output_bytes"),
                    F.coalesce("s.shuffleReadBytes", zero.cast("bigint")).alias("shuffle_read_bytes"),
                    F.coalesce("s.shuffleWriteBytes", zero.cast("bigint")).alias("shuffle_write_bytes")))


STAGE_COLUMNS = ["scope", "poll_id", "poll_ts", "app_id", "pos", "stage_id", "attempt_id", "name",
                 "status", "num_tasks", "num_complete_tasks", "input_bytes", "output_bytes",
                 "shuffle_read_bytes", "shuffle_write_bytes"]


def stage_snapshots(parsed_api: DataFrame) -> DataFrame:
    """Stage snapshot rows with the name defaulting to ''."""
    return (stage_entries(parsed_api)
            .withColumn("name", F.coalesce("raw_name", F.lit(""))).select(*STAGE_COLUMNS))


def executor_snapshots(parsed_api: DataFrame) -> DataFrame:
    """Every executor (driver included) of each connected poll; missing numbers are 0."""
    rows = _connected(parsed_api, "executors").select(
        *POLL_KEY, "app_id", F.posexplode("executors").alias("pos", "e"))
    zi, zl = F.lit(0), F.lit(0).cast("bigint")
    return (rows.filter(F.col("e.id").isNotNull())
            .select(*POLL_KEY, "app_id", F.col("pos").cast("int").alias("pos"),
                    F.col("e.id").alias("executor_id"),
                    F.coalesce("e.isActive", F.lit(False)).alias("is_active"),
                    F.coalesce("e.totalTasks", zi).alias("total_tasks"),
                    F.coalesce("e.activeTasks", zi).alias("active_tasks"),
                    F.coalesce("e.completedTasks", zi).alias("completed_tasks"),
                    F.coalesce("e.totalShuffleRead", zl).alias("total_shuffle_read"),
                    F.coalesce("e.totalShuffleWrite", zl).alias("total_shuffle_write"),
                    F.coalesce("e.totalInputBytes", zl).alias("total_input_bytes"),
                    F.coalesce("e.totalOutputBytes", zl).alias("total_output_bytes"),
                    F.coalesce("e.memoryUsed", zl).alias("memory_used"),
                    F.coalesce("e.maxMemory", zl).alias("max_memory")))


def poll_ledger(pod_polls: DataFrame, api_polls: DataFrame) -> DataFrame:
    """Both ledgers in one table with ``source`` 'pods' or 'api'."""
    rows = pod_ledger_rows(pod_polls).unionByName(api_ledger_rows(api_polls))
    return rows.dropDuplicates(["source", "poll_id"])
