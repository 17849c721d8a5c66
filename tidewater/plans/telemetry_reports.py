"""Reports over landed pod polls (``pod_polls``) and Spark API polls (``api_polls``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import api_changes as api
from tidewater.operators import executor_usage
from tidewater.operators import feed as feed_ops
from tidewater.operators import metrics
from tidewater.operators import pod_changes as pods_ops
from tidewater.operators import snapshots as snap
from tidewater.session import job_dir, shared_dir
from tidewater.sources.parquet import parquet_overwrite
from tidewater.sources.tables import read_table


def pod_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pod_polls")


def api_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_polls")


def _parsed_api(spark, tables_dir):
    return snap.parse_api_polls(api_polls(spark, tables_dir))


def _pod_inputs(spark, tables_dir):
    """Landed pod polls, numbered successful polls and per-poll listings.

    The numbered polls and listings feed several joins each; they are
    checkpointed (written once to the shared checkpoint folder) so every
    branch reads the same narrow rows instead of re-parsing the payloads.
    """
    shared_dir(spark)
    raw = pod_polls(spark, tables_dir)
    polls = pods_ops.numbered_polls(raw).checkpoint()
    return raw, polls, pods_ops.listings(raw, polls).checkpoint()


# ------------------------------------------------------------------ snapshots

def pod_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pod listed in each successful pod poll."""
    return snap.pod_snapshots(pod_polls(spark, tables_dir))


def pod_role_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role and readiness of each pod snapshot."""
    return snap.pod_role_readiness(snap.pod_snapshots(pod_polls(spark, tables_dir)))


def job_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 jobs of each connected API poll."""
    return snap.job_snapshots(_parsed_api(spark, tables_dir))


def stage_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 stage attempts of each connected API poll."""
    return snap.stage_snapshots(_parsed_api(spark, tables_dir))


def executor_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every executor of each connected API poll."""
    return snap.executor_snapshots(_parsed_api(spark, tables_dir))


def poll_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope and collector: rows, polls, copies, failures, late polls and gaps."""
    from tidewater.functions.ordering import number_by_id, with_previous
    pods_raw, api_raw = pod_polls(spark, tables_dir), api_polls(spark, tables_dir)
    rows = (pods_raw.groupBy("scope").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("source", F.lit("pods"))
            .unionByName(api_raw.groupBy("scope").agg(F.count(F.lit(1)).alias("rows"))
                         .withColumn("source", F.lit("api"))))
    ledger = snap.poll_ledger(pods_raw, api_raw)
    numbered = number_by_id(ledger, ["scope", "source"], "poll_id")
    gaps = with_previous(numbered, ["scope", "source"], "seq", ["poll_ts"]).withColumn(
        "gap", (F.unix_micros("poll_ts") - F.unix_micros("prev_poll_ts")) / F.lit(1_000_000.0))
    stats = gaps.groupBy("scope", "source").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(~F.col("success")).alias("failed"),
        F.count_if(F.col("late")).alias("late"),
        F.max("gap").alias("max_gap_seconds"),
        F.count_if(F.col("gap") > 5).alias("gaps_over_5s"))
    return (rows.join(stats, ["scope", "source"])
            .select("scope", "source", "rows", "polls",
                    (F.col("rows") - F.col("polls")).alias("repeated_rows"), "failed", "late",
                    "max_gap_seconds", "gaps_over_5s"))


# ------------------------------------------------------------------ pod changes

def pod_phase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver and executor pods seen in a new phase, and any pod seen failed."""
    _, _, lst = _pod_inputs(spark, tables_dir)
    return pods_ops.pod_phase_events(lst).drop("seq")


def pod_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods listed in one successful poll and missing from the next."""
    _, polls, lst = _pod_inputs(spark, tables_dir)
    return pods_ops.pod_deletions(lst, polls).drop("seq")


def pod_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pod state per scope, vanished pods kept as removing for 5 s."""
    _, polls, lst = _pod_inputs(spark, tables_dir)
    return pods_ops.pod_state(lst, polls)


def active_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pod the monitor would use as Spark driver at each successful poll."""
    raw = pod_polls(spark, tables_dir)
    return pods_ops.active_driver(snap.pod_snapshots(raw), snap.successful_pod_polls(raw))


def pod_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous stretches in which a pod stays listed."""
    _, polls, lst = _pod_inputs(spark, tables_dir)
    return pods_ops.pod_lifetimes(lst, polls)


def pod_startup_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First seen, first Pending, first Running and the seconds between, per pod."""
    return pods_ops.pod_startup_latency(snap.with_roles(snap.pod_snapshots(pod_polls(spark, tables_dir))))


def app_executor_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executor pods started, failed and most running at once, per application."""
    return pods_ops.app_executor_churn(snap.with_roles(snap.pod_snapshots(pod_polls(spark, tables_dir))))


def _state_with_entry(spark, tables_dir):
    _, polls, lst = _pod_inputs(spark, tables_dir)
    return pods_ops.pod_state_with_entry(lst, polls)


def live_executor_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live executor pods per scope, numbered by entry into the state."""
    return pods_ops.live_executor_pods(_state_with_entry(spark, tables_dir)).drop("labels")


def pod_lifecycle_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase and absence events of pods, numbered per scope."""
    _, polls, lst = _pod_inputs(spark, tables_dir)
    return pods_ops.lifecycle_events(lst, polls).select(*pods_ops.LIFECYCLE_COLUMNS)


# ------------------------------------------------------------------ API changes

def connection_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connect to and disconnect from a Spark application's API."""
    return api.connection_events(_parsed_api(spark, tables_dir))


def shuffle_onset_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages that start writing shuffle data."""
    return api.shuffle_onset_events(api.stage_observations(_parsed_api(spark, tables_dir)))


def stage_completion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages first seen complete."""
    return api.stage_completion_events(api.stage_observations(_parsed_api(spark, tables_dir)))


def app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection, shuffle-onset and completion events, numbered per scope."""
    return api.app_events(_parsed_api(spark, tables_dir)).select(*api.APP_EVENT_COLUMNS)


def stage_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First seen, active and completed times of each stage attempt."""
    return api.stage_timelines(snap.stage_snapshots(_parsed_api(spark, tables_dir)))


# ------------------------------------------------------------------ feed

def activity_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, polls, lst = _pod_inputs(spark, tables_dir)
    return feed_ops.activity_feed(pods_ops.lifecycle_event_rows(lst, polls),
                                  api.app_event_rows(_parsed_api(spark, tables_dir)))


def recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 newest feed events of each scope."""
    return feed_ops.recent_events(activity_feed_rows(spark, tables_dir), 50)


def events_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events after a reader's cursor of 100 in every scope."""
    return feed_ops.events_since(activity_feed_rows(spark, tables_dir), 100)


# ------------------------------------------------------------------ metrics

def _executors(spark, tables_dir):
    return snap.executor_snapshots(_parsed_api(spark, tables_dir))


def format_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable memory and byte labels per executor snapshot."""
    return metrics.format_bytes(_executors(spark, tables_dir))


def task_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed-task fraction and label per executor snapshot with tasks."""
    return metrics.task_progress(_executors(spark, tables_dir))


def executor_io_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input, output and shuffle-write activity per executor snapshot."""
    return metrics.executor_io_deltas(_executors(spark, tables_dir))


def shuffle_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of possible exchange partners of each executor that writes shuffle data."""
    return metrics.shuffle_peers(_executors(spark, tables_dir))


def executor_idle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each executor stood idle, and beyond the idle timeout."""
    return metrics.executor_idle_time(_executors(spark, tables_dir))


def shuffle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle presence and totals per connected API poll."""
    return metrics.shuffle_summary(_parsed_api(spark, tables_dir))


def executor_shuffle_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle read and write per non-driver executor snapshot that has any."""
    return metrics.executor_shuffle_io(_executors(spark, tables_dir))


def executor_memory_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak memory against its limit per executor of each application."""
    return metrics.executor_memory_peaks(_executors(spark, tables_dir))


def executor_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live executor pods with their executor's metrics, label and busy flag."""
    live = pods_ops.live_executor_pods(_state_with_entry(spark, tables_dir))
    return metrics.executor_overview(live, _executors(spark, tables_dir))


def app_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per scope."""
    parsed = _parsed_api(spark, tables_dir)
    return metrics.app_overview(_state_with_entry(spark, tables_dir), pod_polls(spark, tables_dir), parsed,
                                snap.job_snapshots(parsed), snap.stage_snapshots(parsed))


# ------------------------------------------------------------------ published jobs

def telemetry_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll ledger and the four snapshot tables, published; returns the ledger."""
    from tidewater.plans import telemetry_jobs
    from tidewater.sources.polls import read_api_polls, read_pod_polls
    return telemetry_jobs.telemetry_snapshot_ingest(
        spark, read_pod_polls(spark, f"{tables_dir}/pod_polls.parquet"),
        read_api_polls(spark, f"{tables_dir}/api_polls.parquet"), job_dir(spark, "telemetry", "ingest"))


def executor_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours that each application's executor pods ran, per clock hour."""
    raw = pod_polls(spark, tables_dir)
    hours = executor_usage.executor_hours(snap.with_roles(snap.pod_snapshots(raw)), pods_ops.numbered_polls(raw))
    return parquet_overwrite(hours, job_dir(spark, "telemetry", "executor_hours"), "executor_hours")


def executor_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executor pods that failed or ended, and what their executors did and held just before."""
    _, polls, lst = _pod_inputs(spark, tables_dir)
    return executor_usage.executor_losses(pods_ops.lifecycle_events(lst, polls), lst,
                                          snap.executor_snapshots(_parsed_api(spark, tables_dir)))


def pod_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pod event table and current pod state table, published; returns the events."""
    from tidewater.plans import telemetry_jobs
    return telemetry_jobs.pod_lifecycle_job(spark, pod_polls(spark, tables_dir),
                                            job_dir(spark, "telemetry", "pod_lifecycle"))


def spark_app_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API event table and job, stage and executor snapshots, published; returns the events."""
    from tidewater.plans import telemetry_jobs
    return telemetry_jobs.spark_app_events_job(spark, api_polls(spark, tables_dir),
                                               job_dir(spark, "telemetry", "app_events"))


def activity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered activity feed, appended to an append-only table."""
    from tidewater.plans import telemetry_jobs
    from tidewater.session import fresh_dir
    return telemetry_jobs.activity_feed_job(spark, pod_polls(spark, tables_dir),
                                            api_polls(spark, tables_dir),
                                            fresh_dir(spark, "telemetry", "activity_feed"))


def state_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per scope with pods, connection, jobs, stages, executors, events."""
    from tidewater.plans import telemetry_jobs
    return telemetry_jobs.state_document(pod_polls(spark, tables_dir), api_polls(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the snapshot and metric reports return; tests compare them with Spark.
CONNECTED_API_POLLS_SQL = """
SELECT *, json_extract_string(applications, '$[0].id') AS app_id
FROM (SELECT * FROM api_polls QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY landed_ts) = 1) p
WHERE driver_found AND json_valid(applications) AND json_type(applications) = 'ARRAY'
  AND json_array_length(applications) > 0
"""


def _entries_sql(list_col: str, cap: str) -> str:
    n = f"CAST(json_array_length({list_col}) AS BIGINT)"
    n = f"least({n}, {cap})" if cap else n
    return f"""
SELECT scope, poll_id, poll_ts, app_id, CAST(i AS INTEGER) AS pos,
       json_extract({list_col}, '$[' || i || ']') AS x
FROM ({CONNECTED_API_POLLS_SQL}) c, LATERAL range({n}) r(i)
WHERE json_valid({list_col}) AND json_type({list_col}) = 'ARRAY'
"""


EXECUTOR_SNAPSHOTS_SQL = f"""
SELECT scope, poll_id, poll_ts, app_id, pos, json_extract_string(x, '$.id') AS executor_id,
       COALESCE(CAST(json_extract(x, '$.isActive') AS BOOLEAN), FALSE) AS is_active,
       COALESCE(CAST(json_extract(x, '$.totalTasks') AS INTEGER), 0) AS total_tasks,
       COALESCE(CAST(json_extract(x, '$.activeTasks') AS INTEGER), 0) AS active_tasks,
       COALESCE(CAST(json_extract(x, '$.completedTasks') AS INTEGER), 0) AS completed_tasks,
       COALESCE(CAST(json_extract(x, '$.totalShuffleRead') AS BIGINT), 0) AS total_shuffle_read,
       COALESCE(CAST(json_extract(x, '$.totalShuffleWrite') AS BIGINT), 0) AS total_shuffle_write,
       COALESCE(CAST(json_extract(x, '$.totalInputBytes') AS BIGINT), 0) AS total_input_bytes,
       COALESCE(CAST(json_extract(x, '$.totalOutputBytes') AS BIGINT), 0) AS total_output_bytes,
       COALESCE(CAST(json_extract(x, '$.memoryUsed') AS BIGINT), 0) AS memory_used,
       COALESCE(CAST(json_extract(x, '$.maxMemory') AS BIGINT), 0) AS max_memory
FROM ({_entries_sql('executors', '')}) e
WHERE json_extract_string(x, '$.id') IS NOT NULL
"""

JOB_SNAPSHOTS_SQL = f"""
SELECT scope, poll_id, poll_ts, app_id, pos, CAST(json_extract(x, '$.jobId') AS INTEGER) AS job_id,
       json_extract_string(x, '$.status') AS status,
       COALESCE(CAST(json_extract(x, '$.numTasks') AS INTEGER), 0) AS num_tasks,
       COALESCE(CAST(json_extract(x, '$.numCompletedTasks') AS INTEGER), 0) AS num_completed_tasks,
       COALESCE(CAST(json_extract(x, '$.stageIds') AS INTEGER[]), []) AS stage_ids
FROM ({_entries_sql('jobs', '20')}) e
WHERE json_extract(x, '$.jobId') IS NOT NULL AND json_extract_string(x, '$.status') IS NOT NULL
"""

STAGE_SNAPSHOTS_SQL = f"""
SELECT scope, poll_id, poll_ts, app_id, pos, CAST(json_extract(x, '$.stageId') AS INTEGER) AS stage_id,
       COALESCE(CAST(json_extract(x, '$.attemptId') AS INTEGER), 0) AS attempt_id,
       COALESCE(json_extract_string(x, '$.name'), '') AS name,
       json_extract_string(x, '$.status') AS status,
       COALESCE(CAST(json_extract(x, '$.numTasks') AS INTEGER), 0) AS num_tasks,
       COALESCE(CAST(json_extract(x, '$.numCompleteTasks') AS INTEGER), 0) AS num_complete_tasks,
       COALESCE(CAST(json_extract(x, '$.inputBytes') AS BIGINT), 0) AS input_bytes,
       COALESCE(CAST(json_extract(x, '$.outputBytes') AS BIGINT), 0) AS output_bytes,
       COALESCE(CAST(json_extract(x, '$.shuffleReadBytes') AS BIGINT), 0) AS shuffle_read_bytes,
       COALESCE(CAST(json_extract(x, '$.shuffleWriteBytes') AS BIGINT), 0) AS shuffle_write_bytes
FROM ({_entries_sql('stages', '20')}) e
WHERE json_extract(x, '$.stageId') IS NOT NULL AND json_extract_string(x, '$.status') IS NOT NULL
"""

TASK_PROGRESS_SQL = f"""
SELECT scope, poll_id, app_id, executor_id, CAST(completed_tasks AS DOUBLE) / total_tasks AS progress,
       CAST(completed_tasks AS VARCHAR) || '/' || CAST(total_tasks AS VARCHAR) AS label
FROM ({EXECUTOR_SNAPSHOTS_SQL}) s WHERE total_tasks > 0
"""

EXECUTOR_MEMORY_PEAKS_SQL = f"""
SELECT scope, app_id, executor_id, COUNT(DISTINCT poll_id) AS snapshots,
       MAX(memory_used) AS peak_memory_used, MAX(max_memory) AS max_memory,
       CASE WHEN MAX(max_memory) <> 0 THEN MAX(memory_used) / MAX(max_memory) END AS peak_fraction,
       MIN(poll_ts) AS first_poll_ts, MAX(poll_ts) AS last_poll_ts,
       arg_max(completed_tasks, poll_id * 100000 + pos) AS final_completed_tasks
FROM ({EXECUTOR_SNAPSHOTS_SQL}) s GROUP BY scope, app_id, executor_id
"""

STAGE_TIMELINES_SQL = f"""
SELECT scope, app_id, stage_id, attempt_id, MIN(poll_ts) AS first_seen,
       MIN(poll_ts) FILTER (WHERE status = 'ACTIVE') AS first_active,
       MIN(poll_ts) FILTER (WHERE status = 'COMPLETE') AS completed,
       arg_max(status, poll_id * 100 + pos) AS last_status, COUNT(DISTINCT poll_id) AS observations,
       arg_max(num_tasks, poll_id * 100 + pos) AS num_tasks,
       MAX(shuffle_write_bytes) AS max_shuffle_write_bytes, MAX(input_bytes) AS max_input_bytes
FROM ({STAGE_SNAPSHOTS_SQL}) s GROUP BY scope, app_id, stage_id, attempt_id
"""

CONNECTION_EVENTS_SQL = """
WITH p AS (
  SELECT scope, poll_id, poll_ts,
         COALESCE(driver_found AND json_valid(applications) AND json_type(applications) = 'ARRAY'
                  AND json_array_length(applications) > 0, FALSE) AS connected,
         json_extract_string(applications, '$[0].id') AS first_app
  FROM api_polls QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY landed_ts) = 1),
q AS (SELECT *, COALESCE(lag(connected) OVER (PARTITION BY scope ORDER BY poll_id), FALSE) AS before FROM p)
SELECT scope, poll_id, poll_ts, CASE WHEN connected THEN 'connect' ELSE 'disconnect' END AS kind,
       CASE WHEN connected THEN first_app END AS app_id,
       CASE WHEN connected THEN '[OK] Connected to Spark Driver API'
            ELSE '[DISCONNECT] Spark Driver disconnected' END AS message
FROM q WHERE connected <> before
"""

SHUFFLE_SUMMARY_SQL = f"""
WITH ex AS (SELECT poll_id, bool_or(total_shuffle_write > 0) AS any_write,
                   SUM(total_shuffle_write) AS total FROM ({EXECUTOR_SNAPSHOTS_SQL}) s GROUP BY poll_id),
st AS (SELECT poll_id, bool_or(status = 'ACTIVE' AND shuffle_write_bytes > 0) AS active
       FROM ({STAGE_SNAPSHOTS_SQL}) s GROUP BY poll_id)
SELECT c.scope, c.poll_id, c.poll_ts, c.app_id,
       CASE WHEN json_valid(c.executors) AND json_type(c.executors) = 'ARRAY'
            THEN COALESCE(ex.any_write, FALSE) END AS has_shuffle,
       CASE WHEN json_valid(c.stages) AND json_type(c.stages) = 'ARRAY'
            THEN COALESCE(st.active, FALSE) END AS active_shuffle,
       CASE WHEN json_valid(c.executors) AND json_type(c.executors) = 'ARRAY'
            THEN CAST(COALESCE(ex.total, 0) AS BIGINT) END AS total_shuffle_write
FROM ({CONNECTED_API_POLLS_SQL}) c LEFT JOIN ex USING (poll_id) LEFT JOIN st USING (poll_id)
"""

POD_ROLE_READINESS_SQL = """
WITH s AS (
  SELECT * FROM (SELECT * FROM pod_polls
                 QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY landed_ts) = 1) p
  WHERE ok AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
i AS (
  SELECT scope, poll_id, CAST(i AS INTEGER) AS pos, json_extract(payload, '$.items[' || i || ']') AS x
  FROM s, LATERAL range(CAST(COALESCE(json_array_length(payload, '$.items'), 0) AS BIGINT)) r(i)),
n AS (
  SELECT scope, poll_id, pos, COALESCE(json_extract_string(x, '$.metadata.name'), 'unknown') AS name,
         json_exists(x, '$.metadata.labels."spark-role"') AS has_spark_role,
         json_extract_string(x, '$.metadata.labels."spark-role"') AS spark_role,
         json_extract_string(x, '$.metadata.labels.app') AS app,
         COALESCE(json_array_length(x, '$.status.containerStatuses'), 0) AS containers,
         from_json(json_extract(x, '$.status.containerStatuses'), '["json"]') AS cs
  FROM i)
SELECT scope, poll_id, pos, name,
       CASE WHEN has_spark_role THEN spark_role
            WHEN app = 'minio' THEN 'minio' WHEN app = 'spark-history' THEN 'history'
            WHEN app = 'jupyter-spark' THEN 'jupyter'
            WHEN starts_with(name, 'spark-operator') THEN 'operator' ELSE 'unknown' END AS role,
       containers > 0 AND COALESCE(list_bool_and(list_transform(cs,
           lambda c: COALESCE(TRY_CAST(json_extract(c, '$.ready') AS BOOLEAN), FALSE))), FALSE) AS ready
FROM n
"""

SHUFFLE_PEERS_SQL = f"""
WITH e AS (SELECT *, total_shuffle_write - COALESCE(LAG(total_shuffle_write) OVER (
                     PARTITION BY scope, app_id, executor_id ORDER BY poll_id), 0) AS shuffle_write_delta
           FROM ({EXECUTOR_SNAPSHOTS_SQL}) s WHERE executor_id <> 'driver'),
p AS (SELECT poll_id, COUNT(DISTINCT executor_id) - 1 AS peers FROM e GROUP BY poll_id)
SELECT scope, poll_id, app_id, executor_id, shuffle_write_delta, peers
FROM e JOIN p USING (poll_id) WHERE shuffle_write_delta > 0
"""

EXECUTOR_IDLE_TIME_SQL = f"""
WITH e AS (SELECT scope, app_id, executor_id, poll_id, epoch_us(poll_ts) / 1e6 AS second, active_tasks = 0 AS idle,
                  COUNT(*) FILTER (WHERE active_tasks <> 0) OVER (
                    PARTITION BY scope, app_id, executor_id ORDER BY poll_id) AS stretch
           FROM ({EXECUTOR_SNAPSHOTS_SQL}) s WHERE executor_id <> 'driver'),
i AS (SELECT scope, app_id, executor_id, MAX(second) - MIN(second) AS seconds FROM e WHERE idle
      GROUP BY scope, app_id, executor_id, stretch),
t AS (SELECT scope, app_id, executor_id, SUM(seconds) AS idle_seconds, MAX(seconds) AS longest_idle_seconds,
             SUM(GREATEST(seconds - 120, 0)) AS overstay_seconds FROM i GROUP BY scope, app_id, executor_id),
w AS (SELECT scope, app_id, executor_id, MAX(second) - MIN(second) AS seen_seconds FROM e GROUP BY scope, app_id, executor_id)
SELECT w.scope, w.app_id, w.executor_id, seen_seconds, COALESCE(idle_seconds, 0) AS idle_seconds,
       COALESCE(longest_idle_seconds, 0) AS longest_idle_seconds, COALESCE(overstay_seconds, 0) AS overstay_seconds
FROM w LEFT JOIN t ON w.scope = t.scope AND w.app_id IS NOT DISTINCT FROM t.app_id AND w.executor_id = t.executor_id
"""

# One row per pod of each successful listing, with its application.
LISTED_PODS_SQL = """
SELECT scope, poll_id, poll_ts, pos, COALESCE(json_extract_string(x, '$.status.phase'), 'Unknown') AS phase,
       json_extract_string(x, '$.metadata.labels."spark-app-selector"') AS app_id
FROM (SELECT scope, poll_id, poll_ts, CAST(i AS INTEGER) AS pos, json_extract(payload, '$.items[' || i || ']') AS x
      FROM (SELECT * FROM pod_polls WHERE ok AND json_valid(payload) AND json_type(payload) = 'OBJECT'
            QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY landed_ts) = 1) s,
           LATERAL range(CAST(COALESCE(json_array_length(payload, '$.items'), 0) AS BIGINT)) r(i)) i
"""

EXECUTOR_HOURS_SQL = f"""
WITH p AS (SELECT poll_id, poll_ts, LEAD(poll_ts) OVER (PARTITION BY scope ORDER BY poll_id) AS until
           FROM (SELECT DISTINCT scope, poll_id, poll_ts FROM pod_polls
                 WHERE ok AND json_valid(payload) AND json_type(payload) = 'OBJECT') s),
c AS (SELECT l.scope, l.app_id, l.poll_id, p.poll_ts, until, COUNT(*) FILTER (WHERE phase = 'Running') AS running,
             COUNT(*) FILTER (WHERE phase = 'Pending') AS pending
      FROM ({LISTED_PODS_SQL}) l JOIN p USING (poll_id) JOIN ({POD_ROLE_READINESS_SQL}) r USING (poll_id, pos)
      WHERE role = 'executor' AND phase IN ('Running', 'Pending') AND until > p.poll_ts GROUP BY ALL),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', poll_ts), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR))
             AS hour FROM c),
m AS (SELECT *, epoch_us(least(until, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(poll_ts, hour)) AS micros FROM h)
SELECT scope, app_id, hour, SUM(running * micros) / 1e6 AS running_seconds,
       SUM(pending * micros) / 1e6 AS pending_seconds, MAX(running) AS peak_running
FROM m GROUP BY scope, app_id, hour
"""
