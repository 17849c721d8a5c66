"""Reports over Spark event logs landed as lines (``run_log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import run_history as rh
from tidewater.operators import sketches, snapshots
from tidewater.operators.application_audit import application_audit as audit_applications
from tidewater.operators.stage_failures import stage_failure_predictions
from tidewater.plans.telemetry_reports import CONNECTED_API_POLLS_SQL, LISTED_PODS_SQL, POD_ROLE_READINESS_SQL
from tidewater.session import job_dir
from tidewater.sources.eventlog import event_table, parse_event_lines, read_event_log_folder
from tidewater.sources.parquet import parquet_overwrite
from tidewater.sources.tables import read_table


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log_lines")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_event_lines(log_lines(spark, tables_dir))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage attempt of every logged run; published as Parquet."""
    hist = rh.run_history(events(spark, tables_dir)).select(*rh.RUN_HISTORY_COLUMNS)
    path = job_dir(spark, "history", "run_history")
    return parquet_overwrite(hist, path, "run_history")


def folder_run_history(spark: SparkSession, log_uri: str, out_dir: str) -> DataFrame:
    """``run_history`` of a folder of Spark event logs, published as Parquet under ``out_dir``."""
    hist = rh.run_history(parse_event_lines(read_event_log_folder(spark, log_uri))).select(*rh.RUN_HISTORY_COLUMNS)
    return parquet_overwrite(hist, f"{out_dir.rstrip('/')}/run_history", "run_history")


def event_log_import(spark: SparkSession, log_uri: str, out_dir: str) -> DataFrame:
    """A folder of Spark event logs as the table ``log_events``; lines that are no events go to
    ``unreadable_log_lines``."""
    lines, out = read_event_log_folder(spark, log_uri), out_dir.rstrip("/")
    parquet_overwrite(rh.quarantine_lines(lines), f"{out}/unreadable_log_lines", "unreadable_log_lines")
    return parquet_overwrite(event_table(lines), f"{out}/log_events", "log_events")


def job_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged job: times, result and stage count."""
    return rh.job_run_history(events(spark, tables_dir))


def app_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per event log."""
    return rh.app_run_summary(events(spark, tables_dir))


def executor_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per executor of each logged run: tasks, failures, run time and bytes."""
    return rh.executor_run_history(events(spark, tables_dir))


def failed_task_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed task in the logs with its stage, executor and reason."""
    return rh.failed_task_report(events(spark, tables_dir))


def recurring_run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished runs of recurring applications against the run before."""
    return rh.recurring_run_comparison(rh.app_run_summary(events(spark, tables_dir)))


def run_setting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark settings that differ between a finished run and the run of the same name before."""
    return rh.run_setting_changes(rh.app_run_summary(events(spark, tables_dir)),
                                  rh.run_settings(log_lines(spark, tables_dir)))


def application_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every application in pod polls, API polls or event logs, and where it was found."""
    pods = snapshots.with_roles(snapshots.pod_snapshots(read_table(spark, tables_dir, "pod_polls")))
    audit = audit_applications(pods, snapshots.parse_api_polls(read_table(spark, tables_dir, "api_polls")),
                               rh.app_run_summary(events(spark, tables_dir)))
    return parquet_overwrite(audit, job_dir(spark, "history", "application_audit"), "application_audit")


def task_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slowest task of each stage attempt against the typical one."""
    return rh.task_skew_report(events(spark, tables_dir))


def app_task_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks running at once, and time without any, per application."""
    return rh.app_task_concurrency(events(spark, tables_dir))


def event_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable event-log lines, written beside the run history."""
    bad = rh.quarantine_lines(log_lines(spark, tables_dir))
    path = job_dir(spark, "history", "quarantine")
    return parquet_overwrite(bad, path, "event_log_quarantine")


def stage_totals_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last API stage figures against event-log totals."""
    stages = snapshots.stage_snapshots(snapshots.parse_api_polls(read_table(spark, tables_dir, "api_polls")))
    return rh.stage_totals_reconcile(stages, rh.run_history(events(spark, tables_dir)))


def approx_task_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile task run time per application."""
    t = rh.task_ends(events(spark, tables_dir)).filter(F.col("run_time_ms").isNotNull())
    q = sketches.approx_quantiles(t, ["app_id"], "run_time_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return q


def stage_failure_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure predictions per stage attempt from a model trained on the run history."""
    return stage_failure_predictions(rh.run_history(events(spark, tables_dir)))


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the reports above return; tests compare the Spark results with them.
PARSED_EVENTS_SQL = """
SELECT log_path, line_no, line,
       regexp_replace(string_split(log_path, '/')[-1], '\\.inprogress$', '') AS app_id,
       NOT ends_with(log_path, '.inprogress') AS finished,
       json_extract_string(line, '$.Event') AS event
FROM run_log_lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  AND json_extract_string(line, '$.Event') IS NOT NULL
"""

TASK_ENDS_SQL = f"""
SELECT app_id, finished,
       CAST(json_extract(line, '$."Stage ID"') AS INTEGER) AS stage_id,
       CAST(json_extract(line, '$."Stage Attempt ID"') AS INTEGER) AS attempt_id,
       CAST(json_extract(line, '$."Task Info"."Task ID"') AS BIGINT) AS task_id,
       json_extract_string(line, '$."Task Info"."Executor ID"') AS executor_id,
       COALESCE(CAST(json_extract(line, '$."Task Info".Failed') AS BOOLEAN), FALSE) AS failed,
       CAST(json_extract(line, '$."Task Info"."Launch Time"') AS BIGINT) AS launch_ms,
       CAST(json_extract(line, '$."Task Info"."Finish Time"') AS BIGINT) AS finish_ms,
       json_extract_string(line, '$."Task End Reason".Reason') AS reason,
       json_extract_string(line, '$."Task End Reason"."Class Name"') AS error_class,
       CAST(json_extract(line, '$."Task Metrics"."Executor Run Time"') AS BIGINT) AS run_time_ms,
       COALESCE(CAST(json_extract(line, '$."Task Metrics"."Input Metrics"."Bytes Read"') AS BIGINT), 0)
         AS input_bytes,
       COALESCE(CAST(json_extract(line, '$."Task Metrics"."Output Metrics"."Bytes Written"') AS BIGINT), 0)
         AS output_bytes,
       COALESCE(CAST(json_extract(line, '$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"')
                AS BIGINT), 0)
       + COALESCE(CAST(json_extract(line, '$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"')
                AS BIGINT), 0) AS shuffle_read_bytes,
       COALESCE(CAST(json_extract(line,
                '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"') AS BIGINT), 0)
         AS shuffle_write_bytes
FROM ({PARSED_EVENTS_SQL}) e
WHERE event = 'SparkListenerTaskEnd'
"""

RUN_HISTORY_SQL = f"""
WITH t AS (
  SELECT app_id, stage_id, attempt_id, bool_or(finished) AS finished, COUNT(*) AS tasks,
         COUNT(*) FILTER (WHERE failed) AS failed_tasks,
         CAST(SUM(input_bytes) AS BIGINT) AS input_bytes, CAST(SUM(output_bytes) AS BIGINT) AS output_bytes,
         CAST(SUM(shuffle_read_bytes) AS BIGINT) AS shuffle_read_bytes,
         CAST(SUM(shuffle_write_bytes) AS BIGINT) AS shuffle_write_bytes
  FROM ({TASK_ENDS_SQL}) x GROUP BY ALL),
d AS (
  SELECT app_id, bool_or(finished) AS finished,
         CAST(json_extract(line, '$."Stage Info"."Stage ID"') AS INTEGER) AS stage_id,
         CAST(json_extract(line, '$."Stage Info"."Stage Attempt ID"') AS INTEGER) AS attempt_id,
         arg_max(json_extract_string(line, '$."Stage Info"."Failure Reason"'), line_no) AS failure,
         arg_max(CAST(json_extract(line, '$."Stage Info"."Number of Tasks"') AS INTEGER), line_no)
           AS num_tasks,
         TRUE AS seen
  FROM ({PARSED_EVENTS_SQL}) e WHERE event = 'SparkListenerStageCompleted' GROUP BY 1, 3, 4),
j AS (
  SELECT app_id, CAST(s AS INTEGER) AS stage_id,
         MIN(CAST(json_extract(line, '$."Job ID"') AS INTEGER)) AS job_id
  FROM ({PARSED_EVENTS_SQL}) e,
       unnest(CAST(json_extract(line, '$."Stage IDs"') AS INTEGER[])) AS u(s)
  WHERE event = 'SparkListenerJobStart' GROUP BY 1, 2)
SELECT COALESCE(t.app_id, d.app_id) AS app_id, COALESCE(t.stage_id, d.stage_id) AS stage_id,
       COALESCE(t.attempt_id, d.attempt_id) AS attempt_id, j.job_id,
       COALESCE(t.finished, d.finished) AS finished,
       CASE WHEN d.seen IS NULL THEN NULL WHEN d.failure IS NOT NULL THEN 'FAILED' ELSE 'COMPLETE' END
         AS status,
       d.num_tasks,
       COALESCE(t.tasks, 0) AS tasks, COALESCE(t.failed_tasks, 0) AS failed_tasks,
       COALESCE(t.input_bytes, 0) AS input_bytes, COALESCE(t.output_bytes, 0) AS output_bytes,
       COALESCE(t.shuffle_read_bytes, 0) AS shuffle_read_bytes,
       COALESCE(t.shuffle_write_bytes, 0) AS shuffle_write_bytes
FROM t FULL JOIN d ON t.app_id = d.app_id AND t.stage_id = d.stage_id AND t.attempt_id = d.attempt_id
LEFT JOIN j ON j.app_id = COALESCE(t.app_id, d.app_id) AND j.stage_id = COALESCE(t.stage_id, d.stage_id)
"""

JOB_RUN_HISTORY_SQL = f"""
WITH s AS (
  SELECT app_id, CAST(json_extract(line, '$."Job ID"') AS INTEGER) AS job_id,
         CAST(json_extract(line, '$."Submission Time"') AS BIGINT) AS sub_ms,
         CAST(COALESCE(json_array_length(line, '$."Stage IDs"'), 0) AS INTEGER) AS stages
  FROM ({PARSED_EVENTS_SQL}) e WHERE event = 'SparkListenerJobStart'),
f AS (
  SELECT app_id, CAST(json_extract(line, '$."Job ID"') AS INTEGER) AS job_id,
         CAST(json_extract(line, '$."Completion Time"') AS BIGINT) AS end_ms,
         json_extract_string(line, '$."Job Result".Result') AS result
  FROM ({PARSED_EVENTS_SQL}) e WHERE event = 'SparkListenerJobEnd')
SELECT s.app_id, s.job_id, make_timestamp(s.sub_ms * 1000) AS submitted,
       make_timestamp(f.end_ms * 1000) AS completed, f.result, s.stages,
       f.end_ms - s.sub_ms AS duration_ms
FROM s LEFT JOIN f USING (app_id, job_id)
"""

EXECUTOR_RUN_HISTORY_SQL = f"""
SELECT app_id, executor_id, COUNT(*) AS tasks, COUNT(*) FILTER (WHERE failed) AS failed_tasks,
       CAST(COALESCE(SUM(run_time_ms), 0) AS BIGINT) AS run_time_ms,
       CAST(SUM(input_bytes) AS BIGINT) AS input_bytes,
       CAST(SUM(shuffle_read_bytes) AS BIGINT) AS shuffle_read_bytes,
       CAST(SUM(shuffle_write_bytes) AS BIGINT) AS shuffle_write_bytes,
       make_timestamp(MIN(finish_ms) * 1000) AS first_finish,
       make_timestamp(MAX(finish_ms) * 1000) AS last_finish
FROM ({TASK_ENDS_SQL}) t GROUP BY ALL
"""

FAILED_TASK_REPORT_SQL = f"""
SELECT app_id, stage_id, attempt_id, task_id, executor_id, reason, error_class,
       make_timestamp(finish_ms * 1000) AS finished_at
FROM ({TASK_ENDS_SQL}) t
WHERE failed OR (reason IS NOT NULL AND reason <> 'Success')
"""

EVENT_LOG_QUARANTINE_SQL = """
SELECT log_path, line_no, line,
       CASE WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'unparseable'
            ELSE 'no_event' END AS reason,
       line_no = MAX(line_no) OVER (PARTITION BY log_path) AS last_line
FROM run_log_lines
QUALIFY NOT json_valid(line) OR json_type(line) <> 'OBJECT'
        OR json_extract_string(line, '$.Event') IS NULL
"""

APP_RUN_SUMMARY_SQL = """
WITH l AS (
  SELECT log_path,
         regexp_replace(string_split(log_path, '/')[-1], '\\.inprogress$', '') AS app_id,
         NOT ends_with(log_path, '.inprogress') AS finished,
         json_valid(line) AND json_type(line) = 'OBJECT'
           AND json_extract_string(line, '$.Event') IS NOT NULL AS valid,
         line
  FROM run_log_lines),
e AS (SELECT *, CASE WHEN valid THEN json_extract_string(line, '$.Event') END AS event FROM l)
SELECT log_path, any_value(app_id) AS app_id, any_value(finished) AS finished,
       MAX(json_extract_string(line, '$."App Name"')) FILTER (WHERE event = 'SparkListenerApplicationStart')
         AS app_name,
       make_timestamp(MAX(CAST(json_extract(line, '$.Timestamp') AS BIGINT))
         FILTER (WHERE event = 'SparkListenerApplicationStart') * 1000) AS started,
       make_timestamp(MAX(CAST(json_extract(line, '$.Timestamp') AS BIGINT))
         FILTER (WHERE event = 'SparkListenerApplicationEnd') * 1000) AS ended,
       COUNT(*) FILTER (WHERE event = 'SparkListenerJobStart') AS jobs,
       COUNT(*) FILTER (WHERE event = 'SparkListenerJobEnd' AND NOT COALESCE(
         json_extract_string(line, '$."Job Result".Result') = 'JobSucceeded', FALSE)) AS failed_jobs,
       COUNT(*) FILTER (WHERE event = 'SparkListenerExecutorAdded') AS executors_added,
       COUNT(*) FILTER (WHERE event = 'SparkListenerTaskEnd') AS tasks,
       COUNT(*) FILTER (WHERE event = 'SparkListenerTaskEnd' AND COALESCE(
         CAST(json_extract(line, '$."Task Info".Failed') AS BOOLEAN), FALSE)) AS failed_tasks,
       CAST(COALESCE(SUM(COALESCE(CAST(json_extract(line, '$."Task Metrics"."Executor Run Time"') AS BIGINT), 0))
         FILTER (WHERE event = 'SparkListenerTaskEnd'), 0) AS BIGINT) AS run_time_ms,
       CAST(COALESCE(SUM(COALESCE(CAST(json_extract(line, '$."Task Metrics"."Input Metrics"."Bytes Read"')
         AS BIGINT), 0)) FILTER (WHERE event = 'SparkListenerTaskEnd'), 0) AS BIGINT) AS input_bytes,
       CAST(COALESCE(SUM(COALESCE(CAST(json_extract(line,
         '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"') AS BIGINT), 0))
         FILTER (WHERE event = 'SparkListenerTaskEnd'), 0) AS BIGINT) AS shuffle_write_bytes,
       COUNT(*) FILTER (WHERE NOT valid) AS bad_lines
FROM e GROUP BY log_path
"""

RECURRING_RUN_COMPARISON_SQL = f"""
WITH r AS (SELECT *, epoch_us(ended) / 1e6 - epoch_us(started) / 1e6 AS seconds
           FROM ({APP_RUN_SUMMARY_SQL}) s
           WHERE finished AND app_name IS NOT NULL AND started IS NOT NULL AND ended IS NOT NULL)
SELECT log_path, app_id, app_name, started, seconds AS duration_seconds, LAG(app_id) OVER w AS previous_app_id,
       seconds / NULLIF(LAG(seconds) OVER w, 0) - 1 AS duration_change,
       input_bytes / NULLIF(LAG(input_bytes) OVER w, 0) - 1 AS input_change,
       failed_tasks - LAG(failed_tasks) OVER w AS failed_tasks_change
FROM r WINDOW w AS (PARTITION BY app_name ORDER BY started, log_path)
"""

RUN_SETTING_CHANGES_SQL = f"""
WITH s AS (SELECT log_path, arg_max(json_extract(line, '$."Spark Properties"'), line_no) AS settings
           FROM ({PARSED_EVENTS_SQL}) e WHERE event = 'SparkListenerEnvironmentUpdate' GROUP BY log_path),
v AS (SELECT log_path, setting, json_extract_string(settings, '$."' || setting || '"') AS value
      FROM (SELECT *, unnest(json_keys(settings)) AS setting FROM s) k),
r AS (SELECT log_path, app_id, LAG(app_id) OVER w AS previous_app_id, LAG(log_path) OVER w AS previous_log_path
      FROM ({APP_RUN_SUMMARY_SQL}) a
      WHERE finished AND app_name IS NOT NULL AND started IS NOT NULL AND ended IS NOT NULL
      WINDOW w AS (PARTITION BY app_name ORDER BY started, log_path)),
p AS (SELECT r.* FROM r JOIN s ON s.log_path = r.log_path JOIN s b ON b.log_path = r.previous_log_path),
k AS (SELECT p.*, setting FROM p JOIN v USING (log_path)
      UNION SELECT p.*, setting FROM p JOIN v ON v.log_path = p.previous_log_path)
SELECT k.log_path, k.app_id, k.previous_app_id, k.setting,
       CASE WHEN b.value IS NULL THEN 'added' WHEN a.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.value AS old_value, a.value AS new_value
FROM k LEFT JOIN v a ON a.log_path = k.log_path AND a.setting = k.setting
LEFT JOIN v b ON b.log_path = k.previous_log_path AND b.setting = k.setting
WHERE a.value IS DISTINCT FROM b.value
"""

APPLICATION_AUDIT_SQL = f"""
WITH p AS (SELECT l.*, r.role FROM ({LISTED_PODS_SQL}) l JOIN ({POD_ROLE_READINESS_SQL}) r USING (poll_id, pos)),
seen AS (SELECT app_id, poll_ts, 'pods' AS source FROM p UNION ALL
         SELECT app_id, poll_ts, 'api' FROM ({CONNECTED_API_POLLS_SQL}) c),
s AS (SELECT app_id, bool_or(source = 'pods') AS in_pods, bool_or(source = 'api') AS in_api,
             MIN(poll_ts) AS first_seen, MAX(poll_ts) AS last_seen FROM seen WHERE app_id IS NOT NULL GROUP BY app_id),
d AS (SELECT app_id, FIRST(phase ORDER BY poll_ts DESC, poll_id DESC, pos) AS driver_phase
      FROM p WHERE role = 'driver' GROUP BY app_id),
l AS (SELECT app_id, bool_or(finished) AS log_finished, CAST(SUM(failed_jobs) AS BIGINT) AS failed_jobs
      FROM ({APP_RUN_SUMMARY_SQL}) a GROUP BY app_id)
SELECT app_id, COALESCE(in_pods, FALSE) AS in_pods, COALESCE(in_api, FALSE) AS in_api,
       log_finished IS NOT NULL AS in_log, first_seen, last_seen, driver_phase, log_finished, failed_jobs
FROM s FULL JOIN l USING (app_id) LEFT JOIN d USING (app_id)
"""

TASK_SKEW_REPORT_SQL = f"""
SELECT app_id, stage_id, attempt_id, COUNT(*) AS tasks, MEDIAN(run_time_ms) AS median_ms, MAX(run_time_ms) AS max_ms,
       MAX(run_time_ms) / NULLIF(MEDIAN(run_time_ms), 0) AS skew,
       FIRST(task_id ORDER BY run_time_ms DESC, task_id) AS slowest_task_id,
       FIRST(executor_id ORDER BY run_time_ms DESC, task_id) AS slowest_executor_id,
       MAX(run_time_ms) / NULLIF(SUM(run_time_ms), 0) AS slowest_share
FROM ({TASK_ENDS_SQL}) t WHERE NOT failed AND run_time_ms IS NOT NULL
GROUP BY app_id, stage_id, attempt_id
"""

APP_TASK_CONCURRENCY_SQL = f"""
WITH t AS (SELECT app_id, launch_ms, finish_ms FROM ({TASK_ENDS_SQL}) e WHERE finish_ms >= launch_ms),
s AS (SELECT app_id, ms, SUM(step) AS step
      FROM (SELECT app_id, launch_ms AS ms, 1 AS step FROM t UNION ALL SELECT app_id, finish_ms, -1 FROM t) u
      GROUP BY app_id, ms),
l AS (SELECT app_id, SUM(step) OVER w AS running, COALESCE(LEAD(ms) OVER w, ms) - ms AS lasts
      FROM s WINDOW w AS (PARTITION BY app_id ORDER BY ms)),
b AS (SELECT app_id, CAST(COALESCE(SUM(lasts) FILTER (WHERE running > 0), 0) AS BIGINT) AS busy_ms,
             CAST(MAX(running) AS BIGINT) AS peak_tasks FROM l GROUP BY app_id),
a AS (SELECT app_id, COUNT(*) AS tasks, MAX(finish_ms) - MIN(launch_ms) AS span_ms,
             SUM(finish_ms - launch_ms) AS run_ms FROM t GROUP BY app_id)
SELECT app_id, tasks, span_ms, busy_ms, span_ms - busy_ms AS idle_ms, peak_tasks,
       run_ms / NULLIF(busy_ms, 0) AS mean_tasks
FROM a JOIN b USING (app_id)
"""
