"""Run history from Spark event logs.

Input is the output of ``tidewater.sources.eventlog.parse_event_lines``: one parsed
listener event per row with its application id. Task-end events are the bulk; every rollup over them is a
partial + final hash aggregation, so a stage or executor with a third of all
tasks still combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.json_schemas import parse_object
from tidewater.sources.eventlog import has_event

TASK_END = "SparkListenerTaskEnd"
STAGE_DONE = "SparkListenerStageCompleted"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
ENVIRONMENT = "SparkListenerEnvironmentUpdate"

STAGE_KEY = ["app_id", "stage_id", "attempt_id"]
#: Times of one application are swept in stretches of ten minutes, each of which a task can hold.
SWEEP_MS = 600_000


def _ev(name):
    return F.col(f"ev.`{name}`") if " " in name else F.col(f"ev.{name}")


def _z(c):
    return F.coalesce(c, F.lit(0).cast("bigint"))


def task_ends(events: DataFrame) -> DataFrame:
    """Task-end rows with flat, defaulted metrics."""
    e = events.filter(F.col("valid") & (F.col("ev.Event") == TASK_END))
    m = "ev.`Task Metrics`"
    return e.select(
        "log_path", "app_id", "finished",
        F.col("ev.`Stage ID`").alias("stage_id"), F.col("ev.`Stage Attempt ID`").alias("attempt_id"),
        F.col("ev.`Task Info`.`Task ID`").alias("task_id"),
        F.col("ev.`Task Info`.`Executor ID`").alias("executor_id"),
        F.coalesce(F.col("ev.`Task Info`.Failed"), F.lit(False)).alias("failed"),
        F.col("ev.`Task Info`.`Launch Time`").alias("launch_ms"),
        F.col("ev.`Task Info`.`Finish Time`").alias("finish_ms"),
        F.col("ev.`Task End Reason`.Reason").alias("reason"),
        F.col("ev.`Task End Reason`.`Class Name`").alias("error_class"),
        F.col(f"{m}.`Executor Run Time`").alias("run_time_ms"),
        _z(F.col(f"{m}.`Input Metrics`.`Bytes Read`")).alias("input_bytes"),
        _z(F.col(f"{m}.`Output Metrics`.`Bytes Written`")).alias("output_bytes"),
        (_z(F.col(f"{m}.`Shuffle Read Metrics`.`Remote Bytes Read`"))
         + _z(F.col(f"{m}.`Shuffle Read Metrics`.`Local Bytes Read`"))).alias("shuffle_read_bytes"),
        _z(F.col(f"{m}.`Shuffle Write Metrics`.`Shuffle Bytes Written`")).alias("shuffle_write_bytes"))


def _task_sums():
    return [F.count(F.lit(1)).alias("tasks"), F.count_if("failed").alias("failed_tasks"),
            F.sum("input_bytes").alias("input_bytes"), F.sum("output_bytes").alias("output_bytes"),
            F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"),
            F.sum("shuffle_write_bytes").alias("shuffle_write_bytes")]


def run_history(events: DataFrame) -> DataFrame:
    """Per stage attempt: owning job, status, task counts and summed bytes."""
    tasks = task_ends(events).groupBy(*STAGE_KEY).agg(*_task_sums(), F.max("finished").alias("_f1"))
    done = (events.filter(F.col("valid") & (F.col("ev.Event") == STAGE_DONE))
            .select("app_id", F.col("ev.`Stage Info`.`Stage ID`").alias("stage_id"),
                    F.col("ev.`Stage Info`.`Stage Attempt ID`").alias("attempt_id"),
                    F.col("ev.`Stage Info`.`Failure Reason`").alias("failure"),
                    F.col("ev.`Stage Info`.`Number of Tasks`").alias("num_tasks"),
                    F.col("finished").alias("_f2"), F.coalesce("line_no", F.lit(0)).alias("_line"))
            .groupBy(*STAGE_KEY).agg(F.max_by(F.struct("failure", "num_tasks"), "_line").alias("d"),
                                     F.max("_f2").alias("_f2")))
    jobs = (events.filter(F.col("valid") & (F.col("ev.Event") == JOB_START))
            .select("app_id", F.col("ev.`Job ID`").alias("job_id"),
                    F.explode(F.col("ev.`Stage IDs`")).alias("stage_id"))
            .groupBy("app_id", "stage_id").agg(F.min("job_id").alias("job_id")))
    stages = tasks.join(done, STAGE_KEY, "full").join(jobs, ["app_id", "stage_id"], "left")
    zero = F.lit(0).cast("bigint")
    return stages.select(
        "app_id", "stage_id", "attempt_id", "job_id",
        F.coalesce("_f1", "_f2").alias("finished"),
        F.when(F.col("d").isNull(), F.lit(None).cast("string"))
        .when(F.col("d.failure").isNotNull(), F.lit("FAILED")).otherwise(F.lit("COMPLETE")).alias("status"),
        F.col("d.num_tasks").alias("num_tasks"),
        *[F.coalesce(c, zero).alias(c) for c in
          ("tasks", "failed_tasks", "input_bytes", "output_bytes", "shuffle_read_bytes",
           "shuffle_write_bytes")])


RUN_HISTORY_COLUMNS = ["app_id", "stage_id", "attempt_id", "job_id", "finished", "status", "num_tasks",
                       "tasks", "failed_tasks", "input_bytes", "output_bytes", "shuffle_read_bytes",
                       "shuffle_write_bytes"]


def job_run_history(events: DataFrame) -> DataFrame:
    """Per logged job: submission, completion, result, stage count, duration."""
    valid = events.filter("valid")
    starts = (valid.filter(F.col("ev.Event") == JOB_START)
              .select("app_id", F.col("ev.`Job ID`").alias("job_id"),
                      F.col("ev.`Submission Time`").alias("sub_ms"),
                      F.size(F.coalesce(F.col("ev.`Stage IDs`"), F.array().cast("array<int>")))
                      .cast("int").alias("stages")))
    ends = (valid.filter(F.col("ev.Event") == JOB_END)
            .select("app_id", F.col("ev.`Job ID`").alias("job_id"),
                    F.col("ev.`Completion Time`").alias("end_ms"),
                    F.col("ev.`Job Result`.Result").alias("result")))
    j = starts.join(ends, ["app_id", "job_id"], "left")
    return j.select("app_id", "job_id", F.timestamp_millis("sub_ms").alias("submitted"),
                    F.timestamp_millis("end_ms").alias("completed"), "result", "stages",
                    (F.col("end_ms") - F.col("sub_ms")).alias("duration_ms"))


def app_run_summary(events: DataFrame) -> DataFrame:
    """One row per log file: application, times, job, task and byte totals, bad lines."""
    kind = F.col("ev.Event")
    valid = F.col("valid")
    per_log = events.groupBy("log_path").agg(
        F.first("app_id").alias("app_id"), F.first("finished").alias("finished"),
        F.max(F.when(valid & (kind == APP_START), F.col("ev.`App Name`"))).alias("app_name"),
        F.max(F.when(valid & (kind == APP_START), F.col("ev.Timestamp"))).alias("start_ms"),
        F.max(F.when(valid & (kind == APP_END), F.col("ev.Timestamp"))).alias("end_ms"),
        F.count_if(valid & (kind == JOB_START)).alias("jobs"),
        F.count_if(valid & (kind == JOB_END)
                   & ~F.coalesce(F.col("ev.`Job Result`.Result") == "JobSucceeded", F.lit(False)))
        .alias("failed_jobs"),
        F.count_if(valid & (kind == EXECUTOR_ADDED)).alias("executors_added"),
        F.count_if(valid & (kind == TASK_END)).alias("tasks"),
        F.count_if(valid & (kind == TASK_END)
                   & F.coalesce(F.col("ev.`Task Info`.Failed"), F.lit(False))).alias("failed_tasks"),
        F.sum(F.when(valid & (kind == TASK_END), _z(F.col("ev.`Task Metrics`.`Executor Run Time`"))))
        .alias("run_time_ms"),
        F.sum(F.when(valid & (kind == TASK_END),
                     _z(F.col("ev.`Task Metrics`.`Input Metrics`.`Bytes Read`")))).alias("input_bytes"),
        F.sum(F.when(valid & (kind == TASK_END),
                     _z(F.col("ev.`Task Metrics`.`Shuffle Write Metrics`.`Shuffle Bytes Written`"))))
        .alias("shuffle_write_bytes"),
        F.count_if(~valid).alias("bad_lines"))
    zero = F.lit(0).cast("bigint")
    return per_log.select(
        "log_path", "app_id", "finished", "app_name",
        F.timestamp_millis("start_ms").alias("started"), F.timestamp_millis("end_ms").alias("ended"),
        "jobs", "failed_jobs", "executors_added", "tasks", "failed_tasks",
        F.coalesce("run_time_ms", zero).alias("run_time_ms"),
        F.coalesce("input_bytes", zero).alias("input_bytes"),
        F.coalesce("shuffle_write_bytes", zero).alias("shuffle_write_bytes"), "bad_lines")


def executor_run_history(events: DataFrame) -> DataFrame:
    """Per (application, executor): tasks, failures, run time, bytes, first/last finish."""
    t = task_ends(events)
    return t.groupBy("app_id", "executor_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if("failed").alias("failed_tasks"),
        F.coalesce(F.sum("run_time_ms"), F.lit(0).cast("bigint")).alias("run_time_ms"),
        F.sum("input_bytes").alias("input_bytes"),
        F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"),
        F.timestamp_millis(F.min("finish_ms")).alias("first_finish"),
        F.timestamp_millis(F.max("finish_ms")).alias("last_finish"))


def failed_task_report(events: DataFrame) -> DataFrame:
    """Task ends marked failed or ending for a reason other than Success."""
    t = task_ends(events)
    bad = F.col("failed") | (F.col("reason").isNotNull() & (F.col("reason") != "Success"))
    return t.filter(bad).select("app_id", "stage_id", "attempt_id", "task_id", "executor_id", "reason",
                                "error_class", F.timestamp_millis("finish_ms").alias("finished_at"))


def recurring_runs(summaries: DataFrame) -> DataFrame:
    """Finished runs of ``app_run_summary`` with ``before``, the run of the same name before it.

    The window holds one narrow row per log.
    """
    runs = summaries.filter("finished and app_name is not null and started is not null and ended is not null").select(
        "log_path", "app_id", "app_name", "started",
        ((F.unix_micros("ended") - F.unix_micros("started")) / 1e6).alias("duration_seconds"),
        "input_bytes", "failed_tasks")
    return runs.withColumn("before", F.lag(F.struct(*runs.columns)).over(
        Window.partitionBy("app_name").orderBy("started", "log_path")))


def recurring_run_comparison(summaries: DataFrame) -> DataFrame:
    """Each finished run of ``app_run_summary`` against the run of the same name before it.

    Changes of duration and input are relative (0.5: half as much again), and null if the
    earlier figure is 0.
    """
    def change(name):
        return F.when(F.col(f"before.{name}") != 0, F.col(name) / F.col(f"before.{name}") - 1)

    return recurring_runs(summaries).select(
        "log_path", "app_id", "app_name", "started", "duration_seconds",
        F.col("before.app_id").alias("previous_app_id"),
        change("duration_seconds").alias("duration_change"), change("input_bytes").alias("input_change"),
        (F.col("failed_tasks") - F.col("before.failed_tasks")).alias("failed_tasks_change"))


def run_settings(lines: DataFrame) -> DataFrame:
    """``log_path`` and ``settings``, the Spark properties that a log's last environment line gives.
    Logs without such a line, or whose line has no properties, are left out."""
    found = parse_object(F.col("line"), "Event string, `Spark Properties` map<string, string>")
    return (lines.select("log_path", "line_no", found.alias("found"))
            .filter(F.col("found.Event") == ENVIRONMENT)
            .groupBy("log_path").agg(F.max_by("found.`Spark Properties`", "line_no").alias("settings"))
            .filter("settings is not null"))


def run_setting_changes(summaries: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per Spark setting that differs between a finished run and the run of the same
    name before it. A setting without value counts as missing."""
    earlier = settings.select(F.col("log_path").alias("previous_log_path"), F.col("settings").alias("old"))
    pairs = (recurring_runs(summaries)
             .select("log_path", "app_id", F.col("before.app_id").alias("previous_app_id"),
                     F.col("before.log_path").alias("previous_log_path"))
             .join(settings, "log_path").join(earlier, "previous_log_path"))
    named = pairs.withColumn("setting", F.explode(F.array_union(F.map_keys("old"), F.map_keys("settings"))))
    old, new = (F.try_element_at(values, F.col("setting")) for values in (F.col("old"), F.col("settings")))
    return named.filter(~old.eqNullSafe(new)).select(
        "log_path", "app_id", "previous_app_id", "setting",
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed").alias("change"),
        old.alias("old_value"), new.alias("new_value"))


def task_skew_report(events: DataFrame) -> DataFrame:
    """Per stage attempt: how much longer its slowest successful task ran than the median one.

    The exact median keeps a count per distinct run time, combined before the shuffle.
    """
    tasks = task_ends(events).filter(~F.col("failed") & F.col("run_time_ms").isNotNull())
    stages = tasks.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"), F.median("run_time_ms").alias("median_ms"),
        F.max("run_time_ms").alias("max_ms"), F.sum("run_time_ms").alias("total_ms"),
        F.max_by(F.struct("task_id", "executor_id"), F.struct("run_time_ms", -F.col("task_id"))).alias("slowest"))
    return stages.select(
        *STAGE_KEY, "tasks", "median_ms", "max_ms",
        F.when(F.col("median_ms") != 0, F.col("max_ms") / F.col("median_ms")).alias("skew"),
        F.col("slowest.task_id").alias("slowest_task_id"), F.col("slowest.executor_id").alias("slowest_executor_id"),
        F.when(F.col("total_ms") != 0, F.col("max_ms") / F.col("total_ms")).alias("slowest_share"))


def app_task_concurrency(events: DataFrame) -> DataFrame:
    """Per application: most and mean tasks running at once, and time without any task.

    Launches and finishes become steps up and down, summed per millisecond before any
    ordering. Running totals are taken inside stretches of ``SWEEP_MS`` and shifted by the
    total of earlier stretches, so an application with most of the tasks is many tasks' work.
    """
    tasks = task_ends(events).filter("finish_ms >= launch_ms").select(
        "app_id", F.explode(F.array(
            F.struct(F.col("launch_ms").alias("ms"), F.lit(1).alias("step"), F.lit(1).alias("task"),
                     (F.col("finish_ms") - F.col("launch_ms")).alias("run_ms")),
            F.struct(F.col("finish_ms").alias("ms"), F.lit(-1).alias("step"), F.lit(0).alias("task"),
                     F.lit(0).cast("bigint").alias("run_ms")))).alias("at"))
    moments = tasks.groupBy("app_id", "at.ms").agg(
        F.sum("at.step").alias("step"), F.sum("at.task").alias("tasks"), F.sum("at.run_ms").alias("run_ms"))
    inside = Window.partitionBy("app_id", "stretch").orderBy("ms")
    moments = (moments.withColumn("stretch", F.floor(F.col("ms") / SWEEP_MS))
               .withColumn("level", F.sum("step").over(inside)).withColumn("next_ms", F.lead("ms").over(inside)))
    stretches = Window.partitionBy("app_id").orderBy("stretch")
    shifts = (moments.groupBy("app_id", "stretch").agg(F.sum("step").alias("step"), F.min("ms").alias("first_ms"))
              .select("app_id", "stretch", (F.sum("step").over(stretches) - F.col("step")).alias("running"),
                      F.lead("first_ms").over(stretches).alias("next_first_ms")))
    level = F.col("level") + F.col("running")
    lasts = F.coalesce("next_ms", "next_first_ms", "ms") - F.col("ms")
    apps = moments.join(shifts, ["app_id", "stretch"]).groupBy("app_id").agg(
        F.sum("tasks").alias("tasks"), (F.max("ms") - F.min("ms")).alias("span_ms"),
        F.sum(F.when(level > 0, lasts).otherwise(0)).alias("busy_ms"), F.max(level).alias("peak_tasks"),
        F.sum("run_ms").alias("run_ms"))
    return apps.select("app_id", "tasks", "span_ms", "busy_ms", (F.col("span_ms") - F.col("busy_ms")).alias("idle_ms"),
                       "peak_tasks", F.when(F.col("busy_ms") > 0, F.col("run_ms") / F.col("busy_ms")).alias("mean_tasks"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not JSON objects ('unparseable') or lack a string Event ('no_event').

    ``last_line`` marks the highest line number of its log (a cut-off tail).
    """
    tagged = lines.withColumn("_ev", parse_object(F.col("line"), "Event string")).withColumn(
        "reason",
        F.when(F.col("_ev").isNull(), F.lit("unparseable"))
        .when(~has_event(F.col("line"), F.col("_ev.Event")), F.lit("no_event")))
    last = lines.groupBy("log_path").agg(F.max("line_no").alias("_last"))
    bad = tagged.filter(F.col("reason").isNotNull())
    return (bad.join(last, "log_path")
            .select("log_path", "line_no", "line", "reason",
                    (F.col("line_no") == F.col("_last")).alias("last_line")))


def stage_totals_reconcile(stage_snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Last API figures per stage attempt against the totals summed from its event log."""
    api = (stage_snapshots.groupBy(*STAGE_KEY)
           .agg(F.max_by(F.struct("status", "num_complete_tasks", "shuffle_write_bytes"),
                         F.struct("poll_id", "pos")).alias("a"))
           .select(*STAGE_KEY, F.col("a.status").alias("api_status"),
                   F.col("a.num_complete_tasks").alias("api_complete_tasks"),
                   F.col("a.shuffle_write_bytes").alias("api_shuffle_write_bytes")))
    log = history.select(*STAGE_KEY, F.col("status").alias("log_status"),
                         (F.col("tasks") - F.col("failed_tasks")).alias("log_tasks"),
                         F.col("shuffle_write_bytes").alias("log_shuffle_write_bytes"))
    j = api.join(log, STAGE_KEY, "full")
    return j.select(*STAGE_KEY, "api_status", "api_complete_tasks", "api_shuffle_write_bytes",
                    "log_status", "log_tasks", "log_shuffle_write_bytes",
                    (F.col("api_complete_tasks") == F.col("log_tasks")).alias("tasks_agree"),
                    (F.col("api_shuffle_write_bytes") == F.col("log_shuffle_write_bytes")).alias("bytes_agree"))
