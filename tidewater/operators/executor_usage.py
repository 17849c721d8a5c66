"""What executor pods used, and what was lost with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
APP_LABEL, EXECUTOR_LABEL = "spark-app-selector", "spark-exec-id"


def label(name: str) -> Column:
    return F.try_element_at("labels", F.lit(name))


def executor_hours(pods: DataFrame, polls: DataFrame) -> DataFrame:
    """Per scope, application and UTC hour: seconds that executor pods were running or pending,
    and the most running at once.

    ``pods`` are pod snapshots with roles, ``polls`` the numbered successful polls. A listing
    holds until the next one of its scope. Pods are counted per listing first, so hours are
    dealt out over one row per listing and application, not per pod.
    """
    until = polls.select("scope", (F.col("seq") - 1).alias("seq"), F.unix_micros("poll_ts").alias("stop"))
    held = (polls.join(until, ["scope", "seq"])
            .select("poll_id", F.unix_micros("poll_ts").alias("start"), "stop").filter("stop > start"))
    counts = (pods.filter((F.col("role") == "executor") & F.col("phase").isin("Running", "Pending"))
              .groupBy("scope", "poll_id", label(APP_LABEL).alias("app_id"))
              .agg(F.count_if(F.col("phase") == "Running").alias("running"),
                   F.count_if(F.col("phase") == "Pending").alias("pending")))
    hours = counts.join(held, "poll_id").withColumn("hour", F.explode(F.expr(
        f"sequence(start div {HOUR_MICROS}, (stop - 1) div {HOUR_MICROS})")))
    micros = (F.least("stop", (F.col("hour") + 1) * HOUR_MICROS) - F.greatest("start", F.col("hour") * HOUR_MICROS))
    return (hours.groupBy("scope", "app_id", "hour")
            .agg((F.sum(F.col("running") * micros) / 1e6).alias("running_seconds"),
                 (F.sum(F.col("pending") * micros) / 1e6).alias("pending_seconds"),
                 F.max("running").alias("peak_running"))
            .withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600)))


def executor_losses(events: DataFrame, listings: DataFrame, executors: DataFrame) -> DataFrame:
    """Each executor pod that failed or ended, with the last metrics of its executor until then.

    ``events`` are numbered lifecycle events, ``executors`` executor snapshots. A pod that is
    missing has the labels of the last listing before. An executor is lost once or twice, so
    joining its snapshots to its losses multiplies few rows.
    """
    lost = (events.filter((F.col("role") == "executor") & F.col("kind").isin("failed", "destroyed"))
            .withColumn("seq", F.col("seq") - (F.col("cause") == "missing").cast("int"))
            .select("scope", "event_seq", F.col("poll_ts").alias("ts"), "name", "kind", "cause", "seq")
            .join(listings.select("scope", "name", "seq", label(APP_LABEL).alias("app_id"),
                                  label(EXECUTOR_LABEL).alias("executor_id")), ["scope", "name", "seq"], "left"))
    last = (executors.join(lost.select("scope", "app_id", "executor_id", "event_seq", "ts"),
                           ["scope", "app_id", "executor_id"])
            .filter("poll_ts <= ts").groupBy("scope", "event_seq")
            .agg(F.max_by(F.struct("poll_ts", "active_tasks", "memory_used", "max_memory", "total_shuffle_write"),
                          F.struct("poll_ts", "poll_id", -F.col("pos"))).alias("last")))
    return lost.join(last, ["scope", "event_seq"], "left").select(
        "scope", "event_seq", "ts", "name", "kind", "cause", "app_id", "executor_id",
        ((F.unix_micros("ts") - F.unix_micros("last.poll_ts")) / 1e6).alias("metrics_age_seconds"),
        F.col("last.active_tasks").alias("active_tasks"),
        F.when(F.col("last.max_memory") != 0, F.col("last.memory_used") / F.col("last.max_memory")).alias("memory_fraction"),
        F.col("last.total_shuffle_write").alias("shuffle_bytes_held"))
