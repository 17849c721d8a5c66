"""Which Spark applications the monitor saw, and which left an event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.executor_usage import APP_LABEL, label


def application_audit(pods: DataFrame, parsed_api: DataFrame, summaries: DataFrame) -> DataFrame:
    """One row per application named by a pod's label, an API poll or an event log.

    ``pods`` are pod snapshots with roles, ``parsed_api`` parsed API polls and ``summaries``
    rows of ``app_run_summary``. Each source is reduced to one row per application before
    the three are joined.
    """
    in_pods = (pods.groupBy(label(APP_LABEL).alias("app_id")).agg(
        F.min("poll_ts").alias("pods_first"), F.max("poll_ts").alias("pods_last"),
        F.max_by("phase", F.when(F.col("role") == "driver", F.struct("poll_ts", "poll_id", -F.col("pos"))))
        .alias("driver_phase"), F.lit(True).alias("in_pods")))
    in_api = parsed_api.filter("connected").groupBy("app_id").agg(
        F.min("poll_ts").alias("api_first"), F.max("poll_ts").alias("api_last"), F.lit(True).alias("in_api"))
    in_log = summaries.groupBy("app_id").agg(
        F.bool_or("finished").alias("log_finished"), F.sum("failed_jobs").alias("failed_jobs"), F.lit(True).alias("in_log"))
    found = in_pods.join(in_api, "app_id", "full").join(in_log, "app_id", "full").filter("app_id is not null")
    return found.select(
        "app_id", *[F.coalesce(name, F.lit(False)).alias(name) for name in ("in_pods", "in_api", "in_log")],
        F.least("pods_first", "api_first").alias("first_seen"), F.greatest("pods_last", "api_last").alias("last_seen"),
        "driver_phase", "log_finished", "failed_jobs")
