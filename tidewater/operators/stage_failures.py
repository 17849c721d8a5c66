"""Predict whether a logged stage attempt fails from its run-history figures.

A logistic regression (Spark MLlib, trained distributed) over figures known
from task ends: task count, failed-task share, shortfall against the planned
task count, attempt number and log-scaled byte volumes. Stage attempts are
split into training and held-out sets by a hash of their key, so the split
is stable across reruns; every attempt gets a prediction. Scoring uses a
column expression built from the fitted weights (a handful of numbers), so
no model object travels to the tasks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["tasks", "failed_share", "shortfall", "attempt", "log_input", "log_output",
            "log_shuffle_read", "log_shuffle_write"]


def stage_features(history: DataFrame, holdout_buckets: int = 5) -> DataFrame:
    """Feature columns, label (1.0 when the stage attempt FAILED) and a hash-based split."""
    planned = F.coalesce(F.col("num_tasks").cast("double"), F.col("tasks").cast("double"))
    return (history.filter(F.col("status").isNotNull())
            .select("app_id", "stage_id", "attempt_id", "status",
                    F.col("tasks").cast("double").alias("tasks"),
                    F.when(F.col("tasks") > 0, F.col("failed_tasks") / F.col("tasks"))
                    .otherwise(F.lit(0.0)).alias("failed_share"),
                    F.when(planned > 0, F.greatest(planned - F.col("tasks"), F.lit(0.0)) / planned)
                    .otherwise(F.lit(0.0)).alias("shortfall"),
                    F.col("attempt_id").cast("double").alias("attempt"),
                    F.log1p("input_bytes").alias("log_input"),
                    F.log1p("output_bytes").alias("log_output"),
                    F.log1p("shuffle_read_bytes").alias("log_shuffle_read"),
                    F.log1p("shuffle_write_bytes").alias("log_shuffle_write"),
                    (F.col("status") == "FAILED").cast("double").alias("label"),
                    F.when(F.pmod(F.xxhash64("app_id", "stage_id", "attempt_id"),
                                  F.lit(holdout_buckets)) == 0, F.lit("holdout"))
                    .otherwise(F.lit("train")).alias("split")))


def _probability(weights, intercept: float, scale) -> Column:
    margin = F.lit(float(intercept))
    for name, w, sd in zip(FEATURES, weights, scale):
        if sd and w:
            margin = margin + F.lit(float(w) / float(sd)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def stage_failure_predictions(history: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per stage attempt with a known outcome: split, actual outcome, failure probability, prediction."""
    data = stage_features(history)
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label"),
    ]).fit(data.filter(F.col("split") == "train"))
    scaler, model = fitted.stages[1], fitted.stages[2]
    prob = _probability(model.coefficients.toArray(), model.intercept, scaler.std.toArray())
    return data.select("app_id", "stage_id", "attempt_id", "split",
                       (F.col("label") == 1.0).alias("failed"),
                       prob.alias("failure_probability"),
                       (prob > F.lit(threshold)).alias("predicted_failed"))
