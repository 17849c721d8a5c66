"""Landed telemetry polls under explicit schemas.

Collectors land one row per poll: pod listings (``pod_polls``) and Spark
driver REST responses (``api_polls``), with the poll time and the time the
row landed. Reading with the declared schema avoids an inference pass and
keeps the types stable across landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_KEY = [T.StructField("scope", T.StringType()), T.StructField("poll_id", T.LongType()),
        T.StructField("poll_ts", T.TimestampType()), T.StructField("landed_ts", T.TimestampType())]

POD_POLL_SCHEMA = T.StructType(_KEY + [T.StructField("ok", T.BooleanType()),
                                       T.StructField("payload", T.StringType())])

API_POLL_SCHEMA = T.StructType(_KEY + [T.StructField("driver_found", T.BooleanType()),
                                       *[T.StructField(c, T.StringType()) for c in
                                         ("applications", "jobs", "stages", "executors")]])


def read_landed(spark: SparkSession, uri: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a folder of landed polls (Parquet or JSON lines) under ``schema``."""
    return spark.read.schema(schema).format(fmt).option("recursiveFileLookup", "true").load(uri)


def read_pod_polls(spark: SparkSession, uri: str, fmt: str = "parquet") -> DataFrame:
    return read_landed(spark, uri, POD_POLL_SCHEMA, fmt)


def read_api_polls(spark: SparkSession, uri: str, fmt: str = "parquet") -> DataFrame:
    return read_landed(spark, uri, API_POLL_SCHEMA, fmt)
