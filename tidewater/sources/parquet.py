"""Parquet tables that are replaced as a whole, and schema description.

A table has a fixed name in the catalog, and its files lie in folders of their own, one for
each version: ``<path>/version=<id>``. A new version is written in full before the name
leads to it, in one step, so readers of the name always get all rows of one version.
Earlier versions stay, and ``switch_readers`` can lead readers back to them. Nothing is
deleted here; old versions can be expired by the storage's own rules.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import fresh_dir


def new_version() -> str:
    """An identifier for a version; later ones sort after earlier ones."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f_") + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, path: str, version: str) -> DataFrame:
    """Write ``df`` as a version of the table at ``path``, unseen by readers yet; returns what was written."""
    target = f"{path.rstrip('/')}/version={version}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def switch_readers(spark: SparkSession, table: str, path: str, version: str) -> None:
    """Let readers of ``table`` get a ``version`` of the table at ``path`` from now on."""
    name = ".".join(f"`{part}`" for part in table.split("."))
    target = f"{path.rstrip('/')}/version={version}".replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{target}`")


def parquet_overwrite(df: DataFrame, path: str, table: str) -> DataFrame:
    """Replace what readers of ``table`` get by the rows of ``df``; returns these as stored."""
    version = new_version()
    stored = write_version(df, path, version)
    switch_readers(df.sparkSession, table, path, version)
    return stored


def parquet_read_back(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a published table."""
    return spark.table(table)


def persisted(df: DataFrame) -> DataFrame:
    """``df`` written once to a new table in the shared folder, so later steps neither
    recompute it nor depend on the executors that made it. Unlike a checkpoint, the table
    has a known size, which repeated joins need for their plans."""
    path = fresh_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based position, name, SQL type name and
    declared nullability. Only the schema is used; no data is read."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "position int, name string, type string, nullable boolean")
