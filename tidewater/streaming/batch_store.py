"""Versioned per-micro-batch tables for ``foreachBatch`` sinks and state.

Micro-batch ``k`` reads the state left by the last committed batch before
``k`` and writes its own folders ``<name>/batch_id=<k>/attempt=<id>``, then
appends a commit record naming that attempt. Nothing is ever deleted or
overwritten: a micro-batch replayed after a failure writes a new attempt
from the same inputs, and readers only see committed attempts, so no row is
lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[int, str] = {}
        self._prev: dict[int, tuple[int, str] | None] = {}
        self._last: tuple[int, str] | None = None
        self._written: dict[str, tuple[str, StructType]] = {}

    def _attempt(self, batch_id: int) -> str:
        return self._attempts.setdefault(batch_id, "a" + uuid.uuid4().hex)

    def _read(self, path: str, schema: StructType | None = None) -> DataFrame | None:
        try:
            return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def committed(self) -> DataFrame | None:
        """One row per committed batch: batch_id and the attempt that holds its output."""
        commits = self._read(f"{self.root}/_commits")
        if commits is None:
            return None
        return commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))

    def _previous(self, batch_id: int) -> tuple[int, str] | None:
        """(batch id, attempt) of the last committed batch before ``batch_id``, read once per start."""
        if self._last and self._last[0] < batch_id:
            return self._last
        if batch_id not in self._prev:
            commits = self.committed()
            value = None
            if commits is not None:
                row = (commits.filter(F.col("batch_id") < batch_id)
                       .orderBy(F.col("batch_id").desc()).first())
                value = None if row is None else (int(row.batch_id), row.attempt)
            self._prev[batch_id] = value
        return self._prev[batch_id]

    def merge(self, name: str, rows: DataFrame, keys: DataFrame, batch_id: int) -> DataFrame:
        """Write ``name`` with its old rows for ``keys`` (one column, no value twice) replaced by ``rows``."""
        before = self.state(name, batch_id)
        if before is not None:
            rows = rows.unionByName(before.join(keys, keys.columns, "left_anti"))
        return self.write(name, rows, batch_id)

    def last_committed_before(self, batch_id: int) -> int | None:
        prev = self._previous(batch_id)
        return None if prev is None else prev[0]

    def _path(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}"

    def state(self, name: str, batch_id: int) -> DataFrame | None:
        """The ``name`` table as left by the last committed batch before ``batch_id``."""
        prev = self._previous(batch_id)
        if prev is None:
            return None
        path = self._path(name, prev[0], prev[1])
        written, schema = self._written.get(name, (None, None))
        return self._read(path, schema if written == path else None)   # a known schema saves a job

    def write(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write this attempt's ``name`` output for ``batch_id`` and read it back."""
        path = self._path(name, batch_id, self._attempt(batch_id))
        df.write.mode("errorifexists").parquet(path)
        self._written[name] = path, df.schema
        return self.spark.read.schema(df.schema).parquet(path)

    def written(self, name: str, batch_id: int) -> DataFrame:
        """This attempt's ``name`` output for ``batch_id`` (written earlier in the step)."""
        return self.spark.read.parquet(self._path(name, batch_id, self._attempt(batch_id)))

    def commit(self, batch_id: int) -> None:
        (self.spark.range(batch_id, batch_id + 1, numPartitions=1)
         .select(F.col("id").alias("batch_id"), F.lit(self._attempt(batch_id)).alias("attempt"))
         .write.mode("append").parquet(f"{self.root}/_commits"))
        self._last = (batch_id, self._attempt(batch_id))

    def appended(self, name: str) -> DataFrame | None:
        """All committed batches of an append-style table, without the batch columns."""
        df = self._read(f"{self.root}/{name}")
        commits = self.committed()
        if df is None or commits is None:
            return None
        return (df.join(commits, ["batch_id", "attempt"], "left_semi")
                .drop("batch_id", "attempt"))

    def latest(self, name: str) -> DataFrame | None:
        """The most recent committed version of a state-style table."""
        commits = self.committed()
        if commits is None:
            return None
        row = commits.orderBy(F.col("batch_id").desc()).first()
        return self._read(self._path(name, int(row.batch_id), row.attempt))
