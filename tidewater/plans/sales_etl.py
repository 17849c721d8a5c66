"""The batch sales job over a landing folder of CSV files.

``sales_etl_typed``: read under the declared schema, count read / kept /
removed lines while writing the clean table (one scan of the CSV), then build
the region-category and customer rollups from the written Parquet (columnar
and already cleaned) rather than re-reading the CSV, publish them, and read
the clean table back. ``sales_etl_inferred`` is the notebook variant with
types inferred from the data and the narrower rollup. Readers use the tables'
names in the catalog, which lead to a run's tables once all of them are written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import sales as ops
from tidewater.sources.csv import csv_scan_inferred, csv_scan_typed
from tidewater.sources.parquet import new_version, parquet_read_back, switch_readers, write_version

log = logging.getLogger(__name__)


@dataclass
class EtlResult:
    clean: DataFrame
    raw_count: int
    clean_count: int
    removed: int
    read_back_count: int
    version: str


def _run(spark: SparkSession, raw: DataFrame, out_dir: str, rollups: dict) -> EtlResult:
    """Write the clean table and its ``rollups`` as one version, and then switch readers to it.

    The lines read and kept are counted during the write of the clean table. Its files are of even
    size, however many small ones were landed, so the rollups and later readers open few of them.
    """
    version, seen = new_version(), Observation("cleaning_audit")
    path = lambda table: f"{out_dir.rstrip('/')}/{table}"
    observed = raw.observe(seen, F.count(F.lit(1)).alias("raw"), F.count_if(ops.is_clean()).alias("kept"))
    clean = write_version(ops.clean_sales(observed).hint("rebalance"), path("clean_sales"), version)
    for table, rollup in rollups.items():
        write_version(rollup(clean), path(table), version)
    for table in ("clean_sales", *rollups):
        switch_readers(spark, table, path(table), version)
    read, kept = int(seen.get["raw"]), int(seen.get["kept"])
    log.info("sales lines read %d, kept %d, removed %d", read, kept, read - kept)
    return EtlResult(clean, read, kept, read - kept, clean.count(), version)


SALES_TABLES = {"region_category_stats": ops.region_category_stats, "customer_stats": ops.customer_stats}


def sales_etl_typed(spark: SparkSession, landing_uri: str | list[str], out_dir: str) -> EtlResult:
    """CSV landing folders -> clean_sales, region_category_stats, customer_stats (Parquet)."""
    return _run(spark, csv_scan_typed(spark, landing_uri), out_dir, SALES_TABLES)


def sales_etl_inferred(spark: SparkSession, landing_uri: str, out_dir: str) -> EtlResult:
    """The notebook variant: inferred types, clean_sales and region_stats."""
    return _run(spark, csv_scan_inferred(spark, landing_uri), out_dir, {"region_stats": ops.region_stats})


def switch_sales_readers(spark: SparkSession, out_dir: str, version: str) -> None:
    """Give readers of the three sales tables the ``version`` that an earlier run wrote."""
    for table in ("clean_sales", *SALES_TABLES):
        switch_readers(spark, table, f"{out_dir.rstrip('/')}/{table}", version)


def read_sales_tables(spark: SparkSession) -> DataFrame:
    """What readers of the three sales tables get now: ``table_name``, ``rows`` and ``revenue``."""
    found = [parquet_read_back(spark, table).agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("revenue"))
             .select(F.lit(table).alias("table_name"), "rows", "revenue")
             for table, amount in (("clean_sales", "total_amount"), ("region_category_stats", "total_revenue"),
                                   ("customer_stats", "total_spent"))]
    return found[0].union(found[1]).union(found[2])


def sales_incremental_load(spark: SparkSession, landing_uri: str, table_path: str,
                           ledger_path: str, checkpoint: str) -> DataFrame:
    """Load the files landed since the last run into the clean table, each file once.

    One run processes everything new and stops (an ``availableNow`` trigger
    of the file stream); the checkpoint records which files were taken, so a
    stopped or repeated run neither loses nor repeats a file, and the ledger
    lists the files of each load with their line counts.
    """
    from tidewater.streaming.sales_stream import read_clean_table, start_clean_sales_stream
    query = start_clean_sales_stream(spark, landing_uri, table_path, ledger_path, checkpoint,
                                     available_now=True)
    query.awaitTermination()
    return read_clean_table(spark, table_path)
