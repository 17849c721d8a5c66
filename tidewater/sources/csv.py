"""Sales CSV landing folders.

Files carry a header line and eight columns. The typed reader binds fields
by position under the declared schema; the inferred reader takes names from
the header and types from the data (one extra pass over the files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The declared schema of a landed sales line, in file column order.
SALES_SCHEMA = T.StructType([
    T.StructField("order_id", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("region", T.StringType()),
])

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Reader options shared by batch and streaming scans: header skipped, fields
# bound by position, bad values nulled field by field, text kept as written.
TYPED_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list folders by about two tasks a core, at least 32.

    Spark's default is a task for each folder, up to 10,000. Landed files often lie in folders of
    their own; starting those tasks and collecting their results then takes longer than the listing.
    A lower number that the session already has stays.
    """
    tasks = max(32, 2 * spark.sparkContext.defaultParallelism)
    if int(spark.conf.get(LISTING_TASKS)) > tasks:
        spark.conf.set(LISTING_TASKS, str(tasks))


def csv_scan_typed(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every CSV file under ``path`` (any Hadoop URI, or several) under ``SALES_SCHEMA``.

    An empty field is null; a value that is not a number of its type or not a
    ``yyyy-MM-dd`` date is null in that field only; short lines are padded with
    nulls and fields past the eighth are ignored; blank lines are skipped.
    """
    list_in_few_tasks(spark)
    return (spark.read.options(**TYPED_CSV_OPTIONS).schema(SALES_SCHEMA)
            .option("recursiveFileLookup", "true").csv(path))


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with names from the header and types inferred from the data.

    Inference scans the whole input once before the real read, so every value fits
    its column's type.
    """
    list_in_few_tasks(spark)
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("recursiveFileLookup", "true").csv(path))
