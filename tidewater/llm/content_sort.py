"""Exact deduplication by sorting texts.

Sampled splitters range-partition the texts by their first characters and SHA-256,
each partition is sorted (spilling to disk where needed) and neighbours are compared
in full, so equal texts form one run of the order. A text with more than ``HOT_COPIES``
copies would leave a run too long for one task. Such texts are counted beforehand by an
aggregation that combines before its shuffle, and their rows are dealt out by identifier,
so no task holds more copies of a text, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import persisted, unused_name

PREFIX_CHARS = 32
HOT_COPIES = 1000


def with_copies(docs: DataFrame, into: str, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest",
                normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """``docs`` with a struct column ``into``: ``keep_id`` (identifier of the row that its
    group of equal texts keeps), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after ``normalise``; null counts as empty.
    ``keep`` is ``smallest`` or ``largest``. Of rows that repeat both identifier and
    text, one is kept. A null identifier is only kept if its group has no other.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs[id_col].alias("id"),
                       normalise(F.coalesce(docs[text_col], F.lit(""))).alias("content"))
    rows = rows.withColumn("sha", F.sha2("content", 256))
    # As a written table it has a known size, by which Spark chooses to broadcast it or not.
    hot = persisted(rows.groupBy("sha").agg(pick("id").alias("hot_id"), F.count("*").alias("hot_size"))
                    .filter(F.col("hot_size") > HOT_COPIES))
    rows = (rows.join(hot, "sha", "left")
            .withColumn("spread", F.when(F.col("hot_size").isNotNull(), F.xxhash64("id")).otherwise(0))
            .withColumn("prefix", F.substring("content", 1, PREFIX_CHARS)))
    place = ["prefix", "sha", "spread"]
    run = Window.partitionBy(*place, "content").orderBy(
        F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id"))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.repartitionByRange(*place)
            .select("row", "sha", "id", "hot_size", "hot_id",
                    F.first("id").over(whole).alias("first_id"),
                    F.count("*").over(whole).alias("run_size"),
                    F.row_number().over(run).alias("place"))
            .select("row.*", F.struct(
                F.when(F.col("hot_size").isNull(), F.col("first_id")).otherwise(F.col("hot_id")).alias("keep_id"),
                F.coalesce("hot_size", "run_size").alias("group_size"),
                ((F.col("place") == 1) & (F.col("hot_size").isNull() | F.col("id").eqNullSafe(F.col("hot_id")))
                 ).alias("kept"),
                F.col("sha").alias("text_sha256")).alias(into)))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                **options) -> DataFrame:
    """One row per row of ``docs``, dropped ones too: ``id_col``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. Other columns are not read."""
    return (with_copies(docs.select(id_col, text_col), "_copies", id_col, text_col, **options)
            .select(id_col, "_copies.*"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                **options) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    copies = unused_name(docs.columns, "copies")
    return with_copies(docs, copies, id_col, text_col, **options).filter(f"{copies}.kept").drop(copies)
