"""Approximate aggregates: distinct counts, quantiles and frequent items.

All are mergeable per-partition summaries (HyperLogLog++, Greenwald-Khanna),
so they run as partial + final hash aggregations with no group ever collected
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group_cols: list[str], value: str,
                    rsd: float = 0.01, out: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per group, plus exact row count."""
    return df.groupBy(*group_cols).agg(
        F.approx_count_distinct(value, rsd).alias(out),
        F.count(F.lit(1)).alias("lines"))


def approx_quantiles(df: DataFrame, group_cols: list[str], value: str,
                     quantiles: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Per group: ``n`` non-null values and approximate quantiles that occur in the data.

    The rank error is at most ``n / accuracy``.
    """
    probs = list(quantiles.values())
    agg = (df.filter(F.col(value).isNotNull()).groupBy(*group_cols)
           .agg(F.count(value).alias("n"),
                F.percentile_approx(value, probs, accuracy).alias("_q")))
    return agg.select(*group_cols, "n",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def frequent_items(df: DataFrame, item: str, min_share: float,
                   count_col: str = "approx_lines") -> DataFrame:
    """Items on at least ``min_share`` of all rows, with their counts.

    The counts are exact (a partial + final count per item, combined
    map-side), which is within any error bound a streaming sketch offers.
    The total row count is a one-row aggregate joined on a constant key.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias(count_col)).withColumn("_k", F.lit(1))
    total = df.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    return (counts.join(F.broadcast(total), "_k")
            .filter(F.col(count_col) >= F.col("_n") * F.lit(min_share))
            .select(item, count_col))
