"""Ordering helpers that stay distributed when one group is huge.

A window ``partitionBy(scope).orderBy(poll_id)`` puts every row of a scope in
one task; if one scope holds a third of all polls, so does that task. The
helpers here number rows in two levels instead: rows are cut into buckets by
a coarse, order-preserving key (for example ``poll_id // 65536``), numbered
inside each bucket, and shifted by the running count of the earlier buckets
of the group. Only the per-bucket counts (one row per bucket) are ordered
per group, so no task ever holds more than one bucket.

With a dense per-group number, "the previous row" becomes an equi-join on
``(group, seq - 1)``, which Spark spreads by the full key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that deals both sides out by key and never sends one to every executor.

    Spark takes a side for small by the size of its files. Those of polls are up to a hundred
    times smaller than their rows, which would then all pass through the driver's memory.
    """
    return df.hint("merge")


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null; keeps one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c)
                       for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    joined = left.join(r, cond, how)
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti"):
        return joined.drop(*[f"_r_{c}" for c in cols]) if how not in (
            "left_semi", "left_anti", "semi", "anti") else joined
    keys = [F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in cols]
    rest = [c for c in joined.columns if c not in cols and not c.startswith("_r_")]
    return joined.select(*keys, *rest)


def number_within(df: DataFrame, group_cols: list[str], bucket: Column,
                  order_cols: list[Column], out: str = "seq") -> DataFrame:
    """Add ``out`` = 1, 2, ... per group in ``order_cols`` order.

    ``bucket`` must be non-decreasing along ``order_cols`` within a group
    (a coarsened prefix of the order). Rows must be unique in
    ``group_cols + order_cols`` for the numbering to be deterministic.
    The in-bucket numbering and the bucket sizes come from the same
    hash-partitioned rows, so the input is shuffled (and computed) once.
    """
    b, rn = "_bucket", "_rn_in_bucket"
    inside = Window.partitionBy(*group_cols, b).orderBy(*order_cols)
    ranked = df.withColumn(b, bucket).withColumn(rn, F.row_number().over(inside))
    counts = ranked.groupBy(*group_cols, b).agg(F.max(rn).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, b,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (join_null_safe(ranked, offsets, [*group_cols, b])
            .withColumn(out, (F.col("_offset") + F.col(rn)).cast("bigint"))
            .drop(b, rn, "_offset"))


def number_by_id(df: DataFrame, group_cols: list[str], id_col: str, out: str = "seq",
                 width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Dense 1-based rank of a unique numeric ``id_col`` within each group."""
    return number_within(df, group_cols, F.floor(F.col(id_col) / F.lit(width)),
                         [F.col(id_col)], out)


def with_previous(df: DataFrame, group_cols: list[str], seq: str, cols: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Attach the ``cols`` of the row with ``seq - 1`` in the same group (null for the first)."""
    prev = df.select(*group_cols, (F.col(seq) + 1).alias(seq),
                     *[F.col(c).alias(prefix + c) for c in cols])
    return join_null_safe(df, shuffled(prev), [*group_cols, seq], "left")


def prefix_max_before(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                      width: int, out: str) -> DataFrame:
    """Per row: the largest ``value_col`` among rows of its group with a strictly smaller
    numeric ``order_col`` (null when there is none), computed in two levels like
    ``number_within`` so a huge group is never one task."""
    b = "_pm_bucket"
    with_bucket = df.withColumn(b, F.floor(F.col(order_col) / F.lit(width)))
    per_bucket = with_bucket.groupBy(*group_cols, b).agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group_cols, b, F.max("_bmax").over(earlier).alias("_before_bucket"))
    inside = (Window.partitionBy(*group_cols, b).orderBy(F.col(order_col))
              .rangeBetween(Window.unboundedPreceding, -1))
    joined = join_null_safe(with_bucket, offsets, [*group_cols, b])
    return (joined.withColumn("_inside", F.max(value_col).over(inside))
            .withColumn(out, F.greatest("_inside", "_before_bucket"))
            .drop(b, "_inside", "_before_bucket"))
