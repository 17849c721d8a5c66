"""Cleaning and rollups of sales lines.

A sales line is kept when product, category and region are present and the
quantity is positive. Its amount is ``quantity * unit_price`` as a double.
Every rollup is a single hash aggregation whose partial (map-side) step
collapses rows before the shuffle, so a hot customer or region costs no more
than one row per task.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_COLUMNS = ("product", "category", "region")
#: Lines whose copies one task counts, about.
LINES_PER_TASK = 500_000


def is_clean(required=REQUIRED_COLUMNS, quantity: str = "quantity") -> Column:
    """True for a line that passes the cleaning rule, false otherwise (never null)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond & F.coalesce(_number(quantity) > 0, F.lit(False))


def _number(col: str) -> Column:
    """A column as a double; text that is not a number (inferred string columns) is null."""
    return F.col(col).try_cast("double")


def drop_missing(df: DataFrame, cols=REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def keep_positive(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Keep rows whose ``col`` is greater than 0 (null, zero and negative go)."""
    return df.filter(_number(col) > 0)


def line_amount(df: DataFrame) -> DataFrame:
    """Append ``total_amount = quantity * unit_price`` as a double.

    Both factors are widened to double first, so large quantities at large
    prices (or integer-inferred prices) cannot overflow.
    """
    return df.withColumn(
        "total_amount", _number("quantity") * _number("unit_price"))


def clean_sales(sales: DataFrame) -> DataFrame:
    """The published clean table: the eight columns plus ``total_amount``."""
    return sales.transform(drop_missing).transform(keep_positive).transform(line_amount)


def cleaning_audit(sales: DataFrame) -> DataFrame:
    """One row: lines read, kept by the cleaning rule, and removed (one pass)."""
    return (sales.agg(F.count(F.lit(1)).alias("raw_count"),
                      F.count_if(is_clean()).alias("clean_count"))
            .withColumn("removed", F.col("raw_count") - F.col("clean_count")))


def quarantine(sales: DataFrame) -> DataFrame:
    """Lines the cleaning rule removes, each with every reason it fails, in rule order."""
    reasons = F.array_compact(F.array(
        F.when(F.col("product").isNull(), F.lit("missing_product")),
        F.when(F.col("category").isNull(), F.lit("missing_category")),
        F.when(F.col("region").isNull(), F.lit("missing_region")),
        F.when(~F.coalesce(_number("quantity") > 0, F.lit(False)), F.lit("bad_quantity")),
    ))
    return sales.filter(~is_clean()).withColumn("reasons", reasons)


def duplicate_lines(sales: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Sets of identical lines (nulls match) with more than one member, and their size.

    Hardly any line has a copy, so counting before the shuffle would only hold every
    line of a task in memory. Lines are dealt out by their values first, to a number
    of tasks that grows with the lines; each then counts about ``LINES_PER_TASK``.
    """
    cols = cols or sales.columns
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, -(-sales.count() // LINES_PER_TASK))
    return (sales.repartition(tasks, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def _money_aggs(amount: str = "total_amount") -> list[Column]:
    return [F.count("order_id").alias("order_count"),
            F.sum(amount).alias("total_revenue"),
            F.avg(amount).alias("avg_order_value")]


def by_revenue(df: DataFrame, measure: str, *tie_cols: str) -> DataFrame:
    """Order by ``measure`` descending (nulls last), then ``tie_cols`` ascending (nulls last)."""
    return df.orderBy(F.col(measure).desc_nulls_last(),
                      *[F.col(c).asc_nulls_last() for c in tie_cols])


order_by_measure = by_revenue


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df`` (a partial + final count)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def top_k(df: DataFrame, measure: str, k: int, *tie_cols: str) -> DataFrame:
    """The first ``k`` rows in ``by_revenue`` order (planned as a bounded top-k)."""
    return by_revenue(df, measure, *tie_cols).limit(k)


def region_category_stats(clean: DataFrame) -> DataFrame:
    """Orders, revenue, mean line value and units per (region, category), by revenue."""
    stats = clean.groupBy("region", "category").agg(
        *_money_aggs(), F.sum("quantity").cast("bigint").alias("total_quantity"))
    return by_revenue(stats, "total_revenue", "region", "category")


def region_stats(clean: DataFrame) -> DataFrame:
    """The narrower rollup: orders, revenue and mean line value per (region, category)."""
    stats = clean.groupBy("region", "category").agg(*_money_aggs())
    return by_revenue(stats, "total_revenue", "region", "category")


def customer_stats(clean: DataFrame) -> DataFrame:
    """Orders, spend and exact number of distinct categories per customer, by spend.

    The distinct count is planned as an aggregation on (customer, category)
    followed by one on customer; both steps combine map-side, so a customer
    holding a large share of all lines sends at most a handful of rows per task.
    """
    stats = clean.groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").alias("total_spent"),
        F.count_distinct("category").alias("categories_bought"))
    return by_revenue(stats, "total_spent", "customer_id")


def region_category_rank(stats: DataFrame) -> DataFrame:
    """Rank categories inside each region by revenue; share of the region's revenue.

    ``stats`` is already aggregated (one row per group), so the per-region
    window runs over a handful of rows.
    """
    w = Window.partitionBy("region").orderBy(F.col("total_revenue").desc_nulls_last())
    region_total = F.sum("total_revenue").over(Window.partitionBy("region"))
    return stats.select(
        "region", "category", "total_revenue",
        F.rank().over(w).cast("int").alias("revenue_rank"),
        F.when(region_total != 0, F.col("total_revenue") / region_total).alias("region_share"))


def daily_region_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, lines and units per (order_date, region); late rows count under their date."""
    return clean.groupBy("order_date", "region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"))


def order_totals(clean: DataFrame) -> DataFrame:
    """Per order id: clean lines, amount, units, distinct customers, first and last date."""
    return (clean.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").alias("order_amount"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date")))


def customer_segments(stats: DataFrame, spend_quantiles=(0.5, 0.9)) -> DataFrame:
    """Segment customers by spend, order count and breadth of categories.

    Spend tiers use approximate quantiles of ``total_spent`` over all
    customers (one distributed aggregate, a single row, joined back on a
    constant key): 'high' at or above the upper quantile, 'mid' at or above
    the lower one, else 'low'; customers without any priced line are 'none'.
    Frequency: 1 line 'single', 2-5 'repeat', more 'frequent'. Breadth: 'broad'
    with 3 or more categories, else 'narrow'. The segment name combines them.
    """
    lo, hi = spend_quantiles
    cuts = (stats.agg(F.percentile_approx("total_spent", [lo, hi], 10000).alias("cuts"))
            .select(F.lit(1).alias("_k"), F.col("cuts")[0].alias("spend_lo"),
                    F.col("cuts")[1].alias("spend_hi")))
    spend_tier = (F.when(F.col("total_spent").isNull(), "none")
                  .when(F.col("total_spent") >= F.col("spend_hi"), "high")
                  .when(F.col("total_spent") >= F.col("spend_lo"), "mid")
                  .otherwise("low"))
    frequency = (F.when(F.col("order_count") <= 1, "single")
                 .when(F.col("order_count") <= 5, "repeat").otherwise("frequent"))
    breadth = F.when(F.col("categories_bought") >= 3, "broad").otherwise("narrow")
    return (stats.withColumn("_k", F.lit(1))
            .join(F.broadcast(cuts), "_k")
            .select("customer_id", "order_count", "total_spent", "categories_bought",
                    spend_tier.alias("spend_tier"), frequency.alias("frequency_tier"),
                    breadth.alias("breadth"))
            .withColumn("segment", F.concat_ws("_", "spend_tier", "frequency_tier", "breadth")))


#: Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@F.pandas_udf(T.StringType())
def normalized_text(texts: pd.Series) -> pd.Series:
    """Case-, space- and accent-insensitive key of a text value; null stays null.

    Meant for distinct values after an aggregation, not for every line.
    """
    def key(text: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
        return WHITE_SPACE.sub(" ", plain.lower()).strip(" ")

    return texts.map(key, na_action="ignore")


def region_category_rollup_normalized(clean: DataFrame) -> DataFrame:
    """The rollup per region and category with spellings put together that differ only in
    case, spaces or accents; ``exact_groups`` counts them.

    Lines are summed per exact spelling first, so only distinct spellings are normalised.
    """
    exact = clean.groupBy("region", "category").agg(
        F.count("order_id").alias("orders"), F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("priced"), F.sum("quantity").alias("units"))
    return (exact.withColumn("region", normalized_text("region")).withColumn("category", normalized_text("category"))
            .groupBy("region", "category").agg(
                F.sum("orders").alias("order_count"), F.sum("revenue").alias("total_revenue"),
                F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_order_value"),
                F.sum("units").cast("bigint").alias("total_quantity"), F.count(F.lit(1)).alias("exact_groups")))


def customer_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers who bought, their share of all
    who started in that month, and their revenue.

    Lines are summed per customer and month before the window, which then holds one row
    for each month in which a customer bought.
    """
    months = (clean.filter("customer_id is not null and order_date is not null")
              .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
              .agg(F.sum("total_amount").alias("revenue"))
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return (months.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
            .withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue"))


def text_variants(sales: DataFrame, cols=("region", "category")) -> DataFrame:
    """Raw spellings of each text column per normalized key, with line counts.

    Rollups compare text exactly, so 'north', ' North' and 'Nórth' form
    separate groups; this report shows which keys are split and how much.
    Keys with a single spelling are left out.
    """
    parts = [sales.select(F.lit(c).alias("column"), F.col(c).alias("variant"))
             .filter(F.col("variant").isNotNull()) for c in cols]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = (rows.groupBy("column", "variant").agg(F.count(F.lit(1)).alias("lines"))
              .withColumn("normalized", normalized_text(F.col("variant"))))
    w = Window.partitionBy("column", "normalized")
    return (counts.withColumn("spellings", F.count(F.lit(1)).over(w))
            .withColumn("key_lines", F.sum("lines").over(w))
            .filter(F.col("spellings") > 1)
            .select("column", "normalized", "variant", "lines",
                    (F.col("lines") / F.col("key_lines")).alias("share_of_key")))
