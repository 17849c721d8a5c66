"""Sales reports over the ``order_lines`` table.

Each report reads the landed lines, applies the cleaning rule and one rollup.
Reports whose result is published write it as Parquet and replace the table of
their name in the catalog; they return the rows as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import sales as ops
from tidewater.operators import baskets, restatements, sales_forecast, sales_landing, sketches
from tidewater.session import job_dir
from tidewater.sources.parquet import describe_schema, parquet_overwrite
from tidewater.sources.tables import read_table


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.clean_sales(order_lines(spark, tables_dir))


def _publish(spark: SparkSession, df: DataFrame, name: str, measure: str, *ties: str) -> DataFrame:
    return ops.by_revenue(parquet_overwrite(df, job_dir(spark, "sales", name), name), measure, *ties)


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales lines with their amount."""
    return clean_lines(spark, tables_dir)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, kept and removed by the cleaning rule."""
    return ops.cleaning_audit(order_lines(spark, tables_dir))


def quarantine_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed lines with every reason, also written beside the clean table."""
    rejected = ops.quarantine(order_lines(spark, tables_dir))
    return parquet_overwrite(rejected, job_dir(spark, "sales", "quarantine"), "sales_quarantine")


def duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of identical lines and their size."""
    return ops.duplicate_lines(order_lines(spark, tables_dir))


def describe_clean_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column positions, names and types of the clean sales table."""
    return describe_schema(spark, clean_lines(spark, tables_dir))


def region_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and category rollup, published as Parquet."""
    stats = ops.region_category_stats(clean_lines(spark, tables_dir))
    return _publish(spark, stats, "region_category_stats", "total_revenue", "region", "category")


def region_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrower rollup without units, published as Parquet."""
    stats = ops.region_stats(clean_lines(spark, tables_dir))
    return _publish(spark, stats, "region_stats", "total_revenue", "region", "category")


def customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer rollup, published as Parquet."""
    stats = ops.customer_stats(clean_lines(spark, tables_dir))
    return _publish(spark, stats, "customer_stats", "total_spent", "customer_id")


def top_region_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest-revenue region and category groups."""
    stats = ops.region_category_stats(clean_lines(spark, tables_dir))
    return ops.top_k(stats, "total_revenue", 20, "region", "category")


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 customers with the highest spend."""
    stats = ops.customer_stats(clean_lines(spark, tables_dir))
    return ops.top_k(stats, "total_spent", 10, "customer_id")


def region_category_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue rank and share of each category within its region."""
    stats = ops.region_category_stats(clean_lines(spark, tables_dir))
    return ops.region_category_rank(stats)


def daily_region_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, lines and units per order date and region."""
    return ops.daily_region_revenue(clean_lines(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, amount, units, customers and dates per order."""
    return ops.order_totals(clean_lines(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments by spend tier, frequency and breadth."""
    stats = ops.customer_stats(clean_lines(spark, tables_dir))
    return ops.customer_segments(stats)


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers and exact lines per region."""
    return sketches.approx_distinct(clean_lines(spark, tables_dir), ["region"], "customer_id",
                                    rsd=0.01, out="approx_customers")


def approx_line_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amount per group."""
    return sketches.approx_quantiles(clean_lines(spark, tables_dir), ["region", "category"],
                                     "total_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least 1% of clean lines, with their line counts."""
    return sketches.frequent_items(clean_lines(spark, tables_dir).select("product"),
                                   "product", 0.01)


def region_category_rollup_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region and category rollup over normalised spellings, published beside the exact one."""
    stats = ops.region_category_rollup_normalized(clean_lines(spark, tables_dir))
    return _publish(spark, stats, "region_category_rollup_normalized", "total_revenue", "region", "category")


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each starting month bought again in later months."""
    return ops.customer_retention(clean_lines(spark, tables_dir))


def sales_landing_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV lines that the typed load would drop or change. The lines and a summary
    per file are published."""
    checked = sales_landing.checked_lines(read_table(spark, tables_dir, "order_csv"))
    parquet_overwrite(sales_landing.file_summary(checked), job_dir(spark, "sales", "landing_files"), "sales_landing_files")
    return parquet_overwrite(checked.filter(F.size("faults") > 0), job_dir(spark, "sales", "landing_faults"),
                             "sales_landing_faults")


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each landing day changed the revenue known for each order date."""
    clean = restatements.clean_landed_lines(read_table(spark, tables_dir, "order_csv"))
    return parquet_overwrite(restatements.revenue_restatements(clean), job_dir(spark, "sales", "revenue_restatements"),
                             "revenue_restatements")


def sales_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings of region and category per normalized key, for data-quality review."""
    return ops.text_variants(order_lines(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the reports above return; tests compare the Spark results with them.
def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than by chance."""
    return baskets.products_bought_together(clean_lines(spark, tables_dir))


def weekly_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected sales lines per category in the next four weeks."""
    return sales_forecast.weekly_sales_forecast(clean_lines(spark, tables_dir))


CLEAN_SALES_SQL = """
SELECT *, CAST(quantity AS DOUBLE) * unit_price AS total_amount
FROM order_lines
WHERE product IS NOT NULL AND category IS NOT NULL AND region IS NOT NULL AND quantity > 0
"""

CLEANING_AUDIT_SQL = """
SELECT COUNT(*) AS raw_count,
       COUNT(*) FILTER (WHERE product IS NOT NULL AND category IS NOT NULL
                        AND region IS NOT NULL AND quantity > 0) AS clean_count,
       COUNT(*) - COUNT(*) FILTER (WHERE product IS NOT NULL AND category IS NOT NULL
                        AND region IS NOT NULL AND quantity > 0) AS removed
FROM order_lines
"""

REGION_CATEGORY_STATS_SQL = f"""
SELECT region, category, COUNT(order_id) AS order_count, SUM(total_amount) AS total_revenue,
       AVG(total_amount) AS avg_order_value, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM ({CLEAN_SALES_SQL}) c
GROUP BY region, category
ORDER BY total_revenue DESC NULLS LAST, region, category
"""

REGION_STATS_SQL = f"""
SELECT region, category, COUNT(order_id) AS order_count, SUM(total_amount) AS total_revenue,
       AVG(total_amount) AS avg_order_value
FROM ({CLEAN_SALES_SQL}) c
GROUP BY region, category
ORDER BY total_revenue DESC NULLS LAST, region, category
"""

CUSTOMER_STATS_SQL = f"""
SELECT customer_id, COUNT(order_id) AS order_count, SUM(total_amount) AS total_spent,
       COUNT(DISTINCT category) AS categories_bought
FROM ({CLEAN_SALES_SQL}) c
GROUP BY customer_id
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS LAST
"""

TOP_REGION_CATEGORIES_SQL = REGION_CATEGORY_STATS_SQL + " LIMIT 20"

TOP_CUSTOMERS_SQL = CUSTOMER_STATS_SQL + " LIMIT 10"

REGION_CATEGORY_RANK_SQL = f"""
SELECT region, category, total_revenue,
       CAST(RANK() OVER (PARTITION BY region ORDER BY total_revenue DESC NULLS LAST) AS INTEGER)
         AS revenue_rank,
       total_revenue / NULLIF(SUM(total_revenue) OVER (PARTITION BY region), 0) AS region_share
FROM ({REGION_CATEGORY_STATS_SQL}) s
"""

DAILY_REGION_REVENUE_SQL = f"""
SELECT order_date, region, COUNT(*) AS lines, SUM(total_amount) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM ({CLEAN_SALES_SQL}) c
GROUP BY order_date, region
"""

ORDER_TOTALS_SQL = f"""
SELECT order_id, COUNT(*) AS lines, SUM(total_amount) AS order_amount,
       CAST(SUM(quantity) AS BIGINT) AS units, COUNT(DISTINCT customer_id) AS customers,
       MIN(order_date) AS first_date, MAX(order_date) AS last_date
FROM ({CLEAN_SALES_SQL}) c
WHERE order_id IS NOT NULL
GROUP BY order_id
"""

QUARANTINE_ORDER_LINES_SQL = """
SELECT *, list_filter([
         CASE WHEN product IS NULL THEN 'missing_product' END,
         CASE WHEN category IS NULL THEN 'missing_category' END,
         CASE WHEN region IS NULL THEN 'missing_region' END,
         CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END], lambda x: x IS NOT NULL)
       AS reasons
FROM order_lines
WHERE NOT (product IS NOT NULL AND category IS NOT NULL AND region IS NOT NULL
           AND COALESCE(quantity > 0, FALSE))
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, customer_id, product, category, quantity, unit_price, order_date, region,
       COUNT(*) AS copies
FROM order_lines
GROUP BY ALL
HAVING COUNT(*) > 1
"""

SALES_TEXT_VARIANTS_SQL = """
WITH r AS (SELECT 'region' AS "column", region AS variant FROM order_lines WHERE region IS NOT NULL
           UNION ALL
           SELECT 'category', category FROM order_lines WHERE category IS NOT NULL),
c AS (SELECT "column", variant, COUNT(*) AS lines,
             lower(trim(regexp_replace(strip_accents(variant), '\\s+', ' ', 'g'))) AS normalized
      FROM r GROUP BY ALL)
SELECT "column", normalized, variant, lines,
       lines / SUM(lines) OVER (PARTITION BY "column", normalized) AS share_of_key
FROM c QUALIFY COUNT(*) OVER (PARTITION BY "column", normalized) > 1
"""

REGION_CATEGORY_ROLLUP_NORMALIZED_SQL = f"""
WITH c AS (SELECT *, lower(trim(regexp_replace(strip_accents(region), '\\s+', ' ', 'g'))) AS r,
                  lower(trim(regexp_replace(strip_accents(category), '\\s+', ' ', 'g'))) AS k
           FROM ({CLEAN_SALES_SQL}) s)
SELECT r AS region, k AS category, COUNT(order_id) AS order_count, SUM(total_amount) AS total_revenue,
       AVG(total_amount) AS avg_order_value, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       COUNT(DISTINCT (region, category)) AS exact_groups
FROM c GROUP BY r, k
"""

CUSTOMER_RETENTION_SQL = f"""
WITH c AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, total_amount
           FROM ({CLEAN_SALES_SQL}) s WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM c GROUP BY customer_id),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       COUNT(DISTINCT customer_id) AS customers, cohort_size, COUNT(DISTINCT customer_id) / cohort_size AS retention,
       SUM(total_amount) AS revenue
FROM c JOIN f USING (customer_id) JOIN z USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT order_id, product FROM ({CLEAN_SALES_SQL}) s WHERE order_id IS NOT NULL),
n AS (SELECT product, COUNT(*) AS orders FROM i GROUP BY product),
p AS (SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS orders_together
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM i)::DOUBLE / (x.orders::DOUBLE * y.orders) AS lift
FROM p JOIN n x ON x.product = product_a JOIN n y ON y.product = product_b
"""
