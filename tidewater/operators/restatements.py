"""How late sales lines changed revenue that was already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.sales import clean_sales
from tidewater.sources.csv import SALES_SCHEMA, TYPED_CSV_OPTIONS

#: A folder for each part of a date; the look-ahead finds overlapping ones too.
DAY_FOLDERS = r"(?=(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/)"


def landing_day(path: Column) -> Column:
    """The date that three successive folders ``YYYY/MM/DD`` of ``path`` give, the last if several do."""
    days = F.transform(F.regexp_extract_all(path, F.lit(DAY_FOLDERS), F.lit(1)),
                       lambda day: F.replace(day, F.lit("/"), F.lit("-")).try_cast("date"))
    return F.try_element_at(F.array_compact(days), F.lit(-1))


def clean_landed_lines(lines: DataFrame) -> DataFrame:
    """Clean sales lines with ``landed_on``, from landed CSV ``lines`` (``path``, ``line_no``, ``line``).

    The first line of a file is its header. Copies of a line are dropped once it is parsed,
    so that texts are not shuffled.
    """
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SALES_SCHEMA.fields)
    parsed = lines.filter("line_no > 1").select(
        "path", "line_no", F.from_csv("line", schema, TYPED_CSV_OPTIONS).alias("sale")).select("path", "line_no", "sale.*")
    return (clean_sales(parsed).select("path", "line_no", "order_date", "total_amount")
            .dropDuplicates(["path", "line_no"]).withColumn("landed_on", landing_day(F.col("path"))))


def revenue_restatements(clean: DataFrame) -> DataFrame:
    """Per order date and landing day: lines and revenue that landed, and what was known with them.

    ``clean`` has ``order_date``, ``landed_on`` and ``total_amount``. Lines without landing
    day count as the earliest. Running totals are taken over grouped rows only.
    """
    days = clean.groupBy("order_date", "landed_on").agg(
        F.count(F.lit(1)).alias("lines_added"), F.sum("total_amount").alias("revenue_added"))
    so_far = (Window.partitionBy("order_date").orderBy(F.asc_nulls_first("landed_on"))
              .rowsBetween(Window.unboundedPreceding, 0))
    return days.select("order_date", "landed_on", "lines_added", "revenue_added",
                       F.sum("lines_added").over(so_far).alias("lines_known"),
                       F.sum("revenue_added").over(so_far).alias("revenue_known"),
                       F.date_diff("landed_on", "order_date").alias("days_late"))
