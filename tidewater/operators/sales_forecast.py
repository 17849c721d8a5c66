"""Forecast of weekly sales lines from their recent trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole weeks that a trend is fitted to, and the weight of each relative to the next.
WEEKS, DECAY = 12, 0.85


def weekly_sales_forecast(clean: DataFrame, ahead: int = 4) -> DataFrame:
    """Expected number of clean lines per category in each of the ``ahead`` weeks after the last.

    Each category gets the straight line that fits its last whole weeks best, recent ones
    counting most; weeks without lines count as 0. The fit needs two weighted sums of the
    weekly counts, so all categories are fitted in one aggregation. The week that holds the
    latest date may be incomplete and is left out. Weeks start on Monday.
    """
    weekly = (clean.filter("order_date is not null")
              .groupBy("category", F.trunc("order_date", "week").alias("week")).agg(F.count("*").alias("lines")))
    last = F.lit(weekly.agg(F.max("week")).first()[0]).cast("date")
    # Weeks are numbered from the last whole one, which is 0, backwards.
    week = F.datediff("week", last) / 7 + 1
    weight = F.when((week <= 0) & (week > -WEEKS), F.pow(F.lit(DECAY), -week)).otherwise(0.0) * F.col("lines")
    one, first, second = (sum(DECAY ** k * (-k) ** power for k in range(WEEKS)) for power in range(3))
    slope = (one * F.col("moment") - first * F.col("total")) / (one * second - first ** 2)
    level = (F.col("total") - slope * first) / one
    return (weekly.groupBy("category").agg(F.sum(weight).alias("total"), F.sum(weight * week).alias("moment"))
            .select("category", slope.alias("slope"), level.alias("level"),
                    F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("k"))
            .select("category", F.date_add(last, F.col("k") * 7).alias("week_start"),
                    F.greatest(F.col("level") + F.col("slope") * (F.col("k") + 1), F.lit(0.0)).alias("forecast_lines")))
