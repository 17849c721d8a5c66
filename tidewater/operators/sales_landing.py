"""Checks of landed sales CSV lines before they are loaded.

The typed load turns a value that does not fit its column into null, and fills up or cuts
lines with a wrong number of fields. These checks name each such line beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.csv import SALES_SCHEMA

#: A comma with an even number of double quotes before the line's end.
SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _whole_number(value: Column) -> Column:
    return value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("int").isNotNull()


def _decimal_number(value: Column) -> Column:
    return value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _day(value: Column) -> Column:
    return value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & value.try_cast("date").isNotNull()


VALUE_CHECKS = {"order_id": _whole_number, "quantity": _whole_number, "unit_price": _decimal_number, "order_date": _day}


def checked_lines(lines: DataFrame) -> DataFrame:
    """``path``, ``line_no``, ``line`` and ``faults`` of every landed line but the headers.

    Faults are ``blank``, ``short``, ``long`` and the names of columns whose value has
    another type. Empty fields are no faults, and copies of a landed line count once.
    """
    names = [field.name for field in SALES_SCHEMA.fields]
    width = F.size("fields")

    def misfit(name: str) -> Column:
        value = F.regexp_replace(F.get("fields", F.lit(names.index(name))), r'^"(.*)"$', "$1")
        return F.when((value != "") & ~VALUE_CHECKS[name](value), name)

    faults = F.array_compact(F.array(
        F.when(width < len(names), "short"), F.when(width > len(names), "long"), *map(misfit, VALUE_CHECKS)))
    return (lines.filter("line_no > 1").dropDuplicates(["path", "line_no"])
            .withColumn("fields", F.split("line", SEPARATOR, -1))
            .select("path", "line_no", "line",
                    F.when(F.trim("line") == "", F.array(F.lit("blank"))).otherwise(faults).alias("faults")))


def file_summary(checked: DataFrame) -> DataFrame:
    """Per file: lines checked and lines with faults."""
    return checked.groupBy("path").agg(F.count(F.lit(1)).alias("lines"),
                                       F.count_if(F.size("faults") > 0).alias("faulty_lines"))
