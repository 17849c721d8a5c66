"""Human-readable byte labels as a column expression (no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units for powers of 1024, from 1024^0 to 1024^5.
UNITS = ["B", "KB", "MB", "GB", "TB", "PB"]


def byte_label(value: Column) -> Column:
    """'0 B' for null or 0; else value / 1024^i rounded half away from zero to one
    decimal, with the unit for the largest i (at most 5) where 1024^i <= value."""
    v = value.cast("bigint")
    power = F.lit(0)
    for i in range(1, len(UNITS)):
        power = F.when(v >= F.lit(1024 ** i), F.lit(i)).otherwise(power)
    unit = F.element_at(F.array(*[F.lit(u) for u in UNITS]), power + 1)
    scaled = F.round(v.cast("double") / F.pow(F.lit(1024.0), power), 1)
    return (F.when(v.isNull() | (v == 0), F.lit("0 B"))
            .otherwise(F.format_string("%.1f %s", scaled, unit)))


def clock_time(ts: Column) -> Column:
    """'HH:mm:ss' of a timestamp in UTC, whatever the session time zone."""
    secs = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                           ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))
