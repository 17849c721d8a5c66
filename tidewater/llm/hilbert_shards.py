"""Shards cut from a Hilbert curve over document metadata.

Several dimensions are quantised to levels that hold about equally many rows. The
levels are coordinates on a Hilbert curve, and the table is sorted by curve index
and cut into runs. Rows near each other in every dimension then share a shard, so a
filter on any one of them skips most files.

Positions come from a range partitioning with sampled splitters: each partition
numbers its own rows, and only the row counts of partitions are added up. No task
sees more than its partition, however often one value occurs.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import let, persisted

LEVEL_BITS = 4


def part_starts(placed: DataFrame, size: Column) -> DataFrame:
    """One row per ``part`` of ``placed``: ``start``, the sum of ``size`` in the parts before it,
    and ``total``, that in all."""
    parts = placed.groupBy("part").agg(size.alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
                        F.sum("rows").over(Window.partitionBy()).alias("total"))


def string_cuts(rows: DataFrame, name: str, levels: int) -> list[str]:
    """The strings in column ``name`` at which its sorted rows pass from one of ``levels``
    equal shares to the next. Only distinct strings are sorted, whole and with their counts."""
    values = persisted(rows.filter(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("n"))
                       .repartitionByRange(name).withColumn("part", F.spark_partition_id()))
    end = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy(name))
    share = lambda position: F.floor(position * levels / F.col("total"))
    passed = (values.join(F.broadcast(part_starts(values, F.sum("n"))), "part").withColumn("end", end)
              .filter(F.least(share(F.col("end")), F.lit(levels - 1)) > share(F.col("end") - F.col("n"))))
    return [row[name] for row in passed.select(name).collect()]


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Index on the Hilbert curve through ``2 ** bits`` levels in each dimension."""
    dims = len(levels)
    turns = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("dim"))
                      for b in range(bits - 1, 0, -1) for i in range(dims)])

    def turn(point: Column, step: Column) -> Column:
        low = step["bit"] - 1
        own = F.element_at(point, step["dim"] + 1)
        swap = (point[0].bitwiseXOR(own)).bitwiseAND(low)
        return F.when(own.bitwiseAND(step["bit"]) != 0,
                      F.transform(point, lambda v, j: F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
                      ).otherwise(F.transform(point, lambda v, j: F.when(
                          (j == 0) != (j == step["dim"]), v.bitwiseXOR(swap)).otherwise(v)))

    def gray(point: Column) -> Column:
        return F.array(*[reduce(Column.bitwiseXOR, [point[i] for i in range(k + 1)]) for k in range(dims)])

    def straighten(point: Column) -> Column:
        last = point[dims - 1]
        mask = reduce(Column.bitwiseXOR, [F.when(last.bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0)
                                          for b in range(1, bits)], F.lit(0))
        return let(mask, lambda m: F.transform(point, lambda v: v.bitwiseXOR(m)))

    def interleave(point: Column) -> Column:
        places = [(b, i) for b in range(bits - 1, -1, -1) for i in range(dims)]
        return reduce(add, [F.shiftleft(F.shiftright(point[i], b).bitwiseAND(F.lit(1)).cast("long"),
                                        len(places) - 1 - k) for k, (b, i) in enumerate(places)])

    start = F.array(*[level.cast("int") for level in levels])
    return let(let(let(F.aggregate(turns, start, turn), gray), straighten), interleave)


def hilbert_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                   dimensions: tuple[str, ...] = ("lang", "source", "n_chars", "doc_id"),
                   bits: int = LEVEL_BITS) -> DataFrame:
    """One row per document: ``id_col``, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard``, ``slot`` (place in the shard, from 0) and ``curve_index``.

    Row counts of any two shards differ by one at most. A null in a dimension counts
    as the lowest level, a null text as empty. Rows with equal metadata are sorted by
    checksum, so equal texts lie next to each other.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    strings = [f"axis_{k}" for k, name in enumerate(dimensions) if isinstance(docs.schema[name].dataType, T.StringType)]
    axes = [docs[name].cast("string" if f"axis_{k}" in strings else "double").alias(f"axis_{k}")
            for k, name in enumerate(dimensions)]
    rows = persisted(docs.select(docs[id_col].alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                                 F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), *axes))
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    names = [f"axis_{k}" for k in range(len(dimensions))]
    numbers = [F.percentile_approx(name, shares).alias(name) for name in names if name not in strings]
    found = rows.agg(F.count("*"), *numbers).first().asDict() | {name: string_cuts(rows, name, 1 << bits) for name in strings}
    levels = [F.coalesce(reduce(add, [(F.col(name) > F.lit(cut)).cast("int") for cut in sorted(set(found[name] or []))],
                                F.lit(0)), F.lit(0)) for name in names]
    placed = (rows.select("id", "size", "text_crc32", hilbert_index(levels, bits).alias("curve_index"))
              .repartitionByRange("curve_index", "text_crc32", "id")
              .sortWithinPartitions("curve_index", "text_crc32", "id")
              .withColumn("place", F.monotonically_increasing_id()))
    placed = persisted(placed.withColumns({"part": F.shiftright("place", 33),
                                           "place": F.col("place").bitwiseAND(F.lit((1 << 33) - 1))}))
    starts = part_starts(placed, F.count("*"))
    position = F.col("start") + F.col("place")
    shard = F.floor(((position + 1) * shards - 1) / F.col("total"))
    return (placed.join(F.broadcast(starts), "part")
            .select(F.col("id").alias(id_col), "size", "text_crc32", shard.cast("int").alias("shard"),
                    (position - F.floor(shard * F.col("total") / shards)).cast("long").alias("slot"),
                    "curve_index"))
