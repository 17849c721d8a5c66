"""Near-duplicate vectors by tiled comparison along principal components.

Unit vectors are turned so that their leading coordinates carry most of their length. A
product of two of them is then summed from the front: what the other coordinates can still
add is at most the product of their norms, so most pairs are given up after a quarter of
the coordinates, and the rest are summed to the end.

Vectors are ordered by their first coordinate and cut into tiles. A task compares two
tiles, and a vector only meets tiles that hold coordinates near enough to its own. Tasks
count links and report which vectors hang together, never the pairs. Equal vectors are
merged beforehand and counted, so copies cost nothing, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.frames import persisted

#: Vectors in a tile, and how many of them are compared with another tile at a time.
TILE, ROWS = 8192, 512
#: About so many vectors are read to find the principal components.
SAMPLE = 10_000
#: Rounding never decides a link: products this close to the limit are computed again.
MARGIN = 1e-9


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as rows of length one, in double precision."""
    rows = np.array(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal matrix that turns the directions of greatest length to the front."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray,
                cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs of unit vectors with at least ``cosine``, a few rows of ``left`` at a time."""
    turned = left @ axes, right @ axes
    lead = max(axes.shape[0] // 4, 1)
    # The norm of the rest as one more coordinate makes each product an upper bound.
    a, b = (np.hstack([rows[:, :lead], np.linalg.norm(rows[:, lead:], axis=1, keepdims=True)]) for rows in turned)
    for start in range(0, len(left), ROWS):
        bound = a[start:start + ROWS] @ b.T
        i, j = np.nonzero(bound >= cosine - MARGIN)
        if len(i) > bound.size // 16:
            product = left[start:start + ROWS] @ right.T
            i, j = np.nonzero(product >= cosine - MARGIN)
            found = product[i, j]
        else:
            found = np.einsum("ij,ij->i", left[start + i], right[j])
        unsure = np.flatnonzero(np.abs(found - cosine) <= MARGIN)
        found[unsure] = [left[start + k] @ right[m] for k, m in zip(i[unsure], j[unsure])]
        linked = found >= cosine
        yield start + i[linked], j[linked]


def join_linked(labels: np.ndarray, ones: np.ndarray, others: np.ndarray) -> None:
    """Give places in ``labels`` that links ``ones`` (sorted) to ``others`` join the same, least label."""
    starts = np.flatnonzero(np.r_[True, ones[1:] != ones[:-1]][:len(ones)])
    for one, near in zip(ones[starts].tolist(), np.split(others, starts[1:])):
        own = np.append(labels[near], labels[one])
        if (own != own[0]).any():
            labels[np.isin(labels, own)] = own.min()


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def tile_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """``node``, ``n_links`` and ``least`` for nodes with links in a pair of tiles: how many
    copies of other vectors are linked there, and a node that it hangs together with.

    ``vectors`` has one ``dims`` for all rows, distinct ``vector`` values, their ``node`` and ``copies``.
    """
    total = vectors.count()
    share = min(SAMPLE / max(total, 1), 1.0)
    chosen = vectors.filter(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = chosen.select("vector").toArrow().column("vector")
    axes = principal_axes(unit_vectors(sample if len(sample) else vectors.select("vector").limit(1).toArrow()
                                       .column("vector")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first = unit_vectors(batch.column("vector")) @ axes[:, 0]
                # Far less than matters, but enough to put equal coordinates into several tiles.
                first += batch.column("spread").to_numpy() * 1e-15
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(first)],
                                                 names=["node", "copies", "vector", "first"])

    placed = persisted(vectors.select("node", "copies", "vector", F.pmod(F.xxhash64("node"), F.lit(1000)).alias("spread"))
                       .mapInArrow(place, vectors.select("node", "copies", "vector").schema.add("first", "double")))
    tiles = -(-total // TILE)
    inner = [k / tiles for k in range(1, tiles)]
    cuts = np.array(placed.approxQuantile("first", inner, 0.05 / tiles) if inner else [])
    starts, ends = np.append(-np.inf, cuts), np.append(cuts, np.inf)
    reach = np.sqrt(max(2 - 2 * cosine, 0)) + MARGIN

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.column("first").to_numpy()
            tile = np.searchsorted(cuts, first, "right")
            for other in range(len(starts)):
                near = np.flatnonzero((first >= starts[other] - reach) & (first <= ends[other] + reach))
                own = tile[near]
                pair = np.minimum(own, other) * len(starts) + np.maximum(own, other)
                rows = batch.take(pa.array(near))
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(own), *rows.columns[:3]],
                                                 names=["pair", "tile", "node", "copies", "vector"])

    def compare(table: pa.Table) -> pa.Table:
        tile = table.column("tile").to_numpy()
        low, high = divmod(table.column("pair")[0].as_py(), len(starts))
        sides = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        nodes, copies = (table.column(name).to_numpy() for name in ("node", "copies"))
        rows = unit_vectors(table.column("vector"))
        counts, labels = np.zeros(len(tile)), np.arange(len(tile))
        for i, j in close_pairs(rows[sides[0]], rows[sides[1]], axes, cosine):
            i, j = sides[0][i], sides[1][j]
            i, j = i[i != j], j[i != j]
            counts += np.bincount(i, copies[j], len(tile))
            if low != high:
                counts += np.bincount(j, copies[i], len(tile))
            join_linked(labels, i, j)
        linked = counts > 0
        return pa.table({"node": nodes[linked], "n_links": counts[linked].astype(np.int64),
                         "least": nodes[labels[linked]]})

    kinds = "pair bigint, tile bigint, node bigint, copies bigint, vector " + vectors.schema["vector"].dataType.simpleString()
    return placed.mapInArrow(deal, kinds).groupBy("pair").applyInArrow(compare, "node bigint, n_links bigint, least bigint")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``id_col`` (an integer), ``n_links`` (other rows whose
    vector has at least ``cosine`` with its own), ``component_id`` (the smallest identifier
    reachable by links, itself included) and ``kept``, true where that is its own.

    Null and zero vectors, and those with null or non-finite components, link with nothing;
    nor do vectors of different lengths, or rows without identifier. Rows that share an
    identifier share their links.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("node"), vectors[vector_col].alias("vector"))
    groups = persisted(rows.filter(comparable(F.col("vector")) & F.col("node").isNotNull())
                       .groupBy("vector").agg(F.min("node").alias("node"), F.count("*").alias("copies"))
                       .withColumn("dims", F.size("vector")))
    lengths = [row.dims for row in groups.select("dims").distinct().collect()]
    none = groups.select("node", F.lit(0).cast("long").alias("n_links"), F.col("node").alias("least")).limit(0)
    found = none
    for dims in lengths:
        found = found.union(tile_links(groups.filter(F.col("dims") == dims), cosine))
    found = persisted(found)
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    placed = persisted(groups.join(counts, "node", "left").join(components, "node", "left").select(
        "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    lone = F.col("node").isNull() | F.col("component_id").isNull()
    return (rows.join(placed, "vector", "left")
            .select(F.col("node").alias(id_col), F.when(lone, 0).otherwise(F.col("n_links")).alias("n_links"),
                    F.when(lone, F.col("node")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
