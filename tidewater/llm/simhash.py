"""Near-duplicate detection by SimHash fingerprints in vantage-point trees.

A fingerprint has a bit for each bit position that is set in most of a text's hashed
word shingles, so similar texts differ in few bits. Finding all pairs within a few
bits is a search in Hamming space. A vantage-point tree, grown on a bounded sample of
the distinct fingerprints, splits that space by distance from chosen fingerprints. By
the triangle inequality two fingerprints within ``r`` bits of each other lie at most
``r`` further from or nearer to any vantage point, so each fingerprint goes to one side
of a split, and to both only near its boundary. The leaves are shards; each task grows
the tree further over its own shard, and compares exactly what is left together.

Equal fingerprints are merged first, so a text with many copies is searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.components import connected_components
from tidewater.llm.frames import persisted, text_slices

SEED = 42
#: The tree is grown on about so many distinct fingerprints, twice as many at most.
SAMPLE = 50_000
#: Distinct fingerprints that a task searches together, and that are compared one by one.
SHARD, LEAF = 60_000, 500
VANTAGES = 8


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of ``text``: lower-cased in ASCII, cut at ASCII white space,
    every shingle hashed by XXH64, repeats included. A text of fewer words is one
    shingle; one without words has fingerprint zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    first = np.append(0, ends[:-1] + 1)[:len(last)]
    counts = np.zeros(64, np.int64)
    for start in range(0, len(last), 1 << 16):
        spans = zip(first[start:start + (1 << 16)].tolist(), last[start:start + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``bits``, the fingerprint as a signed long, of every row."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("bits", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [fingerprint(text or "", shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=schema.names)

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(compute, schema)


def grow_tree(points: np.ndarray, bits: int, leaf: int):
    """A tree over ``points``: ``None`` for a leaf, else vantage point, radius and the trees
    within and beyond it. A split that spares less than a tenth of the points is not made."""
    if len(points) <= leaf:
        return None
    best = (0.9 * len(points), 0, 0)
    for vantage in points[np.linspace(0, len(points) - 1, VANTAGES).astype(int)]:
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65))
        for radius in range(64):
            beyond = len(points) - (within[radius - bits] if radius >= bits else 0)
            best = min(best, (max(within[radius], beyond), vantage, radius))
    size, vantage, radius = best
    if size >= 0.9 * len(points):
        return None
    distance = np.bitwise_count(points ^ vantage)
    return (vantage, radius, grow_tree(points[distance <= radius], bits, leaf),
            grow_tree(points[distance > radius - bits], bits, leaf))


def leaves(tree, points: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of each leaf that any of ``points`` reach, and the places of those points."""
    open_nodes = [(tree, 1, np.arange(len(points)))]
    while open_nodes:
        node, number, places = open_nodes.pop()
        if node is None:
            yield number, places
            continue
        vantage, radius, within, beyond = node
        distance = np.bitwise_count(points[places] ^ vantage).astype(np.int64)
        open_nodes += [(child, 2 * number + side, own) for side, child, own in (
            (0, within, places[distance <= radius]), (1, beyond, places[distance > radius - bits])) if len(own)]


def link_close(points: np.ndarray, bits: int, rows: int = 256) -> list[np.ndarray]:
    """Groups of places in ``points`` that are joined by steps of at most ``bits`` bits.
    Points without a close neighbour are left out."""
    near = lambda some, others: np.bitwise_count(some[:, None] ^ others[None, :]) <= bits
    blocks = [near(points[k:k + rows], points).sum(axis=1) > 1 for k in range(0, len(points), rows)]
    left = np.flatnonzero(np.concatenate(blocks)) if blocks else np.zeros(0, np.int64)
    groups = []
    while len(left):
        group, edge, left = [left[:1]], left[:1], left[1:]
        while len(edge) and len(left):
            reached = np.zeros(len(left), bool)
            for k in range(0, len(edge), rows):
                reached |= near(points[edge[k:k + rows]], points[left]).any(axis=0)
            edge, left = left[reached], left[~reached]
            group.append(edge)
        groups.append(np.concatenate(group))
    return groups


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` values of ``prints`` (``bits``, ``node``; no
    fingerprint twice) that join all fingerprints within ``max_bits`` of each other.

    Members of a leaf that belong together are linked as a chain, not pair by pair.
    """
    total = prints.count()
    chosen = prints.filter(F.pmod(F.xxhash64("bits"), F.lit(max(total // SAMPLE, 1))) == 0).select("bits")
    sample = np.sort(chosen.toArrow().column("bits").to_numpy()).view(np.uint64)
    share = len(sample) / max(total, 1)
    tree = grow_tree(sample, max_bits, max(int(SHARD * share), 20))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("bits").to_numpy().view(np.uint64)
            for number, places in leaves(tree, points, max_bits):
                own = batch.take(pa.array(places))
                yield pa.RecordBatch.from_arrays([pa.array([str(number)] * len(places)), *own.columns],
                                                 names=["leaf", "bits", "node"])

    def link(leaf: pa.Table) -> pa.Table:
        points = leaf.column("bits").to_numpy().view(np.uint64)
        nodes = leaf.column("node").to_numpy()
        chains = [np.sort(nodes[places[group]])
                  for _, places in leaves(grow_tree(points, max_bits, LEAF), points, max_bits)
                  for group in link_close(points[places], max_bits)]
        joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return pa.table({"a": joined([chain[1:] for chain in chains]), "b": joined([chain[:-1] for chain in chains])})

    return (prints.select("bits", "node").mapInArrow(deal, "leaf string, bits bigint, node bigint")
            .groupBy("leaf").applyInArrow(link, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` (an integer), ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest identifier reachable over fingerprints that differ
    in ``max_bits`` bits or fewer.

    A null text counts as empty. A row without identifier is placed by its fingerprint,
    and has no component if no row there has one.
    """
    prints = persisted(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = persisted(prints.groupBy("bits").agg(F.min(id_col).cast("long").alias("node")))
    found = connected_components(close_links(distinct.filter("node is not null"), max_bits))
    placed = persisted(distinct.join(found, "node", "left")
                       .select("bits", F.coalesce("component", "node").alias("component_id")))
    return prints.join(placed, "bits").select(
        id_col, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
