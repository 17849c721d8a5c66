"""Removal of long passages that earlier documents already have, by suffix sorting.

A byte goes if a string of ``SPAN`` bytes around it also starts in a document with a
smaller identifier. Such strings are found by sorting suffixes, but not all of them:
every string of ``SPAN`` bytes contains one anchor, the 32 bytes in it with the least
hash, and equal strings have equal anchors. So only suffixes that begin at an anchor
are sorted, about a tenth of all, and of those only the ones whose anchor some other
document has too.

The sort is a distributed merge. Every bucket of documents sorts its own suffixes and
sends them as front-coded runs, each suffix with the length that it shares with the one
before, cut at sampled splitters. A loser tree merges the runs of a range. It compares
shared lengths first and characters only beyond them, so nothing known to be equal is
read again. Suffixes with one anchor then stand together, and the strings around them
are compared in full. A run names each distinct string once, with the least and the
largest identifier that has it, so a passage in very many documents fills no range; the
bucket itself finds all places of the strings that have to go.

Texts are shuffled once, into buckets of bounded size which all steps read. A document
whose whole text an earlier one has goes entirely, and its suffixes need no sorting.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import persisted

SPAN = 50
GRAM = 32
CHOICES = SPAN - GRAM + 1
BUCKET_BYTES = 12 << 20
PART_BYTES = 10 << 20
SEGMENT = 1 << 16
#: Range splitters are taken from the beginnings of about so many documents.
SAMPLE_DOCS = 1000
LOW = np.uint64((1 << 40) - 1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on, by doubling."""
    hashes, factor, size = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, place, first and last string of every anchor in texts that lie one after the
    other and end at ``ends``. Strings never reach from one text into the next."""
    found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    inside = np.ones(max(len(data) - SPAN + 1, 0), bool)
    for end in ends.tolist():
        inside[max(end - SPAN + 1, 0):end] = False
    for start in range(0, len(inside), SEGMENT):
        stop = min(start + SEGMENT, len(inside))
        hashes = gram_hashes(data[start:stop + SPAN - 1])
        # The place in the low bits makes the first of equal hashes the least.
        least = hashes & ~np.uint64(2 * SEGMENT - 1) | np.arange(len(hashes), dtype=np.uint64)
        for size in (1, 2, 4, 8):
            least = np.minimum(least[:-size], least[size:])
        least = np.minimum(least[:stop - start], least[CHOICES - 16:][:stop - start])
        place = (least & np.uint64(2 * SEGMENT - 1)).astype(np.int64)
        place[~inside[start:stop]] = -1
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        kept = place[first] >= 0
        first, last, place = first[kept], last[kept], place[first[kept]]
        found.append((hashes[place], place + start, first + start, last + start))
    return tuple(np.concatenate(column) for column in zip(*found))


def bucket_texts(table: pa.Table) -> tuple[list, bytes, np.ndarray, list]:
    """Identifiers, joined bytes and ends of a bucket's documents, in an order that only
    depends on the documents themselves; and identifiers and sizes of those that a marker
    row names as copies of an earlier document, which are left out of the first three."""
    ids, texts, marks = (table.column(name).to_pylist() for name in ("id", "text", "copy"))
    copies = {(doc, mark) for doc, mark in zip(ids, marks) if mark is not None}
    rows, copied = [], []
    for doc, text in ((doc, text.encode()) for doc, text in zip(ids, texts) if text is not None):
        if copies and (doc, zlib.crc32(text)) in copies:
            copied.append((doc, len(text)))
        else:
            rows.append((doc, text))
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    ends = np.cumsum([len(text) for _, text in rows], dtype=np.int64)
    return [doc for doc, _ in rows], b"".join(text for _, text in rows), ends, copied


def copy_markers(rows: DataFrame) -> DataFrame:
    """A row without text for each document whose whole text an earlier one has."""
    digests = persisted(rows.filter(F.octet_length("text") >= SPAN).select(
        "id", "bucket", F.crc32(F.encode("text", "UTF-8")).alias("copy"), F.sha2("text", 256).alias("digest")))
    first = persisted(digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                      .filter("n > 1").drop("n"))
    return digests.join(first, "digest").filter("id > first").select(
        "id", F.lit(None).cast("string").alias("text"), "bucket", "copy")


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Forty-bit values as five bytes each."""
    return (values >> np.uint64(8)).astype("<u4").tobytes() + values.astype("u1").tobytes()


def unpack(packed: bytes) -> np.ndarray:
    count = len(packed) // 5
    high = np.frombuffer(packed, "<u4", count).astype(np.uint64)
    return high << np.uint64(8) | np.frombuffer(packed, "u1", count, 4 * count)


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common start of ``a`` and ``b``, of which ``known`` bytes are."""
    while known + 8 <= len(a) and a[known:known + 8] == b[known:known + 8]:
        known += 8
    limit = min(len(a), len(b))
    while known < limit and a[known] == b[known]:
        known += 1
    return known


def front_code(run: list[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
    """Sorted (suffix, text before it) pairs as three lengths each, the first that of what
    the suffix shares with the one before, and the rest of their bytes."""
    lengths, rest, before = bytearray(), [], b""
    for suffix, left in run:
        common = shared(before, suffix)
        lengths += bytes((common, len(suffix), len(left)))
        rest += (suffix[common:], left)
        before = suffix
    return bytes(lengths), b"".join(rest)


def decode_run(lengths: bytes, rest: bytes) -> Iterator[tuple[int, bytes, bytes]]:
    """The pairs of a front-coded run with their shared lengths."""
    place, before = 0, b""
    for k in range(0, len(lengths), 3):
        common, size, left = lengths[k:k + 3]
        middle = place + size - common
        before = before[:common] + rest[place:middle]
        place = middle + left
        yield common, before, rest[middle:place]


def merge_runs(runs: list[Iterator[tuple[int, bytes, bytes]]]) -> Iterator[tuple[int, int, bytes, bytes]]:
    """All pairs of the sorted ``runs`` in suffix order: length shared with the suffix
    before, number of the run, suffix and text before it.

    A loser tree over the runs. Every suffix in it knows what it shares with the last one
    given out; of two, the one that shares more comes first, and only if they share
    equally much are further bytes compared.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (width - len(runs))
    common = [0] * width
    losers = [0] * width

    def play(one: int, other: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        a, b = heads[one], heads[other]
        if b is None:
            return one, other
        if a is None:
            return other, one
        if common[one] != common[other]:
            return (one, other) if common[one] > common[other] else (other, one)
        a, b = a[1], b[1]
        known = shared(a, b, common[one])
        if a[known:known + 1] <= b[known:known + 1]:
            common[other] = known
            return one, other
        common[one] = known
        return other, one

    players = list(range(width))
    for start in (width >> k for k in range(1, width.bit_length())):
        pairs = [play(players[2 * k], players[2 * k + 1]) for k in range(start)]
        losers[start:2 * start] = [loser for _, loser in pairs]
        players = [winner for winner, _ in pairs]
    winner = players[0]
    while heads[winner] is not None:
        yield common[winner], winner, *heads[winner][1:]
        heads[winner] = next(runs[winner], None)
        common[winner] = heads[winner][0] if heads[winner] else 0
        node = (width + winner) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1


def covered(group: list[tuple[bytes, bytes, int]]) -> Iterator[tuple[int, int, int, int]]:
    """For suffixes with one anchor, as (text before, suffix, least identifier that has both):
    number in the group, first and last string, and the least identifier that has these strings."""
    strings = [left + suffix for left, suffix, _ in group]
    if len(set(strings)) == 1:
        least = min(doc for _, _, doc in group)
        for k, string in enumerate(strings):
            yield k, 0, len(string) - SPAN, least
        return
    owner: dict[bytes, int] = {}
    for string, (_, _, least) in zip(strings, group):
        for k in range(len(string) - SPAN + 1):
            part = string[k:k + SPAN]
            if owner.get(part, least) >= least:
                owner[part] = least
    for number, string in enumerate(strings):
        least = [owner[string[k:k + SPAN]] for k in range(len(string) - SPAN + 1)]
        start = 0
        for k in range(1, len(least) + 1):
            if k == len(least) or least[k] != least[start]:
                yield number, start, k - 1, least[start]
                start = k


def numbers_of(ids: list) -> np.ndarray:
    """Identifiers as integers; one that is missing counts as the last."""
    return np.array([np.iinfo(np.int64).max if doc is None else doc for doc in ids], np.int64)


def all_places(joined: bytes, found: tuple[np.ndarray, ...], members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor of ``found`` with the same string around it as one of ``members`` (numbers
    of anchors): positions in ``members``, and numbers of the anchors."""
    hashes, place, first, last = found
    _, group, sizes = np.unique(hashes, return_inverse=True, return_counts=True)
    wanted = np.zeros(len(sizes), bool)
    wanted[group[members]] = True
    alike, earliest = np.arange(len(hashes)), {}
    for k in np.flatnonzero((wanted & (sizes > 1))[group]).tolist():
        alike[k] = earliest.setdefault((place[k] - first[k], joined[first[k]:last[k] + SPAN]), k)
    order = np.argsort(alike, kind="stable")
    start, end = (np.searchsorted(alike[order], alike[members], side) for side in ("left", "right"))
    counts = end - start
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.arange(len(members)), counts), order[np.repeat(start, counts) + inside]


def remove_earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the remaining bytes.

    Every byte in a string of ``SPAN`` bytes that also starts in a document with a smaller
    identifier is removed; strings are judged on the texts as given. Identifiers are
    integers. Documents that share an identifier don't remove from each other, and one
    without identifier counts as the last. A null text counts as empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    long = F.octet_length("text") >= SPAN
    size, count = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(long)).first()
    buckets, parts = size // BUCKET_BYTES + 1, max(size // PART_BYTES, 24)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(buckets)))
    marked = rows.withColumn("copy", F.lit(None).cast("long")).unionByName(copy_markers(rows))
    texts = lambda: marked.groupBy("bucket")
    # A hash chooses about so many documents, and only their beginnings leave the tasks.
    chosen = F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(max(count // SAMPLE_DOCS, 1))) == 0
    sample = sorted(row.start.encode() for row in
                    rows.filter(long & chosen).select(F.substring("text", 1, 2000).alias("start")).collect())
    joined = b"".join(sample)
    places = anchors(np.frombuffer(joined, np.uint8), np.cumsum([len(text) for text in sample], dtype=np.int64))[1]
    grams = sorted({joined[k:k + GRAM] for k in places.tolist()})
    splitters = [grams[k * len(grams) // parts] for k in range(1, parts)] if grams else []

    def list_anchors(bucket: tuple, table: pa.Table) -> pa.Table:
        _, joined, ends, _ = bucket_texts(table)
        hashes, place, _, _ = anchors(np.frombuffer(joined, np.uint8), ends)
        order = np.argsort(hashes)
        hashes, owner = hashes[order], np.searchsorted(ends, place, "right")[order]
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])[:len(hashes)]
        many = (np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)) if len(starts) else starts > 0
        hashes = hashes[starts]
        values = hashes & LOW & ~np.uint64(1) | many.astype(np.uint64)
        cuts = np.searchsorted(part_of(hashes, parts), np.arange(parts + 1))
        return pa.table({"part": np.arange(parts), "bucket": np.full(parts, bucket[0].as_py()),
                         "hashes": pa.array([pack(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def find_shared(table: pa.Table) -> pa.Table:
        found = [unpack(packed) for packed in table.column("hashes").to_pylist()]
        values = np.concatenate(found)
        order = np.argsort(values >> np.uint64(1))
        ordered = values[order] >> np.uint64(1)
        again = ordered[1:] == ordered[:-1]
        several = values & np.uint64(1) == 1
        several[order] |= (np.r_[False, again] | np.r_[again, False])[:len(values)]
        cuts = np.cumsum([0, *map(len, found)])
        kept = [pack(own[several[a:b]]) for own, a, b in zip(found, cuts, cuts[1:])]
        return pa.table({"part": table.column("part"), "bucket": table.column("bucket"),
                         "hashes": pa.array(kept, pa.binary())})

    def sort_suffixes(bucket: tuple, table: pa.Table, hints: pa.Table) -> pa.Table:
        ids, joined, ends, _ = bucket_texts(table)
        hashes, place, first, last = anchors(np.frombuffer(joined, np.uint8), ends)
        wanted = np.zeros(len(hashes), bool)
        part = part_of(hashes, parts)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        low = (hashes & LOW) >> np.uint64(1)
        for number, packed in zip(hints.column("part").to_pylist(), hints.column("hashes").to_pylist()):
            own = order[cuts[number]:cuts[number + 1]]
            wanted[own] = np.isin(low[own], unpack(packed) >> np.uint64(1))
        members = np.flatnonzero(wanted)
        pairs = [(joined[a:c + SPAN], joined[b:a]) for a, b, c in
                 zip(place[members].tolist(), first[members].tolist(), last[members].tolist())]
        order = sorted(range(len(pairs)), key=pairs.__getitem__)
        pairs = [pairs[k] for k in order]
        lead = [k for k in range(len(pairs)) if not k or pairs[k] != pairs[k - 1]]
        run = [pairs[k] for k in lead]
        members = members[order]
        names = numbers_of(ids)[np.searchsorted(ends, place[members], "right")]
        cuts = [0, *[bisect_left(run, (splitter,)) for splitter in splitters], len(run)]
        rows = []
        for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                own = slice(lead[a], lead[b] if b < len(lead) else None)
                starts = np.array(lead[a:b]) - lead[a]
                rows.append((number, bucket[0].as_py(), *front_code(run[a:b]), members[lead[a:b]].astype("<u4").tobytes(),
                             np.minimum.reduceat(names[own], starts).tobytes(),
                             np.maximum.reduceat(names[own], starts).tobytes()))
        kinds = [pa.int64()] * 2 + [pa.binary()] * 5
        return pa.table([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                        names=["range", "bucket", "lengths", "rest", "members", "least", "largest"])

    def compare(table: pa.Table) -> pa.Table:
        runs = table.to_pylist()
        for run in runs:
            run["at"] = 0
            run["least"], run["largest"] = (np.frombuffer(run[name], "<i8").tolist() for name in ("least", "largest"))
        removed = [[] for _ in runs]
        group: list = []

        def close() -> None:
            if len(group) == 1 and group[0][2] == group[0][3]:
                return
            for k, start, last, least in covered([member[:3] for member in group]):
                _, _, _, largest, number, at = group[k]
                if largest > least:
                    removed[number].append((at, start, last + SPAN, least))

        for common, number, suffix, left in merge_runs([decode_run(run["lengths"], run["rest"]) for run in runs]):
            if common < GRAM and group:
                close()
                group = []
            run = runs[number]
            at = run["at"]
            run["at"] += 1
            group.append((left, suffix, run["least"][at], run["largest"][at], number, at))
        if group:
            close()
        rows = []
        for run, found in zip(runs, removed):
            if found:
                at, starts, stops, least = (np.array(column, np.int64) for column in zip(*found))
                rows.append((run["bucket"], np.frombuffer(run["members"], "<u4")[at].tobytes(),
                             starts.astype("u1").tobytes(), stops.astype("u1").tobytes(), least.tobytes()))
        kinds = [pa.int64()] + [pa.binary()] * 4
        return pa.table([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                        names=["bucket", "members", "starts", "ends", "least"])

    def cut(table: pa.Table, cuts: pa.Table) -> pa.Table:
        ids, joined, ends, copied = bucket_texts(table)
        begins = np.r_[0, ends]
        members, starts, stops, least = (
            np.concatenate([np.zeros(0, kind), *[np.frombuffer(x, kind) for x in cuts.column(name).to_pylist()]]).astype(np.int64)
            for name, kind in (("members", "<u4"), ("starts", "u1"), ("ends", "u1"), ("least", "<i8")))
        edges = np.zeros(len(joined) + 1, np.int32)
        if len(members):
            found = anchors(np.frombuffer(joined, np.uint8), ends)
            which, places = all_places(joined, found, members)
            later = numbers_of(ids)[np.searchsorted(ends, found[1][places], "right")] > least[which]
            which, first = which[later], found[2][places[later]]
            np.add.at(edges, first + starts[which], 1)
            np.add.at(edges, first + stops[which], -1)
        gone = np.cumsum(edges[:-1]) > 0
        data = np.frombuffer(joined, np.uint8)
        rows = [(doc, size, size, 1, b"") for doc, size in copied]
        for doc, start, end in zip(ids, begins.tolist(), ends.tolist()):
            own = gone[start:end]
            spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[0]) if end > start else 0
            rows.append((doc, end - start, int(np.count_nonzero(own)), spans, data[start:end][~own].tobytes()))
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.table([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                        names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    hints = (texts().applyInArrow(list_anchors, "part bigint, bucket bigint, hashes binary")
             .groupBy("part").applyInArrow(find_shared, "part bigint, bucket bigint, hashes binary"))
    runs = texts().cogroup(hints.groupBy("bucket")).applyInArrow(
        sort_suffixes, "range bigint, bucket bigint, lengths binary, rest binary, members binary, least binary, "
                       "largest binary")
    cuts = runs.groupBy("range").applyInArrow(compare, "bucket bigint, members binary, starts binary, ends binary, least binary")
    return texts().cogroup(cuts.groupBy("bucket")).applyInArrow(
        cut, f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
