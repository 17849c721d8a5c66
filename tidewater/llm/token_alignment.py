"""Alignment of the tokens that two vocabularies cut a text into.

Both token sequences cover the same bytes. Every token points to the token that reaches
furthest to the right of those it overlaps. Following two pointers at once, again and
again, brings every token to the last one of its group, where tokens of both sequences end
together; a batch of texts is done with a few array operations.

Of two tokens that end together, one is the end of the other. The vocabularies alone
therefore say which pairs can be linked at all, a few hundred thousand. Their counts over a
whole corpus are one small array, which every task may hold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tidewater.llm.byte_bpe import codec, read_ranks
from tidewater.llm.frames import list_array, persisted, text_slices

#: Bytes of text aligned at a time, and words whose tokens a worker remembers.
SLICE_BYTES, WORDS = 2 << 20, 200_000


def align(ends: np.ndarray, other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of each token, for two sequences of tokens over the same bytes."""
    count, others = len(ends), np.arange(len(other_ends))
    # The token over the last byte of another one is the furthest that overlaps it.
    reach = np.searchsorted(other_ends, ends) + count
    back = np.searchsorted(ends, other_ends)
    up = np.append(reach, np.where(ends[back] > other_ends, back, others + count))
    while (further := up[up]).tobytes() != up.tobytes():
        up = further
    number = np.cumsum(up[count:] == others + count) - 1
    return number[up[:count] - count], number[up[count:] - count]


class TokenPair:
    """Byte-level BPE ranks (A) and a piece model (B) side by side."""

    def __init__(self, rank_file: bytes, piece_model: bytes):
        self.ranks, self.pieces = codec(rank_file), SentencePieceProcessor(model_proto=piece_model)
        spelled = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.bytes = (self.ranks.token_bytes,
                      [bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode()
                       for k, piece in enumerate(spelled)])
        self.sizes = tuple(np.array([*map(len, own)], np.int64) for own in self.bytes)
        self.width = len(self.bytes[1])
        self.links = self._possible_links()
        numbers = range(max(map(len, self.bytes)))
        self.marks = [f"{k}{mark}" for mark in ",|;" for k in numbers]
        self.mark = len(numbers)

    def _possible_links(self) -> np.ndarray:
        """A id times ``width`` plus B id of all pairs of which one token ends with the other, sorted."""
        ids: tuple = defaultdict(list), defaultdict(list)
        for own, tokens in zip(ids, self.bytes):
            for k, token in enumerate(tokens):
                own[token].append(k)
        found = {a * self.width + b for a, token in enumerate(self.bytes[0]) for k in range(len(token))
                 for b in ids[1].get(token[k:], ())}
        found |= {a * self.width + b for b, token in enumerate(self.bytes[1]) for k in range(len(token))
                  for a in ids[0].get(token[k:], ())}
        return np.array(sorted(found), np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both token sequences of a space and ``text``, if they spell exactly that."""
        if not text:
            return None
        if len(self.ranks.words) > WORDS:
            self.ranks.words = {}
        found = self.ranks.encode(" " + text), np.array(self.pieces.encode(text), np.int64)
        whole = b" " + text.encode()
        spelled = (b"".join(map(own.__getitem__, ids.tolist())) for own, ids in zip(self.bytes, found))
        return found if all(own == whole for own in spelled) else None

    def align_texts(self, texts: list[str]) -> tuple[list[tuple[int, int, int, str]], np.ndarray]:
        """For each text its numbers of A tokens, B tokens and groups, and the groups written out;
        and of all groups in order, the place in ``links`` of the pair that ends them."""
        found = [self.encode(text) for text in texts]
        none = np.zeros(0, np.int64)
        a, b = (np.concatenate([none, *[own[side] for own in found if own]]) for side in (0, 1))
        groups = align(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])) if len(a) else (none, none)
        last = [np.cumsum(np.bincount(own)) if len(own) else none for own in groups]
        # A group's A tokens stand before its B tokens; a mark after each token tells what follows.
        in_order = np.zeros(len(a) + len(b), np.int64)
        in_order[np.arange(len(a)) + np.append(0, last[1])[groups[0]]] = a + self.mark * (
            np.append(groups[0][1:], -1) != groups[0])
        in_order[np.arange(len(b)) + last[0][groups[1]]] = b + 2 * self.mark * (
            np.append(groups[1][1:], -1) != groups[1])
        rows, a_end, b_end, group_end = [], 0, 0, 0
        for own in found:
            start, before = a_end + b_end, group_end
            n_a, n_b = map(len, own) if own else (0, 0)
            a_end, b_end = a_end + n_a, b_end + n_b
            group_end = int(groups[0][a_end - 1]) + 1 if n_a else group_end
            text = "".join(map(self.marks.__getitem__, in_order[start:a_end + b_end].tolist()))[:-1]
            rows.append((n_a, n_b, group_end - before, text))
        return rows, np.searchsorted(self.links, a[last[0] - 1] * self.width + b[last[1] - 1])


@lru_cache(maxsize=1)
def token_pair(rank_file: bytes, piece_model: bytes) -> TokenPair:
    """One pair of tokenizers per worker process."""
    return TokenPair(rank_file, piece_model)


def align_tokens(docs: DataFrame, rank_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_a`` and ``n_b`` (tokens of a space and the
    text under either vocabulary), ``n_groups``, ``groups`` and ``links``.

    ``groups`` writes the groups out as ``a1,a2|b1;a3|b2,b3``, with token ids in order.
    ``links`` names the two tokens that end each group, by the place of their pair among all
    possible ones. Null and empty texts, and those that a vocabulary does not spell exactly,
    have no tokens. Other columns are not read, and special tokens are plain text.
    """
    files = read_ranks(rank_path), read_ranks(piece_path)
    schema = (T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)])
              .add("n_a", "long").add("n_b", "long").add("n_groups", "long").add("groups", "string")
              .add("links", T.ArrayType(T.IntegerType())))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(*files)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            rows, links = pair.align_texts(batch.column("text").to_pylist())
            n_a, n_b, n_groups, groups = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(own, pa.int64()) for own in (n_a, n_b, n_groups)],
                 pa.array(groups, pa.string()), list_array(n_groups, links, pa.int32())], names=schema.names)

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(compute, schema)


def count_links(aligned: DataFrame, rank_path: str, piece_path: str) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A pair's count is how many links over all rows join its two tokens. ``n_best`` are the
    links whose count is the highest that their B token has, ties included; ``count_sum`` adds
    up the counts of a row's links.
    """
    files = read_ranks(rank_path), read_ranks(piece_path)
    aligned = persisted(aligned)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(batch.column("links").flatten(), minlength=len(total))
            own[:len(total)] += total
            total = own
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    found = (aligned.select("links").mapInArrow(count, "pair bigint, n bigint")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs, counts = (found.column(name).to_numpy() for name in ("pair", "n"))
    rest = [field for field in aligned.schema.fields if field.name != "links"]
    schema = T.StructType([*rest]).add("n_links", "long").add("n_best", "long").add("count_sum", "long")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(*files)
        total, best = np.zeros(len(pair.links), np.int64), np.zeros(pair.width, np.int64)
        total[pairs] = counts
        other = pair.links % pair.width
        np.maximum.at(best, other, total)
        is_best = total == best[other]
        for batch in batches:
            links = batch.column("links")
            ends = np.append(0, np.cumsum([len(own) for own in links]))
            own = links.flatten().to_numpy()
            sums = [np.append(0, np.cumsum(values[own]))[ends] for values in (is_best.astype(np.int64), total)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(field.name) for field in rest], *[pa.array(np.diff(values)) for values in (ends, *sums)]],
                names=schema.names)

    return aligned.mapInArrow(rate, schema)
