"""A byte-level convolutional network that scores text quality.

Bytes are embedded and read by learned filters, eight bytes at a time in steps of
four. Each filter keeps its strongest response in every chunk of 512 bytes; chunks
overlap by half and cover the whole text. The responses of all chunks are averaged
and combined, with the text's length if it is short, into one probability, so a long text counts in full and a single odd
passage does not decide.

The network is small enough for plain numpy: it is fitted on the driver from a bounded
sample of labelled texts and sent to the tasks, which score Arrow batches on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import text_slices

BLOCK, HALF = 4, 256
EMBEDDING, FILTERS = 6, 32
BLOCKS = HALF // BLOCK
#: Half chunks read at once, which bounds memory for any length of text.
STEP = 2048


@dataclass
class QualityNetwork:
    """Parameters of the network; the embedding of the padding byte 0 stays zero."""

    embedding: np.ndarray
    first: np.ndarray
    second: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> QualityNetwork:
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        embedding = draw(256, EMBEDDING)
        embedding[0] = 0
        return cls(embedding, draw(BLOCK * EMBEDDING, FILTERS), draw(BLOCK * EMBEDDING, FILTERS),
                   np.zeros(FILTERS, np.float32), draw(FILTERS + 1), np.zeros(1, np.float32))

    def responses(self, data: np.ndarray, ends: np.ndarray, with_places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each half chunk, and its block (only found if
        ``with_places``). ``ends`` are the texts' last blocks, where the next text would be read."""
        halves = len(data) // HALF
        peaks = np.empty((halves, FILTERS), np.float32)
        places = np.zeros((halves, FILTERS), np.int32)
        data = np.append(data, np.zeros(BLOCK, np.uint8))
        for start in range(0, halves, STEP):
            end = min(start + STEP, halves)
            blocks = self.embedding[data[start * HALF:end * HALF + BLOCK]].reshape(-1, BLOCK * EMBEDDING)
            found = blocks[:-1] @ self.first
            found += blocks[1:] @ self.second
            found += self.bias
            inside = ends[np.searchsorted(ends, start * BLOCKS):np.searchsorted(ends, end * BLOCKS)]
            found[inside - start * BLOCKS] = 0
            found = found.reshape(end - start, BLOCKS, FILTERS)
            peaks[start:end] = found.max(axis=1)
            if with_places:
                places[start:end] = found.argmax(axis=1)
        return np.maximum(peaks, 0), places

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of good quality for each text."""
        data, counts = padded(texts)
        peaks, _ = self.responses(data, np.cumsum(counts) * BLOCKS - 1)
        pooled = with_gap(chunk_means(peaks, counts)[2], texts)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30), dtype=np.float64))


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts one after the other, each filled up with zeros to whole half chunks and one
    zero block at least, and the number of half chunks of each."""
    counts = np.array([(len(text) + BLOCK) // HALF + 1 for text in texts], np.int64)
    joined = b"".join(text.ljust(int(n) * HALF, b"\0") for text, n in zip(texts, counts))
    return np.frombuffer(joined, np.uint8), counts


def chunk_means(peaks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each half chunk, its weight in its text's mean and whether the chunk that it
    begins takes the next half's response; and the mean over each text's chunks."""
    last = np.cumsum(counts) - 1
    follows = np.ones(len(peaks), bool)
    follows[last] = False
    after = np.append(peaks[1:], peaks[:1], axis=0)
    taken = (after > peaks) & follows[:, None]
    weight = np.repeat(1 / np.maximum(counts - 1, 1), counts).astype(np.float32)
    weight[last[counts > 1]] = 0
    chunks = np.where(taken, after, peaks) * weight[:, None]
    return weight, taken, np.add.reduceat(chunks, last - counts + 1, axis=0)


def with_gap(pooled: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """``pooled`` and, as one more input, the share of a chunk that a short text leaves
    empty: fewer responses mean less there than in a full chunk."""
    gap = [max(0, 1 - len(text) / (2 * HALF)) for text in texts]
    return np.column_stack([pooled, np.array(gap, np.float32)])


def fit_network(texts: list[bytes], labels: np.ndarray, epochs: int = 6, rate: float = 0.01,
                batch: int = 50, seed: int = 7) -> QualityNetwork:
    """Fit a network by Adam on the log loss. The same rows always give the same network.

    A short part of each text's second half is learned with the text's label as well;
    without those, short texts would score low for want of strong responses.
    """
    rng = np.random.default_rng(seed)
    sizes = rng.integers(15, 200, len(texts))
    texts = texts + [text[len(text) - min(size, len(text) // 2):] for text, size in zip(texts, sizes)]
    labels = np.concatenate([labels, labels])
    net = QualityNetwork.initial(rng)
    names = list(vars(net))
    moments = {name: [np.zeros_like(getattr(net, name)) for _ in range(2)] for name in names}
    steps = 0
    for _ in range(epochs if texts else 0):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            steps += 1
            for name, slope in gradients(net, [texts[i] for i in chosen], labels[chosen]).items():
                mean, spread = moments[name]
                mean += 0.1 * (slope - mean)
                spread += 0.01 * (slope * slope - spread)
                change = mean / (1 - 0.9 ** steps) / (np.sqrt(spread / (1 - 0.99 ** steps)) + 1e-6)
                getattr(net, name)[...] -= rate * change
            net.embedding[0] = 0
    return net


def gradients(net: QualityNetwork, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Slope of the mean log loss by parameter. Only the strongest response of a chunk
    passes it on, so the work is small beside that of reading the texts."""
    data, counts = padded(texts)
    peaks, places = net.responses(data, np.cumsum(counts) * BLOCKS - 1, with_places=True)
    weight, taken, pooled = chunk_means(peaks, counts)
    pooled = with_gap(pooled, texts)
    error = (1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.offset, -30, 30))) - labels).astype(np.float32)
    error /= len(labels)
    onto = np.repeat(error, counts)[:, None] * weight[:, None] * net.weights[:FILTERS]
    slope = np.where(taken, 0, onto)
    slope[1:] += np.where(taken, onto, 0)[:-1]
    slope[peaks <= 0] = 0
    half, unit = np.nonzero(slope)
    slope = slope[half, unit]
    starts = (half * BLOCKS + places[half, unit]) * BLOCK
    data = np.append(data, np.zeros(BLOCK, np.uint8))
    read = data[starts[:, None] + np.arange(2 * BLOCK)]
    window = net.embedding[read].reshape(len(read), -1)
    both = np.zeros((2 * BLOCK * EMBEDDING, FILTERS), np.float32)
    embedded = np.zeros_like(net.embedding)
    filters = np.concatenate([net.first, net.second])
    for k in range(FILTERS):
        own = unit == k
        both[:, k] = slope[own] @ window[own]
    back = (slope[:, None] * filters[:, unit].T).reshape(-1, EMBEDDING)
    for k in range(EMBEDDING):
        embedded[:, k] = np.bincount(read.ravel(), back[:, k], 256)
    return {"embedding": embedded, "first": both[:BLOCK * EMBEDDING], "second": both[BLOCK * EMBEDDING:],
            "bias": np.bincount(unit, slope, FILTERS).astype(np.float32), "weights": error @ pooled,
            "offset": error.sum(keepdims=True)}


def excerpts(text: Column, pieces: int = 8, chars: int = 512) -> Column:
    """At most ``pieces`` evenly spread parts of ``text``, for fitting only."""
    length = F.length(text)
    step = (length - chars) / (pieces - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)),
                        lambda k: F.substring(text, (k * step).cast("int") + 1, F.lit(chars)))
    return F.when(length <= pieces * chars, text).otherwise(F.array_join(parts, ""))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 3600, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityNetwork:
    """Fit on ``rows`` labelled texts at most, half of each label, chosen by a hash of their
    identifiers. Excerpts of 4,096 characters at most are read from each.

    Without labelled rows the network keeps its initial parameters.
    """
    picked = [labels.filter(F.col(label_col) == label).select(id_col, F.lit(label).alias("wanted"))
              .orderBy(F.xxhash64(F.col(id_col).cast("string"))).limit(rows // 2) for label in (0, 1)]
    sample = (docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("body"))
              .join(F.broadcast(picked[0].union(picked[1])), id_col)
              .select(id_col, "wanted", excerpts(F.col("body")).alias("body")))
    found = sorted(tuple(row) for row in sample.collect())
    return fit_network([body.encode() for _, _, body in found], np.array([wanted for _, wanted, _ in found]))


def score_quality(docs: DataFrame, network: QualityNetwork, into: str = "score",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with the double column ``into``: the probability, from 0 to 1, that each
    whole text is of good quality. A null text counts as empty; empty texts get a score
    too. ``into`` must not be a column of ``docs``."""
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col, 1 << 20):
            texts = [(text or "").encode() for text in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(network.score(texts))], names=schema.names)

    return docs.mapInArrow(score, schema)
