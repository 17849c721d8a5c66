"""Search of training texts for benchmark items, by BM25 with block-max WAND.

The items form an inverted index: for each word the items that have it, with the word's
share of the item's own BM25 score, in blocks that know their largest share. Every
passage of every training text is a query. A passage that has an item in full scores
1 or more for it, and all items above a threshold are retrieved. They count as leaked
if the passage also holds the item's question and its answer as runs of five words.

The index is built from blocks of items of bounded size, so that a task can hold it. A
benchmark of one block is searched for in a single scan, without a shuffle or join of the
texts. A larger one takes a scan for each block, one after another, so that no process
ever holds two; what they find is then put together. Word statistics cover all items.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import persisted, text_slices, unused_name

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
SHINGLE = 5
ITEMS_IN_BLOCK = 4
#: Passages are first held against this many groups of items at most.
GROUPS = 64
INDEX_WORDS = 2_000_000
#: Longest passage that is split into words at once, in characters.
SEGMENT = 1 << 20
LEAK = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("bm25_share", T.DoubleType()),
                     T.StructField("question_overlap", T.DoubleType()),
                     T.StructField("answer_overlap", T.DoubleType())])


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; of fewer words, the whole."""
    size = min(SHINGLE, len(words))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if size else set()


def overlap(part: set[tuple[str, ...]], words: list[str]) -> float:
    """Share of ``part`` that occurs in ``words``; 1 if ``part`` is empty."""
    if not part:
        return 1.0
    size = len(next(iter(part)))
    return len(part.intersection(zip(*[words[k:] for k in range(size)]))) / len(part)


class ItemIndex:
    """Inverted index over items (id, question words, answer words)."""

    def __init__(self, items: list[tuple[int, list[str], list[str]]], frequency: dict[str, int],
                 total: int, mean_length: float, threshold: float):
        # Items with the same most common word are mostly of one language: side by side,
        # they keep the largest shares of a block close to those of its items.
        items = sorted(items, key=lambda item: (max((frequency[word], word) for word in item[1] + item[2]), item[0]))
        self.ids = [item for item, _, _ in items]
        self.parts = [(shingles(question), shingles(answer)) for _, question, answer in items]
        self.threshold = threshold
        self.longest = max((len(question) + len(answer) for _, question, answer in items), default=0)
        postings = defaultdict(list)
        for place, (_, question, answer) in enumerate(items):
            length = len(question) + len(answer)
            weights = {word: np.log(1 + (total - frequency[word] + 0.5) / (frequency[word] + 0.5)) * n * (K1 + 1)
                       / (n + K1 * (1 - B + B * length / mean_length))
                       for word, n in Counter(question + answer).items()}
            own = sum(weights.values())
            for word, weight in weights.items():
                postings[word].append((place, weight / own))
        self.postings, self.best = {}, {}
        for word, found in postings.items():
            blocks = [found[k:k + ITEMS_IN_BLOCK] for k in range(0, len(found), ITEMS_IN_BLOCK)]
            self.postings[word] = (found, [(block[-1][0], max(share for _, share in block)) for block in blocks])
            self.best[word] = max(share for _, share in found)
        # Row 0 stands for all words that no item has.
        self.rows = {word: row for row, word in enumerate(self.best, 1)}
        self.bounds = np.zeros((len(self.rows) + 1, GROUPS), np.float32)
        for word, row in self.rows.items():
            for place, share in postings[word]:
                group = place * GROUPS // len(items)
                self.bounds[row, group] = max(self.bounds[row, group], share)

    def retrieve(self, words: set[str]) -> list[tuple[int, float]]:
        """All items whose share of score reached by ``words`` is at least the threshold."""
        lists = [[0, self.best[word], *self.postings[word]] for word in words if word in self.postings]
        found = []
        while lists:
            lists.sort(key=lambda cursor: cursor[2][cursor[0]][0])
            reach, pivot = 0.0, -1
            for cursor in lists:
                reach += cursor[1]
                if reach >= self.threshold:
                    pivot = cursor[2][cursor[0]][0]
                    break
            if pivot < 0:
                return found
            ahead = [cursor for cursor in lists if cursor[2][cursor[0]][0] <= pivot]
            blocks = [next((block for block in cursor[3][cursor[0] // ITEMS_IN_BLOCK:] if block[0] >= pivot), None)
                      for cursor in ahead]
            if sum(block[1] for block in blocks if block) < self.threshold:
                after = min([block[0] + 1 for block in blocks if block]
                            + [cursor[2][cursor[0]][0] for cursor in lists[len(ahead):len(ahead) + 1]])
            elif ahead[0][2][ahead[0][0]][0] == pivot:
                score = sum(cursor[2][cursor[0]][1] for cursor in ahead)
                if score >= self.threshold:
                    found.append((pivot, score))
                after = pivot + 1
            else:
                after = pivot
            for cursor in ahead:
                while cursor[0] < len(cursor[2]) and cursor[2][cursor[0]][0] < after:
                    cursor[0] += 1
            lists = [cursor for cursor in lists if cursor[0] < len(cursor[2])]
        return found

    def passages(self, text: str) -> Iterator[list[str]]:
        """Passages that may reach the threshold. They are twice as long as the longest item
        and overlap by half, so every place where an item may stand is whole in one."""
        step, words, start = max(self.longest, 1), [], 0
        while start < len(text):
            end = min(start + SEGMENT, len(text))
            while end < len(text) and text[end].isalnum():
                end += 1
            words = words[-2 * step:] + WORD.findall(text[start:end])
            start = end
            rows = [self.rows.get(word, 0) for word in words]
            for k in range(0, max(len(words) - step, 1), step):
                if self.bounds[list(set(rows[k:k + 2 * step]))].sum(axis=0).max() >= self.threshold - 1e-4:
                    yield words[k:k + 2 * step]

    def leaks(self, text: str, least: float) -> list[tuple[int, float, float, float]]:
        """Items leaked into ``text``: id, share of score, question and answer overlap."""
        found = {}
        for words in self.passages(text.lower()):
            for place, score in self.retrieve(set(words)):
                asked, answered = (overlap(part, words) for part in self.parts[place])
                if asked >= least and answered >= least:
                    found[place] = max(found.get(place, (0.0,)), (score, asked, answered))
        return [(self.ids[place], *map(float, found[place])) for place in sorted(found)]


def index_builders(items: DataFrame, threshold: float, id_col: str, question_col: str,
                   answer_col: str) -> list[Callable[[], ItemIndex]]:
    """Functions that each build one index, of ``INDEX_WORDS`` words or so. Together the
    indexes hold every item with at least one word."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[words_of(text) for text in batch.column(name).to_pylist()] for name in ("question", "answer")]
            yield pa.RecordBatch.from_arrays([batch.column("item"), *[pa.array(x, pa.list_(pa.string())) for x in parts]],
                                             names=["item", "question", "answer"])

    rows = persisted(items.select(F.col(id_col).cast("long").alias("item"), F.col(question_col).alias("question"),
                                  F.col(answer_col).alias("answer"))
                     .mapInArrow(split, "item bigint, question array<string>, answer array<string>")
                     .withColumn("words", F.concat("question", "answer")).filter(F.size("words") > 0))
    total, length = rows.agg(F.count("*"), F.sum(F.size("words"))).first()
    if not total:
        return []
    blocks = -(-length // INDEX_WORDS)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("item", "words"), F.lit(blocks)))
    vocabulary = rows.select("block", F.explode(F.array_distinct("words")).alias("word"))
    frequency = persisted(vocabulary.groupBy("word").agg(F.count("*").alias("n")))

    def build(block: int) -> ItemIndex:
        own = rows.filter(F.col("block") == block)
        counts = frequency.join(vocabulary.filter(F.col("block") == block).distinct(), "word", "left_semi")
        found = sorted((row.item if row.item is not None else -1, list(row.question), list(row.answer))
                       for row in own.select("item", "question", "answer").collect())
        return ItemIndex(found, {row.word: row.n for row in counts.collect()}, total, length / total, threshold)

    return [partial(build, block) for block in range(blocks)]


def search_texts(docs: DataFrame, index: Broadcast[ItemIndex], into: str, text_col: str, least_overlap: float) -> DataFrame:
    """``docs`` with the column ``into``: the items of ``index`` that each text has leaked."""
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(LEAK))])
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *[(field.name, pa.float64()) for field in LEAK.fields[1:]]]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            found = [[dict(zip(LEAK.names, leak)) for leak in index.value.leaks(text or "", least_overlap)]
                     for text in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=schema.names)

    return docs.mapInArrow(search, schema)


def find_leaks(docs: DataFrame, items: DataFrame, into: str = "leaks", text_col: str = "text",
               item_col: str = "item_id", question_col: str = "question", answer_col: str = "answer",
               threshold: float = 0.6, least_overlap: float = 0.8) -> DataFrame:
    """``docs`` with the column ``into``: the items that each whole text has leaked, as
    structs of ``item_id``, ``bm25_share``, ``question_overlap`` and ``answer_overlap``.

    ``threshold`` is the share of an item's own BM25 score that a passage must reach, and
    ``least_overlap`` the share of five-word runs of both question and answer that it must
    hold. Case and punctuation don't count. Null and empty texts leak nothing; items
    without words are left out, and one without an answer is judged by its question.
    ``into`` must not be a column of ``docs``.
    """
    share = docs.sparkSession.sparkContext.broadcast
    builders = index_builders(items, threshold, item_col, question_col, answer_col)
    none = F.array().cast(T.ArrayType(LEAK))
    if not builders:
        return docs.withColumn(into, none)
    if len(builders) == 1:
        return search_texts(docs, share(builders[0]()), into, text_col, least_overlap)
    row = unused_name([*docs.columns, into], "row")
    rows = persisted(docs.withColumn(row, F.monotonically_increasing_id()))
    found = []
    for build in builders:
        index = share(build())
        leaks = search_texts(rows.select(row, text_col), index, into, text_col, least_overlap)
        found.append(persisted(leaks.filter(F.size(into) > 0).select(row, into)))
        index.destroy()
    merged = reduce(DataFrame.union, found).groupBy(row).agg(F.array_sort(F.flatten(F.collect_list(into))).alias(into))
    return rows.join(merged, row, "left").select(*docs.columns, F.coalesce(into, none).alias(into))


def question_and_answer(items: DataFrame, text_col: str = "text") -> DataFrame:
    """``items`` with ``question`` and ``answer``: for items kept as one text, the answer is
    taken to be the last quarter of its words."""
    words = F.split(F.trim(F.coalesce(text_col, F.lit(""))), r"\s+")
    asked = F.ceil(F.size(words) * 0.75).cast("int")
    return items.withColumns({"question": F.array_join(F.slice(words, F.lit(1), asked), " "),
                              "answer": F.array_join(F.slice(words, asked + 1, F.size(words)), " ")})
