"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before has kept, and the
folder of tables; it returns those that go on. ``run`` writes every stage's result to
the shared folder and reads it again, so a lost executor costs no more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import byte_bpe, content_sort, decontamination, quality_network, simhash
from tidewater.llm.frames import unused_name
from tidewater.llm.reports import GOOD_SCORE, held_out, rank_file
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality network accepts."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out())
    score = unused_name(docs.columns, "score")
    network = quality_network.fit_quality(docs, labels)
    return quality_network.score_quality(docs, network, score).filter(F.col(score) >= GOOD_SCORE).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest identifier."""
    return content_sort.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest identifier."""
    others = simhash.near_duplicates(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    items = decontamination.question_and_answer(read_table(spark, tables_dir, "benchmark"))
    leaks = unused_name(docs.columns, "leaks")
    return decontamination.find_leaks(docs, items, leaks).filter(F.size(leaks) == 0).drop(leaks)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return byte_bpe.encode_texts(docs, rank_file())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``: ``doc_id`` and ``token_ids`` of those that stay."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
