"""The operators applied to whole tables of a folder, with production settings.

Each function takes a session and the folder that holds ``documents``, ``pages``,
``embeddings``, ``labels`` and ``benchmark`` as Parquet, and returns one row per document,
page or vector unless it says otherwise. Long results, such as token ids or remaining text, are reported as
digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (byte_bpe, content_sort, decontamination, embedding_tiles, hilbert_shards, quality_network,
                           simhash, site_lines, suffix_dedup, token_alignment, warc_archives)
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table

#: A document is kept as good if its score reaches this.
GOOD_SCORE = 0.7
#: One document in so many is never learned from, so that accuracy can be measured.
FOLDS, HELD_OUT = 4, 2


def rank_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_file() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out() -> Column:
    """Whether a document belongs to the part that is kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded
    from them."""
    docs = read_table(spark, tables_dir, "documents")
    tokens = byte_bpe.encode_texts(docs, rank_file())
    return byte_bpe.decode_tokens(tokens, rank_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item that it gives away."""
    items = decontamination.question_and_answer(read_table(spark, tables_dir, "benchmark"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (decontamination.find_leaks(docs, items).select("doc_id", F.explode("leaks").alias("leak"))
            .select("doc_id", "leak.*"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    return suffix_dedup.remove_earlier_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document on a Hilbert curve over its metadata. Shards are
    equal in rows, so a change in their number moves most documents."""
    return hilbert_shards.hilbert_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every page without the lines that its site repeats."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", F.try_parse_url("url", F.lit("HOST")).alias("host"),
        site_lines.html_lines(F.col("html")).alias("text"))
    return site_lines.drop_site_lines(pages, "page_id", "host", "text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a network fitted to labels outside the held-out part."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    network = quality_network.fit_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return quality_network.score_quality(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as found in archives that have just been written, equal payloads once."""
    path = fresh_dir(spark, "archives")
    warc_archives.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc_archives.with_originals(warc_archives.read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the latest one with an equal text, which stays."""
    return content_sort.copy_groups(read_table(spark, tables_dir, "documents"), keep="largest")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every vector how many others nearly equal it, and the group that they form."""
    return embedding_tiles.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their pairs are."""
    docs = read_table(spark, tables_dir, "documents")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = token_alignment.align_tokens(docs, rank_file(), piece_file()).withColumn("groups", digest)
    return token_alignment.count_links(aligned, rank_file(), piece_file()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
