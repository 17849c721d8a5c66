"""Each operator against a plain restatement on small rows made up for the tests: nulls,
empty and long texts, repeated rows, and extra columns whose names clash."""

import base64
import hashlib
import io
import os
import random
import weakref
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import (byte_bpe, content_sort, decontamination, hilbert_shards, quality_network, simhash,
                           site_lines, suffix_dedup, url_lists, warc_archives)
from tidewater.llm.components import connected_components
from tidewater.session import fresh_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, leaks string, copies int"


def sentence(rng, words):
    return " ".join(rng.choice(["alpha", "bravo", "delta", "echo"]) + str(rng.randrange(400)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    found = {k: sentence(rng, rng.randrange(1, 80)) for k in range(60)}
    passage = sentence(rng, 20)
    for k in range(60, 75):
        found[k] = f"{sentence(rng, k % 7)} {passage} {sentence(rng, 5)}"
    found |= {80: None, 81: "", 82: " \n\t ", 83: "ñandú 😀 é  x\n\n y", 84: "a" * 5000, 85: found[3], 86: found[3],
              87: found[10] + " more", 88: sentence(rng, 20_000)}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, None if k % 5 == 0 else "en", f"s{k % 3}", len(text or ""), 0.5, "x", 1) for k, text in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_byte_bpe_matches_reference_encoder_and_round_trips(docs, no_docs, texts):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(rank_path(), "rb"))}
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.encode_texts(docs, rank_path(), with_offsets=True)
    for row in byte_bpe.decode_tokens(tokens, rank_path()).collect():
        text = texts[row.doc_id] or ""
        assert list(row.token_ids) == other.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert len(row.token_starts) == len(row.token_ids)
        assert all(0 <= a < b <= len(text) for a, b in zip(row.token_starts, row.token_ends))
    assert byte_bpe.encode_texts(no_docs, rank_path()).count() == 0


@pytest.mark.parametrize("bucket_bytes", [suffix_dedup.BUCKET_BYTES, 5000])
def test_passages_of_earlier_documents_are_removed(docs, no_docs, texts, bucket_bytes, monkeypatch):
    """In one bucket and in many."""
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", bucket_bytes)
    seen = set()
    found = {row.doc_id: row for row in suffix_dedup.remove_earlier_passages(docs).collect()}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, string in enumerate(strings):
            if string in seen:
                gone[k:k + 50] = True
        seen.update(strings)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(int)) == 1))
        assert (bytes(found[doc].kept), found[doc].n_removed, found[doc].n_spans) == (kept, gone.sum(), spans)
    assert suffix_dedup.remove_earlier_passages(no_docs).count() == 0


def test_merged_runs_are_sorted_and_know_what_they_share():
    rng = random.Random(1)
    runs = [sorted((bytes(rng.choices(b"ab", k=rng.randrange(1, 12))), b"") for _ in range(rng.randrange(0, 30)))
            for _ in range(5)]
    merged = list(suffix_dedup.merge_runs([suffix_dedup.decode_run(*suffix_dedup.front_code(run)) for run in runs]))
    assert [suffix for _, _, suffix, _ in merged] == sorted(suffix for run in runs for suffix, _ in run)
    for (_, _, before, _), (common, _, suffix, _) in zip(merged, merged[1:]):
        assert common == suffix_dedup.shared(before, suffix)


@pytest.mark.parametrize("keep, pick", [("largest", max), ("smallest", min)])
def test_equal_texts_keep_one_row(docs, no_docs, texts, keep, pick):
    groups = {}
    for doc, text in texts.items():
        groups.setdefault(text or "", []).append(doc)
    for row in content_sort.copy_groups(docs, keep=keep).collect():
        group = groups[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (pick(group), len(group), row.doc_id == pick(group))
    kept = content_sort.drop_copies(docs.union(docs), keep=keep)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert content_sort.copy_groups(no_docs).count() == 0


def test_a_text_with_very_many_copies_is_one_group(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "same").otherwise(
        F.col("id").cast("string")).alias("text"))
    found = content_sort.copy_groups(rows).filter("group_size > 1").agg(
        F.count("*"), F.sum(F.col("kept").cast("int")), F.max("keep_id"), F.min("group_size")).first()
    assert tuple(found) == (2000, 1, 0, 2000)


def test_near_duplicates_match_all_pairs(docs, no_docs, texts):
    def plain(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if words else 0

    prints = {doc: plain(text) for doc, text in texts.items()}
    group = {doc: doc for doc in texts}
    for _ in texts:
        group = {a: min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3) for a in texts}
    for row in simhash.near_duplicates(docs).collect():
        assert (int(row.fingerprint, 16), row.component_id) == (prints[row.doc_id], group[row.doc_id])
    assert simhash.near_duplicates(no_docs).count() == 0


def test_tree_loses_no_close_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    points = np.unique(np.r_[base, base[:300] ^ np.uint64(0b1011)])
    together = set()
    for _, places in simhash.leaves(simhash.grow_tree(points, 3, 50), points, 3):
        together |= {(int(a), int(b)) for a in places for b in places
                     if a < b and int(points[a] ^ points[b]).bit_count() <= 3}
    assert len(together) == 300


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (3, 2)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 120)}


def test_leaked_items_are_found_and_near_misses_are_not(spark, docs, no_docs):
    rng = random.Random(9)
    asked, answered = sentence(rng, 25), sentence(rng, 8)
    items = spark.createDataFrame([(1, asked, answered), (2, sentence(rng, 30), ""), (3, None, None)],
                                  "item_id bigint, question string, answer string")
    extra = [(200, f"{sentence(rng, 300)} {asked.upper()}, {answered}! {sentence(rng, 90)}"), (201, asked), (202, answered)]
    both = docs.unionByName(spark.createDataFrame(extra, "doc_id bigint, text string"), allowMissingColumns=True)
    found = decontamination.find_leaks(both, items, "found").filter(F.size("found") > 0).collect()
    assert [(row.doc_id, [leak.item_id for leak in row.found]) for row in found] == [(200, [1])]
    assert decontamination.find_leaks(no_docs, items, "found").count() == 0
    assert decontamination.find_leaks(docs, items.limit(0), "found").filter(F.size("found") > 0).count() == 0


def test_blocks_of_a_large_benchmark_are_held_one_at_a_time(spark, monkeypatch):
    rng = random.Random(4)
    asked = {k: (sentence(rng, 25), sentence(rng, 8)) for k in range(12)}
    items = spark.createDataFrame([(k, *both) for k, both in asked.items()], "item_id bigint, question string, answer string")
    texts = [(k, " ".join(asked[k] + asked[(k + 1) % 12])) for k in range(12)] + [(None, " ".join(asked[3])), (20, None), (20, "x")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    held, most, build = weakref.WeakSet(), [], decontamination.ItemIndex.__init__

    def counted(self, *args):
        held.add(self)
        most.append(len(held))
        build(self, *args)

    monkeypatch.setattr(decontamination.ItemIndex, "__init__", counted)
    monkeypatch.setattr(decontamination, "INDEX_WORDS", 100)
    found = [(row.doc_id, row.text, sorted(leak.item_id for leak in row.leaks))
             for row in decontamination.find_leaks(docs, items).collect()]
    assert sorted(found, key=str) == sorted(
        [(doc, text, sorted(k for k, both in asked.items() if " ".join(both) in (text or ""))) for doc, text in texts], key=str)
    assert len(most) > 1 and max(most) == 1


def test_shards_are_even_and_follow_the_curve(spark, docs, no_docs, texts):
    rows = hilbert_shards.hilbert_shards(docs).toPandas()
    sizes = rows.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert sorted(rows.doc_id) == sorted(texts) and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["max"] == sizes["size"] - 1).all() and (sizes["nunique"] == sizes["size"]).all()
    assert hilbert_shards.hilbert_shards(no_docs).count() == 0
    cells = spark.range(512).select(*[(F.shiftright("id", 3 * k) % 8).cast("int").alias(f"c{k}") for k in range(3)])
    curve = cells.withColumn("h", hilbert_shards.hilbert_index([F.col(f"c{k}") for k in range(3)], 3)).toPandas()
    curve = curve.sort_values("h")
    assert list(curve.h) == list(range(512))
    assert (curve[["c0", "c1", "c2"]].diff().dropna().abs().sum(axis=1) == 1).all()


def test_shards_keep_apart_strings_that_start_alike(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("en").alias("lang"),
                                   F.concat(F.lit("https://www.example.org/"), F.col("id") % 4).alias("source"))
    found = hilbert_shards.hilbert_shards(docs, shards=4, dimensions=("lang", "source")).join(docs, "doc_id")
    assert found.select("shard", "source").distinct().count() == 4


def test_site_lines_go_only_where_most_pages_have_them(spark):
    pages = [(k, "A.example" if k < 10 else "b.example", f"Menu\ntext {k}\nMenu\n\n" + ("rare" if k == 1 else "")) for k in range(11)]
    pages += [(20, None, "Menu"), (21, "a.example", None)]
    found = {row.page_id: row for row in site_lines.drop_site_lines(
        spark.createDataFrame(pages, "page_id int, host string, text string"), "page_id", "host", "text").collect()}
    assert found[1].text == "text 1\nrare" and found[1].n_dropped == 2
    assert found[10].text == "Menu\ntext 10\nMenu" and found[20].text == "Menu" and found[21].text == ""
    assert len(found) == len(pages)


def test_site_lines_go_from_small_hosts_by_the_same_share(spark):
    pages = [(host * 10 + k, f"h{host}", f"text {host} {k}" + ("\nfooter" if k < 2 else ""))
             for host in (1, 2, 6, 7) for k in range(host)]
    found = site_lines.drop_site_lines(spark.createDataFrame(pages, "page_id int, host string, text string"),
                                       "page_id", "host", "text").filter("n_dropped > 0").collect()
    assert sorted((row.page_id, row.text) for row in found) == [
        (20, "text 2 0"), (21, "text 2 1"), (60, "text 6 0"), (61, "text 6 1")]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    entries = spark.sql("""select * from values ('bad.example', date'2024-01-10', 'add', 'spam'),
        ('bad.example', date'2024-02-10', 'remove', null), (null, date'2024-01-01', 'add', 'x')
        as t(domain, listed_at, action, reason)""")
    captures = spark.sql("""select * from values (1, 'http://www.BAD.example/x', date'2024-01-09'),
        (2, 'http://www.bad.example/x', date'2024-01-10'), (3, 'http://bad.example', date'2024-02-10'),
        (4, 'http://notbad.example', date'2024-01-20'), (5, null, date'2024-01-20'), (6, 'http://bad.example', null)
        as t(id, url, at)""")
    found = url_lists.judge_captures(captures, entries, "id", "url", "at").collect()
    assert sorted((row.id, row.blocked) for row in found) == [(k, k == 2) for k in range(1, 7)]


def test_quality_network_learns_and_scores_every_text(docs, no_docs):
    rng = random.Random(2)
    clean = [sentence(rng, 60) for _ in range(150)]
    junk = [sentence(rng, 60).replace(" ", "$$$ ").upper() for _ in range(150)]
    labels = np.array([1, 0] * 150)
    mixed = [text.encode() for pair in zip(clean, junk) for text in pair]
    network = quality_network.fit_network(mixed[:200], labels[:200], epochs=12)
    assert ((network.score(mixed[200:]) > 0.5) == labels[200:]).mean() > 0.95
    scored = quality_network.score_quality(docs, network, "quality")
    assert scored.filter("quality between 0 and 1").count() == docs.count()
    assert quality_network.score_quality(no_docs, network, "quality").count() == 0


def test_archives_hold_equal_payloads_once(spark):
    pages = [(1, "http://a.example/x y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "a\r\n\r\nWARC/1.1\r\n\r\nb")]
    path = fresh_dir(spark, "archives")
    warc_archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    found = {row.page_id: row for row in warc_archives.with_originals(warc_archives.read_archives(spark, path, True)).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert bytes(found[page].payload) == data and found[page].payload_bytes == len(data)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {page: row.refers_to for page, row in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    for row in spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).collect():
        assert list(warc_archives.records(io.BytesIO(bytes(row.content))))


def test_each_archived_record_is_compressed_on_its_own(spark):
    """Readers jump to a record by the place where its gzip member starts; an empty member ends a file."""
    path = fresh_dir(spark, "archives")
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.col("id").cast("string"), 999).alias("html"))
    warc_archives.write_archives(pages, path)
    found = 0
    for row in spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).collect():
        rest, members = bytes(row.content), []
        while rest:
            member = zlib.decompressobj(wbits=31)
            members.append(member.decompress(rest))
            rest = member.unused_data
        assert members.pop() == b""
        assert [len(list(warc_archives.records(io.BytesIO(member)))) for member in members] == [1] * len(members)
        found += len(members)
    assert found == 300


def test_archives_hold_every_row_when_identifiers_are_null_or_repeated(spark):
    pages = [(7, "u", "first"), (7, "u", "second, longer"), (7, "u", "first"), (7, "v", "first"), (8, "u", "second, longer"),
             (None, "u", "first"), (None, "u", "only here"), (None, None, "only here"), (None, "u", None)]
    path = fresh_dir(spark, "archives")
    warc_archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    records = warc_archives.read_archives(spark, path, True)
    found = [(row.page_id, bytes(row.payload).decode(), row.record_type, row.refers_to)
             for row in warc_archives.with_originals(records).collect()]
    assert sorted(found, key=str) == sorted([
        (7, "first", "response", None), (7, "first", "revisit", 7), (7, "first", "revisit", 7), (None, "first", "revisit", 7),
        (8, "second, longer", "response", None), (7, "second, longer", "revisit", 8),
        (None, "only here", "response", None), (None, "only here", "revisit", None), (None, "", "response", None)], key=str)
    assert records.select("record_id").distinct().count() == len(pages)


def test_gradients_hold_for_more_text_than_is_read_at_once():
    """Slopes against the change of the loss, with a batch of texts longer than one step of the network."""
    rng = np.random.default_rng(4)
    texts = [bytes(rng.integers(32, 127, 12_000, np.uint8)) for _ in range(50)]
    labels = np.arange(50) % 2
    net = quality_network.QualityNetwork.initial(rng)
    net.weights *= 0.1
    slopes = quality_network.gradients(net, texts, labels)

    def loss():
        score = net.score(texts)
        return -np.mean(np.log(np.where(labels, score, 1 - score)))

    for name in ("first", "bias"):
        values, step = getattr(net, name), slopes[name] / np.linalg.norm(slopes[name]) * 1e-2
        values += step
        above = loss()
        values -= 2 * step
        below = loss()
        values += step
        assert (above - below) / 2e-2 == pytest.approx(np.linalg.norm(slopes[name]), rel=0.1)
