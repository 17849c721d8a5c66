"""Alignment of two vocabularies' tokens against a plain walk over their ends; texts are made up for the tests."""

import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm.byte_bpe import byte_characters
from tidewater.llm.token_alignment import align_tokens, count_links

SCHEMA = "doc_id bigint, text string, groups string, links int"
TEXTS = ["Plain words, twice: plain words.", "naïve 😀 日本語 ñ", "a▁b", "  two  spaces \n\n", " ", "<s>hi</s><|endoftext|>",
         "\x00\x1c\t", "unbelievably antidisestablishmentarian", "x" * 20_000, "word " * 9_000, None, ""]


def walk(ends, other_ends, ids, other_ids):
    groups, start, other_start = [], 0, 0
    for cut in sorted(set(ends) & set(other_ends)):
        stop, other_stop = ends.index(cut) + 1, other_ends.index(cut) + 1
        groups.append((ids[start:stop], other_ids[other_start:other_stop]))
        start, other_start = stop, other_stop
    return groups


def expected(folder):
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {char: byte for byte, char in enumerate(byte_characters())}
    spell = (lambda k: bytes(map(byte_of.get, whole.id_to_token(k))),
             lambda k: bytes([int(pieces.id_to_piece(k)[3:-1], 16)]) if pieces.is_byte(k)
             else pieces.id_to_piece(k).replace("▁", " ").encode())
    rows = []
    for text in TEXTS:
        both = (whole.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        spelled = [[*map(own, ids)] for own, ids in zip(spell, both)]
        if any(b"".join(own) != b" " + (text or "").encode() for own in spelled):
            both, spelled = ([], []), ([], [])
        ends = []
        for own in spelled:
            ends.append([])
            for token in own:
                ends[-1].append((ends[-1] or [0])[-1] + len(token))
        rows.append((both, walk(*ends, *both) if len(text or "") < 1000 else None, ends))
    return rows


def test_alignment_equals_a_walk(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(k, text, "x", 0) for k, text in enumerate(TEXTS)], SCHEMA)
    found = {row.doc_id: row for row in count_links(align_tokens(docs, *files), *files).collect()}
    links = {}
    for k, ((a, b), groups, (ends, other_ends)) in enumerate(expected(folder)):
        cuts = set(ends) & set(other_ends)
        assert (found[k].n_a, found[k].n_b, found[k].n_groups) == (len(a), len(b), len(cuts))
        if groups is not None:
            write = lambda ids: ",".join(map(str, ids))
            assert found[k].groups == ";".join(f"{write(own)}|{write(other)}" for own, other in groups)
        at = dict(zip(ends, a)), dict(zip(other_ends, b))
        links[k] = [(at[0][cut], at[1][cut]) for cut in cuts]
    counts = Counter(pair for own in links.values() for pair in own)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for k, own in links.items():
        assert (found[k].n_links, found[k].n_best, found[k].count_sum) == (
            len(own), sum(counts[pair] == best[pair[1]] for pair in own), sum(counts[pair] for pair in own))
    assert count_links(align_tokens(docs.limit(0), *files), *files).count() == 0
