"""Byte-level BPE encoding and decoding of a text column.

Texts are cut into pieces by the vocabulary's split pattern, and the
``tokenizers`` library encodes each piece on its own, with every byte written
as one printable character. Words repeat a lot, so each worker keeps a bounded
table of those it has met. Decoding turns ids back into those characters' bytes;
a character whose bytes are spread over several tokens comes out whole.

Rows are independent: there is no shuffle, and memory is bounded by slices of
a few megabytes of text. A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

from tidewater.llm.frames import list_array, text_slices

#: The split pattern of the public rank files. White space is named as a property because
#: ``\s`` also covers four control characters here that the vocabulary's own pattern leaves out.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space always starts a piece, unless white space or the text's end follows it.
LOOSE_SPACES = [" " + char for char in regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3001))))]
SAFE_CUT = regex.compile(r" (?=\P{White_Space})")
SEGMENT_CHARS = 1 << 20
KNOWN_WORDS = 800_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible,
    else the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}
        chars = byte_characters()
        spelled = {token: "".join(map(chars.__getitem__, token)) for token in ranks}
        # Any two neighbours may merge whose joint bytes are a token, the lowest rank first.
        merges = [(spelled[token[:i]], spelled[token[i:]])
                  for token in sorted(ranks, key=ranks.get) for i in range(1, len(token))
                  if token[:i] in ranks and token[i:] in ranks]
        self.model = models.BPE(vocab={spelled[token]: rank for token, rank in ranks.items()},
                                merges=merges, ignore_merges=True)
        self.tokenizer = Tokenizer(self.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        byte_of = {char: byte for byte, char in enumerate(chars)}
        self.token_bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token in ranks:
            self.token_bytes[ranks[token]] = bytes(map(byte_of.__getitem__, spelled[token]))
        self.visible = dict(enumerate(chars))
        self.words: dict[str, bytes] = {}
        self.ends = {mark: self._encode_pieces([mark]) for mark in ".,"}

    def _segments(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > SEGMENT_CHARS:
            cut = SAFE_CUT.search(text, start + SEGMENT_CHARS)
            if not cut:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def _encode_pieces(self, pieces: list[str]) -> bytes:
        """Token ids of ``pieces`` as packed 32-bit integers."""
        return array("i", [token.id for piece in pieces for token in self.model.tokenize(
            piece.encode().decode("latin-1").translate(self.visible))]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Token ids of ``word`` and the space before it. Letters are one piece with the
        space, and a full stop or comma after them is another."""
        if word.isalpha():
            return self._encode_pieces([" " + word])
        stem, end = word[:-1], word[-1:]
        if end in self.ends and stem.isalpha():
            return (self.words.get(stem) or self._encode_pieces([" " + stem])) + self.ends[end]
        return self._encode_pieces(PIECES.findall(" " + word))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; no special tokens are looked for or added."""
        found = []
        for segment in self._segments(text):
            if segment.endswith(" ") or any(pair in segment for pair in LOOSE_SPACES):
                found.append(self._encode_pieces(PIECES.findall(segment)))
                continue
            first, *words = segment.split(" ")
            if len(self.words) > KNOWN_WORDS:
                self.words = {}
            for word in set(words).difference(self.words):
                self.words[word] = self._encode_word(word)
            found += [self._encode_pieces(PIECES.findall(first)), *map(self.words.__getitem__, words)]
        return np.frombuffer(b"".join(found), np.int32)

    def offsets(self, text: str) -> np.ndarray:
        """Start and end of each token in characters of ``text``, one row a token.
        Tokens that share a character all cover it."""
        found, start = [np.zeros((0, 2), np.int64)], 0
        for segment in self._segments(text):
            pieces = PIECES.findall(segment)
            for piece, encoded in zip(pieces, self.tokenizer.encode_batch(pieces, add_special_tokens=False)):
                found.append(np.array(encoded.offsets, np.int64) + start)
                start += len(piece)
        return np.concatenate(found)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for; ids outside the vocabulary stand for none."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.token_bytes)):
            ids = ids[(ids >= 0) & (ids < len(self.token_bytes))]
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteBpe:
    """One codec per worker process and rank file."""
    return ByteBpe(rank_file)


def encode_texts(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text",
                 with_offsets: bool = False) -> DataFrame:
    """``id_col`` and ``token_ids`` of every row; other columns are not read.

    ``with_offsets`` adds ``token_starts`` and ``token_ends``: each token's place in
    characters of the text.
    """
    rank_file = read_ranks(rank_path)
    fields = [T.StructField(id_col, docs.schema[id_col].dataType),
              T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))]
    if with_offsets:
        fields += [T.StructField(name, T.ArrayType(T.LongType(), False))
                   for name in ("token_starts", "token_ends")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        for batch in text_slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids = [own.encode(text) for text in texts]
            sizes = [len(x) for x in ids]
            columns = [batch.column("id"), list_array(sizes, np.concatenate(ids), pa.int32())]
            if with_offsets:
                places = np.concatenate([own.offsets(text) for text in texts])
                columns += [list_array(sizes, places[:, k], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        encode, T.StructType(fields))


def decode_tokens(tokens: DataFrame, rank_path: str, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with the binary column ``decoded`` added (replaced if there is one): the
    UTF-8 bytes of each row's ids. A null list stands for no tokens."""
    rank_file = read_ranks(rank_path)
    rest = tokens.drop("decoded")
    schema = T.StructType([*rest.schema.fields, T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, none = codec(rank_file), np.zeros(0, np.int32)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                decoded = [own.decode(ids.values.drop_null().to_numpy() if ids.is_valid else none)
                           for ids in part.column(ids_col)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoded, pa.binary())], names=schema.names)

    return rest.mapInArrow(decode, schema)
