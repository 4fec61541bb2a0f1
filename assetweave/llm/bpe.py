"""Byte-level BPE over long texts and large tables.

A byte-level tokenizer first splits a text by a pattern and then merges within
each match, so a text may be cut wherever a match must end, and the parts'
ids joined.  A space before a visible character is such a place in the
patterns used here: a match holds a space only at its start, or white space
alone.  Words therefore repeat as units, and each worker encodes a frequent
word once.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.session import ship_package
from assetweave.sources.tables import read_table

# Contractions, letters, numbers and other signs, each with a leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

SAFE_CUT = re.compile(r" (?=\S)")
# Encoded words that a worker remembers at most, and the longest word (characters) worth remembering.
MEMORY_WORDS = 600_000
MEMORY_CHARS = 40


class WordMemory(dict):
    """Maps a word to the ids of the word with a leading space, encoding it when it is new.

    Half of the room is for words met lately.  When it is full, the older half
    is forgotten, so frequent words stay.  ``room`` is ``MEMORY_WORDS`` unless given.
    """

    def __init__(self, encode_part: Callable[[str], list[int]], room: int | None = None) -> None:
        super().__init__()
        self.encode_part = encode_part
        self.room = room
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = array("I", self.encode_part(" " + word)).tobytes()
        if len(word) <= MEMORY_CHARS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self) > (self.room or MEMORY_WORDS) // 2:
            self.older = dict(self)
            self.clear()
        first, *words = SAFE_CUT.split(text)
        return self.first(first) + b"".join(map(self.__getitem__, words))

    def first(self, part: str) -> bytes:
        """The ids of a part without a leading space."""
        return array("I", self.encode_part(part)).tobytes() if part else b""


class RankCodec:
    """Encodes and decodes by a rank file, without special tokens."""

    # A longer part is split by the pattern here: the library's own matcher runs out of stack on long white space.
    LONG_PART = 10_000

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.pattern = regex.compile(pattern)
        self.words = WordMemory(self._part)
        self.tokens = np.empty(max(table.values()) + 1, object)
        for token, rank in table.items():
            self.tokens[rank] = token

    def _part(self, part: str) -> list[int]:
        if len(part) <= self.LONG_PART:
            return self.encoding.encode_ordinary(part)
        ids: list[int] = []
        for match in self.pattern.finditer(part):
            piece = match[0]
            ids += self.encoding.encode_ordinary(piece) if len(piece) <= self.LONG_PART else self.encoding._encode_single_piece(piece)
        return ids

    def encode(self, text: str) -> bytes:
        return self.words.encode(text)

    def decode(self, ids: bytes) -> bytes:
        """The raw bytes of a run of ids; they need not be whole characters."""
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


_CODECS: dict[tuple[int, int], RankCodec] = {}


def _codec(ranks: bytes) -> RankCodec:
    """The worker's codec for a rank file, kept with its memory from task to task."""
    key = (len(ranks), hash(ranks))
    if key not in _CODECS:
        _CODECS[key] = RankCodec(ranks)
    return _CODECS[key]


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A rank file of the folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(documents: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    A null text has no ids (an empty value).  An existing column ``ids`` is replaced.
    """
    return _with_binary(documents, text, ids, ranks, lambda codec, value: codec.encode(value or ""))


def decode(documents: DataFrame, ranks: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the column ``out``: the raw bytes that the ids stand for (null ids: empty)."""
    return _with_binary(documents, ids, out, ranks, lambda codec, value: codec.decode(value or b""))


def _with_binary(frame: DataFrame, source: str, target: str, ranks: bytes, convert) -> DataFrame:
    ship_package(frame.sparkSession)
    shared = frame.sparkSession.sparkContext.broadcast(ranks)
    frame = frame.drop(target) if target != source else frame
    schema = frame.select("*", F.lit(b"").alias(target)).schema

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                values = part.column(part.schema.get_field_index(source))
                new = pa.array([convert(codec, value.as_py()) for value in values], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, new], names=[*part.schema.names, target])

    return frame.mapInArrow(converted, schema)


def round_trip(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Per document the number and digest of its tokens and the digest of the text decoded from them."""
    coded = decode(encode(documents.select("doc_id", "text"), ranks).select("doc_id", "ids"), ranks)
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document of a folder."""
    return round_trip(read_table(spark, folder, "documents"), read_ranks(tokenizers))
