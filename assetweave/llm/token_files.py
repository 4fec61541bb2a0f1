"""Token ids as Parquet files that can be read in part.

Documents lie in ascending ``doc_id`` order over the files.  Ids are a
dictionary-encoded list column and the numbers beside them are delta encoded.
Row groups and pages are small and indexed, so a reader can fetch the
positions alone, or the ids of a few documents.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assetweave.llm.bpe import MEMORY_CHARS, WordMemory
from assetweave.llm.storage import stored
from assetweave.session import scratch_path, ship_package
from assetweave.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
FILE_LAYOUT = {
    "compression": "zstd",
    "data_page_version": "2.0",
    "data_page_size": 256 << 10,
    "use_dictionary": ["tokens.list.element"],
    "column_encoding": dict.fromkeys(("doc_id", "offset", "n_tokens"), "DELTA_BINARY_PACKED"),
    "write_page_index": True,
}
# Ids of a row group.
GROUP_TOKENS = 4 << 20
# The merges name each byte by a printable character: its own, or the next one from U+0100.
BYTE_SIGNS = {byte: 0x100 + k for k, byte in enumerate(b for b in range(256) if chr(b) == " " or not chr(b).isprintable())}
SPACE_SIGN = chr(BYTE_SIGNS[ord(" ")])
# The matches within ASCII text: contractions, letters, digits and signs, each with a leading space, and white space.
ASCII_MATCH = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
# A line break between visible characters is a match of its own.
LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
# Words that a worker remembers at most, at about 200 bytes each.
MEMORY_WORDS = 1_600_000
# Matches other than a word after a space that a worker remembers at most.
MEMORY_MATCHES = 100_000


class FileEncoder:
    """Encodes texts by a byte-level tokenizer file, without special tokens."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words = WordMemory(self._part, MEMORY_WORDS)
        self.matches: dict[str, list[int]] = {}

    def _part(self, part: str) -> list[int]:
        word = part.removeprefix(" ")
        if word.isalpha():
            return self._merged(part)
        if part.isascii():
            ids = []
            for match in ASCII_MATCH.findall(part):
                ids += self._match(match)
            return ids
        head, *lines = LINE_BREAK.split(word)
        if lines:
            ids = array("I", self.words[head] if part != word else self.words.first(head)).tolist()
            for line in lines:
                ids += self._match("\n")
                ids += self._part(line)
            return ids
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def _match(self, match: str) -> list[int] | array:
        if match[0] == " " and match[1:].isalpha():
            return array("I", self.words[match[1:]])
        ids = self.matches.get(match)
        if ids is None:
            ids = self._merged(match)
            if len(self.matches) >= MEMORY_MATCHES:
                self.matches.clear()
            if len(match) <= MEMORY_CHARS:
                self.matches[match] = ids
        return ids

    def _merged(self, match: str) -> list[int]:
        """The ids of one match of the split pattern."""
        if match.isascii() and match.removeprefix(" ").isalpha():
            signs = match.replace(" ", SPACE_SIGN)
        else:
            signs = match.encode().decode("latin-1").translate(BYTE_SIGNS)
        return [token.id for token in self.model.tokenize(signs)]


_ENCODERS: dict[int, FileEncoder] = {}


def _encoder(definition: str) -> FileEncoder:
    """The worker's encoder, kept with its memory of words from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = FileEncoder(definition)
    return _ENCODERS[key]


def write_tokens(documents: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the token ids of ``documents`` (``doc_id``, ``text``) below ``folder`` and return the files, a row each.

    The files have ``doc_id``, ``offset`` (ids before the document in its file),
    ``n_tokens`` and ``tokens``, which end with ``end_id``.  A null or empty text
    has the end id alone.  Rows of equal ``doc_id`` stay apart; a null one comes
    first.  The result has ``file``, the file's name, and ``start``, the ids of
    all files before it.  A task that is run again replaces its file.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = _encoder(shared.value), 0
        end = array("I", [end_id]).tobytes()
        store, base = fs.FileSystem.from_uri(folder)
        name, writer, rows, held = f"tokens-{TaskContext.get().partitionId():08d}.parquet", None, [], 0
        part_name = f"{base}/_{uuid.uuid4().hex}"
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                runs = [encoder.words.encode(text.as_py() or "") + end for text in part.column(1)]
                bounds = np.cumsum([0, *(len(run) // 4 for run in runs)])
                tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(runs), np.int32)))
                rows.append(pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(offset + bounds[:-1]), pa.array(np.diff(bounds)), tokens], names=["doc_id", "offset", "n_tokens", "tokens"]))
                offset, held = offset + int(bounds[-1]), held + int(bounds[-1])
                if writer is None:
                    store.create_dir(base)
                    writer = pq.ParquetWriter(part_name, rows[0].schema, filesystem=store, **FILE_LAYOUT)
                if held >= GROUP_TOKENS:
                    writer.write_table(pa.Table.from_batches(rows))
                    rows, held = [], 0
        if writer is not None:
            if rows:
                writer.write_table(pa.Table.from_batches(rows))
            writer.close()
            store.move(part_name, f"{base}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "n_tokens": [offset]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(encoded, "file string, n_tokens long"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_digests(files: DataFrame, folder: str, doc_id: str = "long") -> DataFrame:
    """Each document's ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, read from the files.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                with pq.ParquetFile(f"{base}/{name}", filesystem=store) as file:
                    for part in file.iter_batches(batch_size=1000):
                        ids = part.column(3)
                        values, bounds = np.asarray(ids.values, "<i4"), ids.offsets.to_pylist()
                        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
                        place = pa.array(np.asarray(part.column(1)) + start)
                        yield pa.RecordBatch.from_arrays([part.column(0), place, part.column(2), pa.array(sums, pa.int64())],
                                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 2, "file")
    return spread.mapInArrow(digests, f"doc_id {doc_id}, start long, n_tokens long, ids_crc32 long")


def token_positions(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token files of a folder's documents and read back each document's place and checksum."""
    out = scratch_path(spark, f"tokens-{uuid.uuid4().hex[:12]}")
    documents = read_table(spark, folder, "documents")
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        files = write_tokens(documents, file.read(), out)
    return read_digests(files, out, documents.schema["doc_id"].dataType.simpleString())
