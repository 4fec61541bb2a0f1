"""Web archives: one gzip member for each record, written and read in sequence.

Pages with an equal, not tiny payload are stored once; the others become
revisit records that refer to the first.  Archives lie in the shared folder
and are written and read as streams by the tasks, so neither needs a whole
archive in memory.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.llm.storage import stored
from assetweave.session import scratch_path, ship_package
from assetweave.sources.tables import read_table

ARCHIVE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 100
READ_BYTES = 64 << 10
DATE = "2024-01-01T00:00:00Z"
_RECORD_ID = "<urn:page:%s>"


class Record(NamedTuple):
    """A record's own headers, the HTTP headers of its block and the payload (empty for a revisit)."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One record as a gzip member; a revisit has the HTTP headers and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID % ("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:  # a header is one line
        headers["WARC-Target-URI"] = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url)
    if refers_to is not None:
        headers["WARC-Refers-To"] = _RECORD_ID % refers_to
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    member, parts, rest = None, [], b""
    while rest or (rest := stream.read(READ_BYTES)):
        member = member or zlib.decompressobj(wbits=31)
        parts.append(member.decompress(rest))
        rest = b""
        if member.eof:
            rest = member.unused_data
            yield b"".join(parts)
            member, parts = None, []
    if member:
        raise ValueError("the archive ends inside a record")


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order; fails on wrong framing or a payload that doesn't have its digest."""
    for member in _members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        headers = _headers(head)
        length = int(headers["Content-Length"])
        if not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} isn't as long as it says")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != "sha256:" + hashlib.sha256(payload).hexdigest():
            raise ValueError(f"record {headers['WARC-Record-ID']} doesn't have its digest")
        yield Record(headers, _headers(http), payload)


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with the same payload, null for that page itself.

    Payloads under 100 bytes are never shared.  Rows that repeat a ``page_id``
    with its payload all stay originals.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    sizeable = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= MIN_REVISIT_BYTES)
    shared = sizeable.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return pages.join(shared, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; return the archives, a row each.

    The result names the archives of the tasks that succeeded.  A task that is
    run again writes new ones, and what a lost one left is never read.
    """
    ship_package(pages.sparkSession)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        stream = name = None
        size = n = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                if stream is None:
                    name, size, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    stream = store.open_output_stream(f"{base}/{name}", compression=None)
                data = record_bytes(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py())
                stream.write(data)
                size, n = size + len(data), n + 1
                if size >= ARCHIVE_BYTES:
                    stream.close()
                    stream = None
                    yield pa.RecordBatch.from_pydict({"archive": [name], "n_records": [n]})
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "n_records": [n]})

    return stored(with_originals(pages).mapInArrow(written, "archive string, n_records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Headers of all records of the named archives, each read from start to end."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    rows = []
                    for record in read_records(stream):
                        rows.append({
                            "page_id": int(record.headers["WARC-Record-ID"][10:-1]) if record.headers["WARC-Record-ID"] != _RECORD_ID % "" else None,
                            "url": record.headers.get("WARC-Target-URI"),
                            "payload_bytes": int(record.http["Content-Length"]),
                            "payload_digest": record.headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "record_type": record.headers["WARC-Type"],
                            "refers_to": int(record.headers["WARC-Refers-To"][10:-1]) if "WARC-Refers-To" in record.headers else None,
                        })
                        if len(rows) >= 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema([("page_id", number), ("url", text), ("payload_bytes", number), ("payload_digest", text), ("record_type", text), ("refers_to", number)])
    spread = archives.select("archive").repartition(archives.sparkSession.sparkContext.defaultParallelism * 2, "archive")
    return spread.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write a folder's pages as archives and list the records read back."""
    out = scratch_path(spark, f"warc-{uuid.uuid4().hex[:12]}")
    return read_archives(write_archives(read_table(spark, folder, "pages"), out), out).drop("url")
