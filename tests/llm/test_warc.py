"""Archives hold every page, share equal payloads and are checked when read."""

import gzip
import hashlib
import io

import pytest

from assetweave.llm import warc as W


def test_round_trip(spark, tmp_dir, monkeypatch):
    long = "é" * 60
    # Made-up pages; one address holds a line break on purpose.
    pages = [(1, "http://a.example/x y", long), (2, "http://a.example/\r\nWARC-Type: odd", long), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", "\r\n\r\n" * 50), (0, "u", long + "1")]
    pages += [(100 + k, "u", "same " * 40) for k in range(300)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    rows = W.read_archives(W.write_archives(frame, tmp_dir), tmp_dir).collect()
    first = {}
    for page, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html, page)
    assert len(rows) == len(pages)
    got = {r.page_id: r for r in rows}
    for page, url, html in pages:
        data = (html or "").encode()
        original = first[html] if len(data) >= 100 and first[html] != page else None
        row = got[page]
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(data), hashlib.sha256(data).hexdigest(), original)
        assert row.record_type == ("response" if original is None else "revisit") and (row.url is None) == (url is None)
    assert W.read_archives(W.write_archives(frame.limit(0), tmp_dir), tmp_dir).count() == 0


def test_pages_without_an_id(spark, tmp_dir):
    frame = spark.createDataFrame([(None, "u", "x" * 200), (None, None, None), (5, "u", "x" * 200)], "page_id long, url string, html string")
    rows = W.read_archives(W.write_archives(frame, tmp_dir), tmp_dir).collect()
    assert sorted((str(r.page_id), r.payload_bytes, r.record_type) for r in rows) == [("5", 200, "response"), ("None", 0, "response"), ("None", 200, "response")]


def test_records_are_verified():
    good = W.record_bytes(1, "u", b"payload", None)
    assert [r.payload for r in W.read_records(io.BytesIO(good * 3))] == [b"payload"] * 3
    # Deliberately corrupted records.
    changed = gzip.compress(gzip.decompress(good).replace(b"payload", b"pAyload"))
    shorter = gzip.compress(gzip.decompress(good)[:-5] + b"\r\n\r\n")
    for broken in (changed, shorter, good + good[:-9]):
        with pytest.raises(ValueError):
            list(W.read_records(io.BytesIO(broken)))
