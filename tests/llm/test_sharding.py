"""Shards hold every row once, equal texts together and nearly equal bytes."""

import random
import zlib
from collections import defaultdict

import pytest

from assetweave.llm import sharding as S


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_balance(spark, monkeypatch, shards):
    monkeypatch.setattr(S, "CHUNK_ROWS", 20)
    rng = random.Random(7)
    rows = [(k, "é" * rng.randint(0, 400) + str(k % 3000), rng.choice(["en", "de", None]), rng.choice(["a"] * 9 + ["b"]), 5) for k in range(4000)]
    rows += [(5000, None, None, None, 1), (5001, "", "en", "a", 1), (None, "x", "en", "a", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    got = S.assign_shards(frame, shards).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    size, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert sorted(map(str, texts)) == sorted(str(r.doc_id) for r in got) and set(size) == set(range(shards))
    assert max(size.values()) - min(size.values()) < 5000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())


def test_no_rows(spark):
    assert S.assign_shards(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
