"""Phrase lookups against a plain scan of the texts."""

import hashlib
import random
import re

import pytest

from assetweave.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(item)
    out = {}
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for k in range(len(w)):
            for n in range(1, 14):
                if tuple(w[k:k + n]) in windows and k + n <= len(w):
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        names = ",".join(sorted(str(i) for i in found if i is not None))
        out[doc] = (len(w), len(hit), sum(i is not None for i in found), hashlib.sha256(names.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
    return out


def made_up_tables():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Éa", "x1", *(f"w{k}" for k in range(40))]
    text = lambda n: rng.choice([" ", ", "]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, text(rng.choice([5, 13, 30]))) for k in range(12)]
    items += [(12, items[0][1]), (13, None), (14, " ?! "), (None, "w1 w2 w3"), (15, "w7 W7")]
    documents = [(k, text(rng.randint(0, 80))) for k in range(60)]
    documents += [(100 + k, f"{text(20)} {items[k % 12][1].upper()} {text(k * 9)}") for k in range(24)]
    documents += [(200, None), (201, ""), (202, "..."), (203, items[2][1]), (204, items[2][1]), (205, text(20_000))]
    return documents, items


@pytest.mark.parametrize("block_words", [D.BLOCK_WORDS, 40])
def test_matches_a_plain_scan(spark, monkeypatch, block_words):
    monkeypatch.setattr(D, "BLOCK_WORDS", block_words)
    documents, items = made_up_tables()
    frame = spark.createDataFrame([(d, t, "x", 0) for d, t in documents], "doc_id long, text string, items string, n_words int")
    got = D.contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == expected(documents, items)
    assert len(got) == len(documents)


def test_rows_that_share_an_id_stay_apart_in_several_passes(spark, monkeypatch):
    documents, items = made_up_tables()
    rows = [(None if k % 3 == 0 else k % 5, t) for k, (_, t) in enumerate(documents)] + [(1, documents[61][1])] * 2
    frame, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(str, D.contamination(frame, benchmark).collect()))
    monkeypatch.setattr(D, "BLOCK_WORDS", 40)
    assert sorted(map(str, D.contamination(frame, benchmark).collect())) == whole and len(whole) == len(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert D.contamination(none, no_items).count() == 0
    assert [r.n_hit for r in D.contamination(some, no_items).collect()] == [0]


def test_near_match_needs_all_words_close_together(spark):
    item = " ".join(f"t{k}" for k in range(13))
    mixed = " ".join(f"t{k}" for k in reversed(range(13)))
    far = " ".join([f"t{k}" for k in range(6)] + ["gap"] * 60 + [f"t{k}" for k in range(6, 13)])
    frame = spark.createDataFrame([(1, mixed), (2, far), (3, item)], "doc_id long, text string")
    got = D.contamination(frame, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_items, r.n_near_items) for r in got} == {1: (0, 1), 2: (0, 0), 3: (1, 1)}
