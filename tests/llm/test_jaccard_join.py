"""Near-duplicate groups against all pairs of small tables."""

import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from assetweave.llm import jaccard_join as J


def shingles(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def expected(rows, size, similarity):
    sets = {d: shingles(t, size) for d, t in rows}
    root = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {d: new if r == old else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


def made_up_rows():
    rng = random.Random(11)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for base in range(45):
        text = rng.choices(words, k=rng.choice([1, 2, 4, 12, 25, 60, 150, 400]))
        for copy in range(rng.choice([1, 1, 2, 3, 9])):
            edited = list(text)
            for _ in range(int(len(text) * rng.choice([0, 0.01, 0.02, 0.04, 0.06]) + rng.random())):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            edited = edited[:max(1, len(edited) - rng.choice([0, 0, 0, 1, 5]))]
            rows.append((rng.random(), " ".join(edited) if copy % 2 else "\n".join(edited).upper()))
    rows = [(k, t) for k, (_, t) in enumerate(sorted(rows))]
    return rows + [(900, None), (901, ""), (902, " \n"), (903, None), (904, rows[0][1])]


@pytest.mark.parametrize("part_shingles", [J.PART_SHINGLES, 150])
@pytest.mark.parametrize("size, similarity", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_matches_all_pairs(spark, monkeypatch, size, similarity, part_shingles):
    monkeypatch.setattr(J, "PART_SHINGLES", part_shingles)
    monkeypatch.setattr(J, "LEAF_POINTS", 4)
    rows = made_up_rows()
    frame = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, set_id int, root int")
    got = J.near_duplicates(frame, size, similarity).collect()
    want = expected(rows, size, similarity)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and len(got) == len(rows)
    assert 10 < sum(d != c for d, (_, c) in want.items())


def test_no_rows(spark):
    assert J.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cells_met_over_batches():
    rows = [(1, 7), (1, 7), (2, 7), (2, 8), (2, 8), (2, 9), (3, 9), (4, 8), (4, 9)]
    for step in range(1, 10):
        batches = [pa.record_batch({"cell": [c for c, _ in rows[k:k + step]], "set_id": [s for _, s in rows[k:k + step]]}) for k in range(0, 9, step)]
        met = Counter()
        for out in J._met_cells(iter(batches)):
            met.update(dict(zip(*(column.to_pylist() for column in out.columns))))
        assert met == {7: 1, 8: 2, 9: 2}, step


def test_very_common_lines_do_not_hide_links(spark):
    rng = random.Random(5)
    common = [" ".join(rng.choices("abcdefgh", k=9)) for _ in range(6)]
    line = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(9))
    rows = [(k, "\n".join(rng.sample(common, 4) + [line() for _ in range(k % 3)])) for k in range(150)]
    rows += [(200 + k, text + " end") for k, text in rows[:40]]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in J.near_duplicates(frame).collect()} == expected(rows, 5, Fraction(4, 5))
