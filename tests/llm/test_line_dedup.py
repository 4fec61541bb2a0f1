"""Removed passages against the longest runs that a plain search of all earlier lines finds."""

import random

import pytest

from assetweave.llm import line_dedup as L


def expected(rows, min_words):
    symbols = {d: [(i, line, len(line.split())) for i, line in enumerate((t or "").split("\n")) if line.split()] for d, t in rows}
    places, out = {}, {}
    for doc in sorted(symbols):
        lines, gone = symbols[doc], set()
        for k, (_, line, _) in enumerate(lines):
            for other, place in places.setdefault(line, []):
                before, n = symbols[other], 0
                most = min(len(lines) - k, k - place if other == doc else len(before) - place)
                while n < most and before[place + n][1] == lines[k + n][1]:
                    n += 1
                if sum(words for _, _, words in lines[k:k + n]) >= min_words:
                    gone |= set(range(lines[k][0], lines[k + n - 1][0] + 1))
            places[line].append((doc, k))
        out[doc] = gone
    kept = {d: (t if not out[d] else "\n".join(line for i, line in enumerate(t.split("\n")) if i not in out[d]), len(out[d])) for d, t in rows}
    return {d: v for d, v in kept.items() if not v[1] or v[0].split()}


@pytest.mark.parametrize("min_words", [3, 11, 50])
def test_matches_a_plain_search(spark, min_words):
    rng = random.Random(min_words)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.choice([0, 1, 2, 5, 9]))) for _ in range(9)] + ["x " * 60, "é"]
    rows = [(k, "\n".join(rng.choices(lines, k=rng.choice([1, 3, 8, 30])))) for k in range(60)]
    unique = [(100 + k, f"only {k}\n" + rows[k][1] + f"\nend {k}") for k in range(30)]
    rows += unique + [(200, None), (201, ""), (202, "\n \n"), (203, unique[0][1]), (204, "y\n" * 300)]
    frame = spark.createDataFrame([(d, t, "s", 1) for d, t in rows], "doc_id long, text string, line string, rank int")
    got = L.remove_repeats(frame, min_words).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in got} == expected(rows, min_words)
    assert all((r.line, r["rank"]) == ("s", 1) for r in got)


def test_a_repeat_goes_to_its_last_line(spark):
    run = "\n".join(["a " * 60, "b " * 10, "", "c " * 10, "d " * 70, "", "e " * 80, "f"])
    frame = spark.createDataFrame([(1, run), (2, run), (3, f"before\n{run}\nafter")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in L.remove_repeats(frame).collect()} == {1: run, 3: "before\nafter"}


def test_repeated_rows_and_no_rows(spark):
    text = "w " * 60
    frame = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "q " * 60)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in L.remove_repeats(frame).collect()) == ["1", "1", "None"]
    assert L.remove_repeats(frame.limit(0)).count() == 0


def test_texts_of_very_many_lines(spark):
    text = "\n".join(f"line {k} of a long text" for k in range(60_000))
    frame = spark.createDataFrame([(1, text), (2, f"start\n{text}\nend")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in L.remove_repeats(frame).collect()}
    assert got == {1: (text, 0), 2: ("start\nend", 60_000)}
