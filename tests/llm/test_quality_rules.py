"""Text counts against a plain restatement, and what the votes decide."""

import os
import random
import re

from assetweave.llm import quality_rules as Q


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, hit = {}, set()
    for k in range(len(words) - 7):
        seen.setdefault(tuple(words[k:k + 8]), []).append(k)
    for places in seen.values():
        if len(places) > 1:
            hit |= {k + i for k in places for i in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


def test_counts(spark):
    rng = random.Random(2)
    words = ["a", "b", "é漢", "#x", "\U0001f600", "<|"]
    texts = [None, "", " ", "\n\n", "a " * 8, "a " * 9, " a b c d e f g h", "x\ny\nx\n x\n\r\n\r"]
    texts += ["".join(rng.choice(words[:rng.randint(1, 6)]) + rng.choice([" ", "\n", "\t ", "\v"]) for _ in range(rng.choice([3, 20, 70, 900]))) for _ in range(150)]
    frame = spark.createDataFrame([(k, t, "x", 3) for k, t in enumerate(texts)], "doc_id long, text string, _words string, n_words int")
    for row in Q.text_counts(frame).collect():
        assert tuple(row[name] for name in Q.COUNTS[:5]) == expected(row.text), row.text


def test_votes_find_the_labelled_junk(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = Q.rule_verdicts(spark, folder).join(labels, "doc_id").where("n_words >= 20").collect()
    for quality in (0, 1):
        right = [r.kept == bool(quality) for r in rows if r.quality == quality]
        assert len(right) > 50 and sum(right) / len(right) > 0.9


def test_a_rule_that_is_often_wrong_counts_less(spark):
    votes = [(1, 1, 1)] * 60 + [(1, 1, -1)] * 50 + [(-1, -1, 1)] * 30 + [(-1, -1, -1)] * 20 + [(0, 1, 0)] * 5
    _, evidence = Q.learn_accuracies(spark.createDataFrame(votes, "a int, b int, c int"), ["a", "b", "c"])
    weight = {name: evidence[name][1] - evidence[name][-1] for name in evidence}
    assert abs(weight["c"]) < 1 < min(weight["a"], weight["b"])


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert Q.judge(Q.text_counts(none)).count() == 0
