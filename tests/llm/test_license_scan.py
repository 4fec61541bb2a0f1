"""License scans against a plain search of every block."""

import random
import re

from assetweave.llm import license_scan as S

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_phrases(text):
    w = words(text)
    return [(k, label) for k in range(len(w)) for phrase, label in S.PHRASES.items() if w[k:k + len(phrase.split())] == phrase.split()]


def plain_notices(text):
    """Matching blocks; a text's first step alone is a block too."""
    w, out = words(text), set()
    for start in range(-S.STEP_WORDS, len(w), S.STEP_WORDS):
        block = set(w[max(0, start):start + 2 * S.STEP_WORDS])
        for notice, label in S.NOTICES.items():
            wanted = set(words(notice))
            if 10 * len(block & wanted) >= 9 * len(wanted):
                out.add((max(0, start), label, len(block & wanted) / len(wanted)))
    return out


def made_up_texts():
    rng = random.Random(11)
    notices = list(S.NOTICES)
    vocabulary = sorted({w for n in notices for w in words(n)}) + [f"w{k}" for k in range(60)]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    out = [text(rng.randint(0, 200)) for _ in range(80)]
    for notice in notices:
        for missing in range(4):  # reworded: some words are exchanged
            changed = notice.split()
            for k in rng.sample(range(len(changed)), min(missing, len(changed))):
                changed[k] = "other"
            out.append(f"{text(rng.randint(0, 90))} {' '.join(changed).upper()} {text(rng.randint(0, 40))}")
    out += [notice for notice in notices] + ["mit", "license mit", "MIT license, apache License", "gnu general public", "the CC-BY license", "cc by cc by"]
    return out + [None, "", "...", text(20_000) + " mit license"]


def test_matches_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)] + [(None, texts[0], 1, "x"), (0, texts[0], 1, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, word int, label string").repartition(3)
    got = S.scan(frame).collect()
    assert len(got) == len(rows)
    found = 0
    for r in got:
        text = texts[r.doc_id or 0]
        assert r.n_words == len(words(text))
        assert [tuple(p) for p in r.phrases] == plain_phrases(text)
        assert {tuple(n) for n in r.notices} == plain_notices(text)
        found += len(r.notices) > 0
    assert found > len(S.NOTICES)


def test_empty_tables_and_lists(spark):
    some = spark.createDataFrame([(1, "MIT License")], "doc_id long, text string")
    assert S.scan(some.limit(0)).count() == 0
    assert [(r.n_words, r.phrases, r.notices) for r in S.scan(some, {}, {}).collect()] == [(2, [], [])]
