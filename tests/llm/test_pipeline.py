"""What the stages drop and keep, on documents that the test makes up."""

import random

import corpus_pipeline as P


def test_stages(spark, tmp_dir):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n)).capitalize() + "."
    text = lambda: "\n".join(" ".join(sentence(12) for _ in range(4)) for _ in range(4))
    clean = {k: text() for k in range(60)}
    passage, item = sentence(70), sentence(40)
    near = clean[3].split(" ")
    near[50] = "changed"
    rows = {**clean, 100: "!!! $$$ ||| " * 60, 101: None, 102: "short", 103: " ".join(near).replace("\n", " "), 104: clean[4], 105: f"{clean[5][:200]} {item}"}
    rows |= {k: f"{text()}\n{passage}" for k in (110, 111)}
    frame = spark.createDataFrame([(k, t, "en", "s", len(t or ""), k) for k, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long, n_words int")
    frame.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs, left = frame, {}
    for name, stage in P.STAGES:
        out = stage(spark, docs, tmp_dir)
        assert name == P.STAGES[-1][0] or out.columns == frame.columns
        docs = spark.createDataFrame(out.collect(), out.schema)
        left[name] = {r.doc_id: r for r in docs.collect()}
    kept = [set(rows) - set(left[name]) for name, _ in P.STAGES]
    assert kept == [{100, 101, 102}, {100, 101, 102, 104}, {100, 101, 102, 103, 104}, {100, 101, 102, 103, 104, 105}, {100, 101, 102, 103, 104, 105}]
    repeats = left["line dedup"]
    assert passage in repeats[110].text and passage not in repeats[111].text and repeats[111].n_chars == len(repeats[111].text)
    assert {r.doc_id for r in P.run(spark, tmp_dir).collect()} == set(left["byte-level BPE"])
    assert docs.where("n_tokens < 50").count() == 0


def test_rows_with_a_missing_or_repeated_id(spark, tmp_dir):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]
    a, b, c, item = (" ".join(rng.choices(vocabulary, k=120)).capitalize() + "." for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")

    def left(stage, *rows):
        out = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), tmp_dir)
        return sorted(map(tuple, out.collect()), key=str)

    bad = "!!! $$$ ||| " * 60
    assert left(P.keep_good_texts, (1, a), (1, bad), (None, bad), (None, b)) == sorted([(1, a), (None, b)], key=str)
    assert left(P.drop_benchmark_texts, (1, a), (1, item), (None, item), (None, b)) == sorted([(1, a), (None, b)], key=str)
    rows = [(1, a), (1, a), (None, a + " end"), (2, b), (2, c), (3, c), (None, item), (None, item)]
    assert left(P.keep_one_of_near_duplicates, *rows) == sorted([(1, a), (2, b), (2, c), (None, item)], key=str)
