"""The classifier on held-out rows, and its scores against plain sums."""

import os

import numpy as np
import pyarrow as pa

from assetweave.llm import quality_model as Q


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = Q.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    for quality in (0, 1):
        right = [r.predicted == quality for r in rows if r.quality == quality]
        assert len(right) > 50 and np.mean(right) > 0.95


def test_score_is_the_sparse_dot_product():
    texts = ["a b b, C!!", None, "", "é " * 5000, "x"]
    weights = np.random.default_rng(1).normal(size=1 << Q.BITS).astype(np.float32)
    got = Q.score(pa.array(texts), weights)
    for value, found in zip(got, Q.texts_features(pa.array(texts)), strict=True):
        total = weights[0] + weights[found].sum(dtype=float) / max(1.0, np.sqrt(len(found)))
        assert np.isclose(value, 1 / (1 + np.exp(-total)))


def test_odd_tables(spark):
    documents = spark.createDataFrame([(1, None, 5), (2, "a b", 6), (2, "a b", 7), (None, "c", 8)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert [r.score for r in Q.with_score(documents, Q.train(documents, labels)).collect()] == [0.5] * 4
    few = spark.createDataFrame([(1, 0), (2, 1), (2, 1)], "doc_id long, quality int")
    assert Q.with_score(documents, Q.train(documents, few)).count() == 4
    assert Q.with_score(documents.limit(0), Q.train(documents.limit(0), few)).count() == 0
