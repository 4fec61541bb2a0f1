"""Text quality as a logistic regression on hashed word n-grams.

The weights are trained with follow-the-regularised-leader updates on a
bounded sample of labelled texts and score every text as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.llm.words import NON_ALPHANUMERIC, shingle_hashes, word_groups
from assetweave.session import ship_package
from assetweave.sources.tables import read_table

BITS = 18
# Everything but printable ASCII signs.
NO_SIGNS = bytes(b for b in range(256) if b <= 0x20 or b >= 0x7F or chr(b).isalnum())
REPEATED = 0x5555555555555555
# Labelled texts that the model is fitted on at most, in so many parts whose weights are averaged.
TRAINING_ROWS = 24_000
PARTS = 6
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-3
# Texts are labelled good from this score on.
CUT = 0.3
HELD_OUT_FOLDS = 5


def feature_groups(texts: pa.Array) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Buckets and row bounds of each kind of feature, some megabytes of text at a time.

    Words and word pairs keep their case.  Runs of signs are words of their
    own, also in pairs, and a pair of equal words is the same feature for all
    words.  A null or empty text has no features.
    """
    for words, signs in zip(word_groups(texts, NON_ALPHANUMERIC, lower=False), word_groups(texts, NO_SIGNS, lower=False)):
        kinds = []
        for group in (words, signs):
            row = np.repeat(np.arange(len(group.bounds) - 1), np.diff(group.bounds))
            same_row = row[1:] == row[:-1]
            pairs = np.where(group.hashes[1:] == group.hashes[:-1], np.uint64(REPEATED), shingle_hashes(group.hashes, 2))
            kinds.append((_bucket(group.hashes), group.bounds))
            kinds.append((_bucket(pairs[same_row]), np.searchsorted(row[1:][same_row], np.arange(len(group.bounds)))))
        yield kinds


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """Bucket 0 is the constant."""
    return np.maximum(hashes >> np.uint64(64 - BITS), np.uint64(1)).astype(np.int64)


def texts_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """All buckets of each text, with repeats."""
    for kinds in feature_groups(texts):
        for k in range(len(kinds[0][1]) - 1):
            yield np.concatenate([buckets[bounds[k]:bounds[k + 1]] for buckets, bounds in kinds])


class Leader:
    """Follow-the-regularised-leader weights with a learning rate for each bucket."""

    def __init__(self) -> None:
        self.z = np.zeros(1 << BITS)
        self.n = np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2))

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(buckets)
        gradient = (1 / (1 + np.exp(-np.dot(w, values))) - label) * values
        n = self.n[buckets]
        grown = n + gradient * gradient
        self.z[buckets] += gradient - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * w
        self.n[buckets] = grown


def sparse(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets with values of unit length in all, after the constant."""
    buckets, counts = np.unique(found, return_counts=True)
    return np.append(0, buckets), np.append(1.0, counts / max(1.0, np.sqrt(len(found))))


def fit(texts: pa.Array, labels: list[int]) -> np.ndarray:
    """Weights after some passes over the texts in a fixed shuffled order."""
    rows = [sparse(found) for found in texts_features(texts)]
    leader, rng = Leader(), np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)):
            leader.learn(*rows[k], labels[k])
    return leader.weights(slice(None)).astype(np.float32)


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text."""
    out = [np.empty(0)]
    for kinds in feature_groups(texts):
        total = n = 0
        for buckets, bounds in kinds:
            sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
            total = total + np.diff(sums[bounds])
            n = n + np.diff(bounds)
        out.append(1 / (1 + np.exp(-(weights[0] + total / np.sqrt(np.maximum(n, 1))))))
    return np.concatenate(out)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all ids whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def train(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the weights on at most ``TRAINING_ROWS`` labelled texts outside the held-out fifth.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is no
    label).  The rows are chosen by a hash of the id.  Without labelled texts
    all weights are 0, which scores every text one half.
    """
    usable = labels.where("doc_id is not null and quality is not null").where(~held_out()).select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)  # so few rows may be broadcast
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def part_weights(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        text = table["text"].combine_chunks()
        return pa.table({"weights": [fit(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text, table["label"].to_pylist()).tobytes()]})

    ship_package(documents.sparkSession)
    parts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS))).groupBy("part").applyInArrow(part_weights, "weights binary").collect()
    return np.mean([np.frombuffer(row.weights, np.float32) for row in parts], axis=0) if parts else np.zeros(1 << BITS, np.float32)


def with_score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good, for every document."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1), shared.value))], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on a folder's labels and score all its documents."""
    documents = read_table(spark, folder, "documents")
    scored = with_score(documents, train(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
