"""Whitening of embeddings by the eigenvectors of their covariance.

Spark sums the covariance of the distinct vectors.  Its eigenvectors are first
found in single precision and then refined in double precision by matrix
products alone (Ogita and Aishima): products of the current vectors with the
covariance and with each other show how far they are from diagonal and from
orthogonal, and one more product corrects both.  Eigenvalues too close to be
told apart by that are solved again within the few vectors they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.llm.storage import stored
from assetweave.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
ROUNDS = 12
# Components below this share of the largest eigenvalue hold rounding errors only and aren't whitened.
FLAT = 1e-13


class Whitening(NamedTuple):
    """Sums of ``count`` distinct vectors and the eigenvectors (columns) of their covariance, largest first."""

    count: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray


def whole_numbers(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows with each vector as whole numbers ``x``: its entries times ``scale``, rounded down.

    Null vectors and those with null or non-finite entries are dropped, and so
    are empty ones and any whose length isn't that of most distinct vectors.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = embeddings.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    return rows.withColumn("x", x)


def _usual_length(distinct: DataFrame) -> int:
    """The most frequent length of a vector; the greater one on a tie, 0 for an empty table."""
    counts = distinct.groupBy(F.size("x").alias("length")).count()
    row = counts.orderBy(F.desc("count"), F.desc("length")).first()
    return row.length if row else 0


def fit(distinct: DataFrame, length: int) -> Whitening:
    """Covariance of the distinct vectors and its eigenvectors.

    Two passes: exact sums first, then products of the centred vectors.
    """
    entries = distinct.select(F.posexplode("x").alias("k", "x"))
    totals = {row.k: (row.n, row.total) for row in entries.groupBy("k").agg(F.count("*").alias("n"), F.sum("x").alias("total")).collect()}
    count, sums = totals[0][0], [totals[k][1] for k in range(length)]
    mean = np.array(sums) / count

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            centred = _matrix(batch.column(0), length) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length * length)), pa.array(total.ravel())], names=["cell", "value"])

    cells = distinct.select("x").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    covariance = np.zeros(length * length)
    for row in cells.toLocalIterator():
        covariance[row.cell] = row.value / count
    covariance = covariance.reshape(length, length)
    return Whitening(count, sums, *eigenvectors((covariance + covariance.T) / 2))


def _matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(-1, length)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    size = np.abs(matrix).max()
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    before = np.inf
    for _ in range(ROUNDS):
        vectors, change = _refined(scaled, vectors)
        if change >= before / 2:
            break
        before = change
    vectors = vectors + vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


def _refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """One correction of all eigenvectors, and its largest entry.

    Where two eigenvalues are closer than the present error, the correction
    makes their vectors orthogonal only; then the matrix is solved within them.
    """
    skew = np.eye(len(matrix)) - vectors.T @ vectors
    seen = vectors.T @ matrix @ vectors
    seen = (seen + seen.T) / 2
    values = np.diag(seen) / (1 - np.diag(skew))
    error = 2 * (np.linalg.norm(seen - np.diag(values)) + np.linalg.norm(matrix) * np.linalg.norm(skew))
    gaps = values - values[:, None]
    apart = np.abs(gaps) > error
    step = np.where(apart, (seen + skew * values) / np.where(apart, gaps, 1), skew / 2)
    vectors = vectors + vectors @ step
    change = float(np.abs(step).max())
    order = np.argsort(values, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > error) + 1):
        if len(group) > 1:
            part = vectors[:, group]
            middle = values[group].mean()
            within = part.T @ (matrix @ part - middle * part)
            turned = np.linalg.eigh((within + within.T) / 2)[1]
            vectors[:, group] = part @ turned
    return vectors, change


def whiten(rows: DataFrame, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """Add ``whitened``, the first components of ``x`` with unit variance, and ``deviation``.

    ``deviation`` is the squared distance from the mean times the squared
    number of distinct vectors, exact, or null if it exceeds 64 bits.  A
    component without variance is null.
    """
    length = len(model.sums)
    values, vectors = model.values[:components], model.vectors[:, :components]
    varies = values > FLAT * max(model.values[0], 0) if len(values) else values.astype(bool)
    weights = np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), np.nan)
    mean = np.array(model.sums) / model.count
    place = rows.columns.index("x")

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(place), length)
            parts = pa.array(((x - mean) @ weights).ravel(), from_pandas=True)
            # Products may wrap round on the way: the sum is right whenever it fits 64 bits itself.
            steps = x * model.count - np.array(model.sums)
            exact = np.einsum("ij,ij->i", steps, steps)
            near = np.square((x - mean) * model.count).sum(axis=1)
            bounds = pa.array(np.arange(len(x) + 1) * weights.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(bounds, parts), pa.array(exact, mask=near >= 2.0**63)],
                names=[*batch.schema.names, "whitened", "deviation"])

    return rows.mapInArrow(projected, rows.select("*", F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("long").alias("deviation")).schema)


def identity_error(distinct: DataFrame, model: Whitening, components: int = COMPONENTS) -> float | None:
    """How far the covariance of the whitened distinct vectors is from the identity, at most in any entry."""
    white = whiten(distinct, model, components)
    n = min(components, len(model.sums))
    entries = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i in range(n) for j in range(i, n)]
    return white.agg(F.array_max(F.array(*entries))).first()[0]


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten all usable vectors (``vec_id``, ``embedding``): one row per vector and component.

    ``explained`` is the component's share of the total variance (null if there
    is none).  Repeated rows stay; equal vectors count once in the covariance.
    """
    usable = whole_numbers(embeddings).select("vec_id", "x")
    distinct = stored(usable.select("x").distinct(), "distinct-vectors")
    length = _usual_length(distinct)
    if not length:
        return usable.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in _COLUMNS.items()])
    usable, distinct = usable.where(F.size("x") == length), distinct.where(F.size("x") == length)
    model = fit(distinct, length)
    total = float(model.values.sum())
    shares = F.array(*[F.lit(float(v) / total if total else None).cast("double") for v in model.values[:components]])
    rows = whiten(usable, model, components).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return rows.select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("k")].alias("explained"), F.lit(identity_error(distinct, model, components)).cast("double").alias("identity_error"))


_COLUMNS = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of every embedding of a folder."""
    return whitened_components(read_table(spark, folder, "embeddings"))
