"""Ranked lexical search over an inverted index whose posting lists lie in blocks of similar documents.

The index is divided by documents: each segment holds the postings of some
megabytes of text, as one row.  Within a segment the documents are arranged by
similarity, so each posting list falls into blocks of documents that are alike.
A block's summary is the coordinatewise maximum of its documents' term values.
The product of a query and a summary is at least the score of every document
in the block, so a block is skipped only when that product can't reach the
scores already found.  No document is lost by this.

A term is known by its 64-bit fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetweave.llm.storage import stored
from assetweave.llm.words import NON_ALPHANUMERIC, word_groups
from assetweave.operators.joins import guarded_broadcast
from assetweave.sources.tables import read_table

RESULTS = 10
BLOCK_DOCUMENTS = 32
# Numbers that a document's terms are summed into when documents are compared.
SKETCH_WIDTH = 64
# Queries that a task answers at a time; more are answered in several passes over the index.
QUERIES = 500


class Corpus(NamedTuple):
    """Documents with a word, and the words of all of them."""

    documents: int
    words: int


def corpus_size(documents: DataFrame) -> Corpus:
    """Count the documents that have words, and their words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in word_groups(batch.column(0), NON_ALPHANUMERIC):
                n_words = np.diff(group.bounds)
                yield pa.RecordBatch.from_pydict({"documents": [int((n_words > 0).sum())], "words": [int(n_words.sum())]})

    row = documents.select("text").mapInArrow(counted, "documents long, words long").agg(F.sum("documents"), F.sum("words")).first()
    return Corpus(row[0] or 0, row[1] or 0)


def _length_norms(n_words: np.ndarray, corpus: Corpus) -> np.ndarray:
    """Length of each document in hundredths of the usual one, drawn a tenth towards it."""
    return np.array([10 + 90 * n * corpus.documents // max(1, corpus.words) for n in n_words.tolist()], np.int64)


def _term_values(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What an occurrence count is worth in a document of that length; grows with the count, up to a limit."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


def _similar_order(term: np.ndarray, document: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
    """The documents arranged so that those of a block are alike.

    Halves the documents again and again at the median of the direction in
    which they differ most.
    """
    rarity = np.log(n_docs / np.bincount(term))[term] if len(term) else value
    sign = 1 - 2 * (term // SKETCH_WIDTH % 2)
    sketch = np.bincount(document * SKETCH_WIDTH + term % SKETCH_WIDTH, value * rarity * sign, n_docs * SKETCH_WIDTH)
    sketch = sketch.reshape(n_docs, SKETCH_WIDTH)
    sketch = (sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    order = np.arange(n_docs)
    width = BLOCK_DOCUMENTS << max(0, math.ceil(math.log2(n_docs / BLOCK_DOCUMENTS)))
    while width > BLOCK_DOCUMENTS:
        for low in range(0, n_docs, width):
            part = order[low:low + width]
            rows = sketch[part] - sketch[part].mean(axis=0)
            direction = rows[np.argmax(np.einsum("ij,ij->i", rows, rows))]
            for _ in range(3):
                direction = (rows @ direction) @ rows
                direction /= max(float(np.linalg.norm(direction)), 1e-9)
            order[low:low + width] = part[np.argsort(rows @ direction, kind="stable")]
        width //= 2
    return order


def build_index(documents: DataFrame, corpus: Corpus) -> DataFrame:
    """Index of all terms of ``documents`` (``doc_id``, ``text``), one row per segment.

    ``terms`` and ``holders`` list the segment's terms and how many of its
    documents have each.  Postings (``places``, ``counts``) follow in term
    order, and ``tops`` has the highest value of each block of a list.
    A null or empty text has no postings.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{kind}>, n_words binary, terms array<long>, holders array<int>, places binary, counts binary, tops binary"

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in word_groups(batch.column(1), NON_ALPHANUMERIC):
                n_words = np.diff(group.bounds)
                n_docs = len(n_words)
                terms, term = np.unique(group.hashes.view(np.int64), return_inverse=True)
                term, document, counts = _counted(term, np.repeat(np.arange(n_docs), n_words), n_docs)
                values = _term_values(counts, _length_norms(n_words, corpus)[document])
                order = _similar_order(term, document, values, n_docs)
                place = np.empty(n_docs, np.int64)
                place[order] = np.arange(n_docs)
                by_place = np.argsort(term * n_docs + place[document])
                term, places, values = term[by_place], place[document][by_place], values[by_place]
                heads = _block_heads(term, places)
                tops = np.maximum.reduceat(values, heads) if len(heads) else values
                ids = batch.column(0)[group.first:group.first + n_docs].take(pa.array(order))
                holders = np.bincount(term, minlength=len(terms))
                yield pa.RecordBatch.from_arrays([
                    _one_list(ids), pa.array([n_words[order].astype("u4").tobytes()], pa.binary()),
                    _one_list(pa.array(terms)), _one_list(pa.array(holders, pa.int32())),
                    *(pa.array([x.astype(width).tobytes()], pa.binary()) for x, width in ((places, "u2"), (counts[by_place], "u4"), (tops, "u4"))),
                ], names=["doc_ids", "n_words", "terms", "holders", "places", "counts", "tops"])

    return documents.select("doc_id", "text").mapInArrow(segments, schema)


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _counted(term: np.ndarray, document: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of term and document once, in order, with its number of occurrences."""
    pairs = np.sort(term * n_docs + document)
    heads = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[heads] // n_docs, pairs[heads] % n_docs, np.diff(heads, append=len(pairs))


def _block_heads(term: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where the next block of a posting list starts."""
    block = places // BLOCK_DOCUMENTS
    return np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Queries:
    """Some items with their terms' weights."""

    def __init__(self, rows: list) -> None:
        self.numbers = np.array([row.number for row in rows], np.int64)
        lengths = [len(row.terms) for row in rows]
        self.query = np.repeat(np.arange(len(rows)), lengths)
        self.terms = np.array([term.term for row in rows for term in row.terms], np.int64)
        self.weights = np.array([term.weight for row in rows for term in row.terms], np.int64)


class Segment:
    """One index row, opened for searches."""

    def __init__(self, corpus: Corpus, doc_ids, n_words, terms, holders, places, counts, tops) -> None:
        self.doc_ids = doc_ids.values
        self.norms = _length_norms(np.frombuffer(n_words.as_py(), "u4"), corpus)
        self.terms = np.asarray(terms.values)
        self.places = np.frombuffer(places.as_py(), "u2").astype(np.int64)
        self.counts = np.frombuffer(counts.as_py(), "u4").astype(np.int64)
        self.tops = np.frombuffer(tops.as_py(), "u4").astype(np.int64)
        holders = np.asarray(holders.values)
        self.heads = _block_heads(np.repeat(np.arange(len(holders)), holders), self.places)
        self.sizes = np.diff(self.heads, append=len(self.places))
        self.blocks = self.places[self.heads] // BLOCK_DOCUMENTS
        self.bounds = np.searchsorted(self.heads, np.concatenate([[0], np.cumsum(holders)]))

    def search(self, queries: Queries, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, places and scores of the documents that may be among the best.

        ``best`` has the highest scores that each query has met, ascending; they
        are brought up to date.
        """
        n, n_docs, n_blocks = len(queries.numbers), len(self.doc_ids), -(-len(self.doc_ids) // BLOCK_DOCUMENTS)
        at = np.minimum(np.searchsorted(self.terms, queries.terms), len(self.terms) - 1)
        met = np.flatnonzero(self.terms[at] == queries.terms) if len(self.terms) else at[:0]
        lengths = self.bounds[at[met] + 1] - self.bounds[at[met]]
        part, block = np.repeat(met, lengths), _ranges(self.bounds[at[met]], lengths)
        cell = queries.query[part] * n_blocks + self.blocks[block]
        limits = np.zeros(n * n_blocks, np.int64)
        np.add.at(limits, cell, queries.weights[part] * self.tops[block])
        limits = limits.reshape(n, n_blocks)
        scores = np.zeros(n * n_docs, np.int64)

        def score(wanted: np.ndarray) -> None:
            kept = wanted.ravel()[cell]
            sizes = self.sizes[block[kept]]
            posting, weight = _ranges(self.heads[block[kept]], sizes), np.repeat(queries.weights[part[kept]], sizes)
            document = self.places[posting]
            np.add.at(scores, np.repeat(queries.query[part[kept]], sizes) * n_docs + document,
                      weight * _term_values(self.counts[posting], self.norms[document]))

        # The most promising block of each query first; its scores rule out many others.
        first = np.zeros_like(limits, bool)
        first[np.arange(n), limits.argmax(axis=1)] = True
        score(first)
        least = _merged(best, scores.reshape(n, n_docs))[:, :1]
        score((limits >= np.maximum(least, 1)) & ~first)
        table = scores.reshape(n, n_docs)
        best[:] = _merged(best, table)
        query, place = np.nonzero(table >= np.maximum(best[:, :1], 1))
        found = table[query, place]
        # Of equal scores the smallest ids come first, so that no more than the wanted number is passed on.
        rank = np.empty(n_docs, np.int64)
        rank[np.asarray(pc.sort_indices(self.doc_ids, null_placement="at_start"))] = np.arange(n_docs)
        order = np.lexsort([rank[place], -found, query])
        query = query[order]
        leading = np.arange(len(query)) - np.searchsorted(query, query) < best.shape[1]
        return query[leading], place[order][leading], found[order][leading]


def _merged(best: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The highest of both, as many as ``best`` has, ascending."""
    k = best.shape[1]
    if scores.shape[1] > k:
        scores = np.partition(scores, -k, axis=1)[:, -k:]
    return np.sort(np.concatenate([best, scores], axis=1), axis=1)[:, -k:]


def weighted_items(items: DataFrame, index: DataFrame, corpus: Corpus) -> DataFrame:
    """Items (``item_id``, ``text``) with a ``number`` each and their distinct terms' weights.

    A term weighs more, the fewer documents have it.  An item without a term
    that occurs in the index is left out.
    """
    def term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in word_groups(batch.column(1), NON_ALPHANUMERIC):
                lists = [np.unique(group.hashes[a:b].view(np.int64)) for a, b in zip(group.bounds, group.bounds[1:])]
                bounds = np.cumsum([0, *map(len, lists)])
                terms = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(lists)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[group.first:group.first + len(lists)], terms], names=["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    listed = items.select("item_id", "text").mapInArrow(term_lists, f"item_id {kind}, terms array<long>")
    numbered = stored(listed.withColumn("number", F.monotonically_increasing_id()), "search-items")
    wanted = numbered.select("number", "item_id", F.explode("terms").alias("term"))
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), "t.holders")
    documents = held.join(guarded_broadcast(wanted.select("term").distinct()), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("n"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * corpus.documents + 2) / (2 * F.col("n") + 1)))
    return wanted.join(documents, "term").groupBy("number", "item_id").agg(F.collect_list(F.struct("term", weight.cast("long").alias("weight"))).alias("terms"))


def search(items: DataFrame, documents: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` highest-scoring documents of each item, with ``rank`` from 1.

    Only scores above 0 count, and the smaller ``doc_id`` (null first) leads
    among equal scores.  Each row of ``items`` is an item of its own, also when
    its id is null or repeated.  Items or documents without words find nothing.
    """
    corpus = corpus_size(documents)
    index = stored(build_index(documents, corpus), "search-index", compression="zstd")
    weighted = stored(weighted_items(items, index, corpus), "search-terms")
    spark, kind = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"number long, doc_id {kind}, score long")
    rows: list = []
    for row in weighted.toLocalIterator():
        rows.append(row)
        if len(rows) == QUERIES:
            found = found.union(index.mapInArrow(_searched(spark.sparkContext.broadcast(Queries(rows)), corpus, results), found.schema))
            rows = []
    if rows:
        found = found.union(index.mapInArrow(_searched(spark.sparkContext.broadcast(Queries(rows)), corpus, results), found.schema))
    best_first = Window.partitionBy("number").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= results)
    return ranked.join(weighted.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


def _searched(shared, corpus: Corpus, results: int):
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = np.zeros((len(queries.numbers), results), np.int64)
        for batch in batches:
            for columns in zip(*batch.columns):
                segment = Segment(corpus, *columns)
                query, place, score = segment.search(queries, best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries.numbers[query]), segment.doc_ids.take(pa.array(place)), pa.array(score)], names=["number", "doc_id", "score"])

    return matches


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item of a folder the documents that match its words best."""
    return search(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))
