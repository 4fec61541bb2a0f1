"""Near-duplicate groups by Jaccard similarity, found in an index of group counts.

A text's distinct word shingles are hashed into groups, and the counts of the
groups make it a point.  Two texts share at most the sum of their points'
coordinate minima, so far points cannot be similar.

Three steps decide which texts the index has to hold, and none loses a link:

1. Most texts are like no other.  A fixed part of the hash range shows it: if
   too few of a text's shingles there occur elsewhere, no text is similar.
2. Similar texts share one of their rarer shingles.  Those of the remaining
   texts lead from text to text and connect them into clusters.
3. Within a cluster, boxes around packed points form a tree.  Box pairs and then
   point pairs are bounded by the summed minima, and what is left is verified
   on the shingles themselves.

Texts with equal shingles are one point.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetweave.llm.components import connected
from assetweave.llm.storage import stored
from assetweave.llm.words import WHITESPACE, mix, shingle_hashes, word_groups
from assetweave.operators.joins import guarded_broadcast
from assetweave.sources.tables import read_table

N_GROUPS = 64
LEAF_POINTS = 32
# Shingles of one side of a local join (8 bytes each).  A larger group of texts is cut into parts, and all parts meet.
PART_SHINGLES = 4_000_000
# Part of the hash range whose shingles are looked up in the other texts first.
SCREENED_PART = Fraction(2, 5)
# Sets whose shingles a task remembers to have sent.
SENT_SETS = 500_000


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles; with fewer words than ``size`` their whole sequence is one."""
    return np.unique(shingle_hashes(words, min(size, len(words)))) if len(words) else words


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def _needed(n: int, similarity: Fraction) -> int:
    """How many of its ``n`` shingles a set shares with every similar one, at least."""
    return -(-n * similarity.numerator // similarity.denominator)


def shingle_points(documents: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """Per document ``n_shingles``, ``set_id`` (null without words) and what the screening needs.

    ``cells`` are the set's shingles in the screened part of the hash range,
    ``to_meet`` is how many of them a similar set would hold, and ``n_met`` how
    many another text nearby holds.  A shingle that several texts nearby hold
    is listed for the first of them only, and a set that the same task has sent
    before isn't listed again.  So very common shingles and copies cost a row
    for some megabytes of text and not for each document.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    limit = np.uint64((1 << 64) * SCREENED_PART.numerator // SCREENED_PART.denominator)

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            for group in word_groups(batch.column(1), WHITESPACE):
                n, ids, to_meet, parts = [], [], [], []
                for lo, hi in zip(group.bounds[:-1], group.bounds[1:]):
                    shingles = shingle_set(group.hashes[lo:hi], size)
                    part = shingles[:np.searchsorted(shingles, limit)]
                    n.append(len(shingles))
                    ids.append(_set_id(shingles) if len(shingles) else None)
                    to_meet.append(len(part) - len(shingles) + _needed(len(shingles), similarity))
                    parts.append(part[:0] if ids[-1] in sent else part)
                    sent.add(ids[-1])
                if len(sent) > SENT_SETS:
                    sent.clear()
                cells, owners = np.concatenate(parts), np.repeat(np.arange(len(n)), list(map(len, parts)))
                _, first, which, holders = np.unique(cells, return_index=True, return_inverse=True, return_counts=True)
                n_met = np.bincount(owners[holders[which] > 1], minlength=len(n))
                first.sort()
                bounds = np.searchsorted(owners[first], np.arange(len(n) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[group.first:group.first + len(n)], pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(to_meet, pa.int64()),
                     pa.array(n_met, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(cells[first].view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_id", "to_meet", "n_met", "cells"])

    return documents.select("doc_id", "text").mapInArrow(points, f"doc_id {kind}, n_shingles long, set_id long, to_meet long, n_met long, cells array<long>")


def _met_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many cells of each set another set holds too; rows come sorted by cell and set."""
    last, counted = (np.empty(0, np.int64), np.empty(0, np.int64)), False
    for batch in batches:
        cells, sets = (np.concatenate([kept, column.to_numpy()]) for kept, column in zip(last, batch.columns))
        if not len(cells):
            continue
        new = np.ones(len(cells), bool)
        new[1:] = (cells[1:] != cells[:-1]) | (sets[1:] != sets[:-1])
        cells, sets = cells[new], sets[new]
        met = np.zeros(len(cells), bool)
        met[1:] = cells[1:] == cells[:-1]
        met[:-1] |= met[1:]
        last, before = (cells[-1:], sets[-1:]), counted
        counted = bool(met[-1]) or (counted and len(cells) == 1)
        if before:
            met[0] = False
        found, times = np.unique(sets[met], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times, pa.int64())], names=["set_id", "n_met"])


def _candidates(documents: DataFrame, points: DataFrame, size: int) -> DataFrame:
    """``set_id``, ``n_shingles`` and ``shingles`` of the sets that the screening leaves."""
    cells = points.select(F.explode("cells").alias("cell"), "set_id").repartition("cell").sortWithinPartitions("cell", "set_id")
    nearby = points.where("set_id is not null").select("set_id", "n_met", "to_meet", "doc_id")
    counts = nearby.unionByName(cells.mapInArrow(_met_cells, "set_id long, n_met long"), allowMissingColumns=True)
    left = counts.groupBy("set_id").agg(F.sum("n_met").alias("n_met"), F.max("to_meet").alias("to_meet"), F.min("doc_id").alias("doc_id")).where("n_met >= to_meet")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(0).to_pylist()
            for group in word_groups(batch.column(1), WHITESPACE):
                sets = [shingle_set(group.hashes[lo:hi], size) for lo, hi in zip(group.bounds[:-1], group.bounds[1:])]
                # Another text of the same doc_id has another set.
                sets = {known[group.first + k]: s for k, s in enumerate(sets) if len(s) and _set_id(s) == known[group.first + k]}
                n = list(map(len, sets.values()))
                values = np.concatenate([np.empty(0, np.uint64), *sets.values()]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(sets), pa.int64()), pa.array(n, pa.int64()), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *n]), pa.int32()), pa.array(values))],
                    names=["set_id", "n_shingles", "shingles"])

    # Written first, so that its size is known: up to a limit only these texts are read on.
    texts = documents.select("doc_id", "text").join(guarded_broadcast(stored(left.select("doc_id", "set_id"), "screened-sets")), "doc_id").select("set_id", "text")
    return texts.mapInArrow(shingled, "set_id long, n_shingles long, shingles array<long>").dropDuplicates(["set_id"])


def _meetings(candidates: DataFrame, similarity: Fraction) -> DataFrame:
    """Links (``a``, ``b``) from each set to the first one that has a rarer shingle in common with it.

    A similar set shares at least a needed number of a set's shingles, so it
    shares one besides the most frequent ones, as many as needed less one.
    """
    shingles = candidates.select("set_id", "n_shingles", F.explode("shingles").alias("cell"))
    shared = shingles.join(shingles.groupBy("cell").agg(F.count("*").alias("n_sets")).where("n_sets > 1"), "cell")
    frequent = Window.partitionBy("set_id").orderBy(F.desc("n_sets"), F.desc("cell"))
    needed = F.expr(f"(n_shingles * {similarity.numerator} + {similarity.denominator - 1}) div {similarity.denominator}")
    rarer = stored(shared.withColumn("place", F.row_number().over(frequent)).where(F.col("place") >= needed).select("cell", "set_id"), "rarer-shingles")
    return rarer.join(rarer.groupBy("cell").agg(F.min("set_id").alias("b")), "cell").select(F.col("set_id").alias("a"), "b").where("a <> b").distinct()


class CountTree:
    """Boxes around the group counts of packed points, smallest sets first."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], np.int64)
        groups = [np.bincount((s & np.uint64(N_GROUPS - 1)).astype(np.int64), minlength=N_GROUPS) for s in sets]
        self.points = np.array(groups, np.int32).reshape(len(sets), N_GROUPS)
        self.order = np.lexsort((*self.points[:, :4].T, self.sizes))
        self.leaves = [self.order[k:k + LEAF_POINTS] for k in range(0, len(sets), LEAF_POINTS)]
        self.tops = np.array([self.points[leaf].max(axis=0) for leaf in self.leaves])
        self.least = np.array([self.sizes[leaf].min() for leaf in self.leaves])

    def near(self, similarity: Fraction) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of points, a few boxes at a time, whose overlap bound allows the similarity."""
        share = float(similarity / (1 + similarity)) - 1e-9  # of both sizes, which similar sets have in common
        for k, leaf in enumerate(self.leaves):
            bound = np.minimum(self.tops[k], self.tops[k:]).sum(axis=1)
            for other in np.flatnonzero(bound >= share * (self.least[k] + self.least[k:])) + k:
                right = self.leaves[other]
                overlap = np.minimum(self.points[leaf][:, None], self.points[right][None]).sum(axis=2)
                a, b = np.nonzero(overlap >= share * (self.sizes[leaf][:, None] + self.sizes[right][None]))
                a, b = leaf[a], right[b]
                yield (a[a < b], b[a < b]) if other == k else (a, b)


def similar_roots(sets: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """For each set the number of the first one that links of enough similarity lead to."""
    roots = np.arange(len(sets))
    for a, b in CountTree(sets).near(similarity):
        while len(a):
            apart = roots[a] != roots[b]
            a, b = a[apart], b[apart]
            if not len(a):
                break
            left, right = sets[a[0]], sets[b[0]]
            common = len(left) + len(right) - len(np.union1d(left, right))
            if common * similarity.denominator >= similarity.numerator * (len(left) + len(right) - common):
                x, y = sorted((roots[a[0]], roots[b[0]]))
                roots[roots == y] = x
            a, b = a[1:], b[1:]
    return roots


def _verified(similarity: Fraction):
    def links(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        sets = [np.asarray(chunk[k].values).view(np.uint64) for chunk in table["shingles"].chunks for k in range(len(chunk))]
        roots = similar_roots(sets, similarity)
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    return links


def near_duplicates(documents: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Two documents (``doc_id``, ``text``) are linked if their sets of ``size``-word
    shingles are equal or at least ``similarity`` alike; words are lower-cased
    and split at white space.  A null, empty or blank text links with nothing.
    A null ``doc_id`` names no group: it has its group's smallest id, if any.
    """
    points = stored(shingle_points(documents, size, similarity), "shingle-points", compression="zstd")
    candidates = stored(_candidates(documents, points, size), "candidate-sets", compression="zstd")
    links = connected(_local_links(candidates, connected(_meetings(candidates, similarity)), similarity))
    firsts = points.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    grouped = firsts.join(links, firsts.set_id == links.node, "left").select("set_id", F.coalesce("root", "set_id").alias("root"), "doc_id")
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(least, "root").select("set_id", "component_id")
    return points.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _local_links(candidates: DataFrame, clusters: DataFrame, similarity: Fraction) -> DataFrame:
    """Verified links among the sets of each cluster.

    A cluster of more than ``PART_SHINGLES`` is dealt into parts, and a set goes
    to every pair of parts with its own, so that all pairs of sets meet.
    """
    met = clusters.withColumnRenamed("node", "set_id").join(candidates, "set_id")
    parts = met.groupBy("root").agg(F.ceil(F.sum("n_shingles") / F.lit(PART_SHINGLES)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    dealt = met.join(parts, "root").withColumn("own", own).select(
        "set_id", "root", "shingles",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least("own", k).alias("low"), F.greatest("own", k).alias("high")))).alias("task"))
    return dealt.groupBy("root", "task").applyInArrow(_verified(similarity), "a long, b long")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of a folder's documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), 3, Fraction(9, 10))
