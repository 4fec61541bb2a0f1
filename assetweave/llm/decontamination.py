"""Benchmark decontamination over a positional inverted index.

The index is divided by documents: each segment holds the postings of some
megabytes of text, as one row.  A posting is the place of a word in its
segment; the postings of a term lie together in ascending order.  Benchmark
phrases are looked up segment by segment: starting from the phrase's rarest
term there, each further posting list, shifted by the term's offset in the
phrase, is intersected with the places that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.llm.storage import stored
from assetweave.llm.words import NON_ALPHANUMERIC, word_groups
from assetweave.sources.tables import read_table

PHRASE_WORDS = 13
NEAR_WORDS = 26
# A term is the upper part of a word's fingerprint; the rest leaves room to sort by term and place at once.
PLACE_BITS = 20
# Benchmark words of one pass over the index; a larger benchmark takes several.  A task holds about 70 bytes for
# each, and the driver several times that while it prepares them.
BLOCK_WORDS = 1_000_000


def build_index(documents: DataFrame) -> DataFrame:
    """Positional index of all words of ``documents`` (``doc_id``, ``text``), one row per segment.

    A null or empty text has no postings but stays in ``doc_ids``.  Documents
    of one segment are one place apart, so no phrase runs across two of them.
    ``segment`` numbers the rows.
    """
    schema = f"doc_ids array<{documents.schema['doc_id'].dataType.simpleString()}>, n_words binary, terms binary, counts binary, steps binary"

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in word_groups(batch.column(1), NON_ALPHANUMERIC):
                n_docs = len(group.bounds) - 1
                n_words = np.diff(group.bounds)
                terms = group.hashes >> np.uint64(PLACE_BITS)
                places = np.arange(len(terms)) + np.repeat(np.arange(n_docs), n_words)
                terms, places = _sorted_postings(terms, places)
                heads = np.flatnonzero(np.diff(terms, prepend=np.uint64(1 << 63)))
                steps = np.diff(places, prepend=0)
                steps[heads] = places[heads]
                row = [n_words, terms[heads], np.diff(heads, append=len(terms)), steps]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, n_docs], pa.int32()), batch.column(0)[group.first:group.first + n_docs])]
                    + [pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in zip(row, ("u4", "u8", "u4", "u4"))],
                    names=["doc_ids", "n_words", "terms", "counts", "steps"])

    return documents.select("doc_id", "text").mapInArrow(segments, schema).withColumn("segment", F.monotonically_increasing_id())


def _sorted_postings(terms: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Postings by term, then place."""
    if not len(places) or places[-1] < 1 << PLACE_BITS:
        packed = np.sort((terms << np.uint64(PLACE_BITS)) | places.astype(np.uint64))
        return packed >> np.uint64(PLACE_BITS), (packed & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    order = np.argsort(terms, kind="stable")
    return terms[order], places[order]


class Phrases:
    """Windows of ``size`` words of benchmark items; a shorter item is one window."""

    def __init__(self, item_ids: list, texts: list, size: int = PHRASE_WORDS) -> None:
        self.items = ["" if i is None else str(i) for i in item_ids]
        self.named = np.array([i is not None for i in item_ids], bool)
        words, owners, lengths = [], [], []
        for group in word_groups(pa.array(texts, pa.string()), NON_ALPHANUMERIC):
            for k, (lo, hi) in enumerate(zip(group.bounds[:-1], group.bounds[1:])):
                if hi > lo:
                    n = min(size, hi - lo)
                    padded = np.concatenate([group.hashes[lo:hi] >> np.uint64(PLACE_BITS), np.zeros(size - n, np.uint64)])
                    windows = np.lib.stride_tricks.sliding_window_view(padded, size)
                    words.append(windows)
                    owners.append(np.full(len(windows), group.first + k))
                    lengths.append(np.full(len(windows), n))
        windows = np.concatenate(words) if words else np.empty((0, size), np.uint64)
        self.owner = np.concatenate(owners) if owners else np.empty(0, np.int64)
        self.length = np.concatenate(lengths) if lengths else np.empty(0, np.int64)
        self.terms, inverse = np.unique(windows, return_inverse=True)
        self.windows = inverse.reshape(windows.shape).astype(np.int32)


class Segment:
    """One index row, opened for lookups."""

    def __init__(self, n_words: bytes, terms: bytes, counts: bytes, steps: bytes) -> None:
        self.n_words = np.frombuffer(n_words, "u4").astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.n_words + 1)])
        self.terms = np.frombuffer(terms, "u8")
        counts = np.frombuffer(counts, "u4").astype(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(counts)])
        sums = np.cumsum(np.frombuffer(steps, "u4").astype(np.int64))
        before = np.concatenate([[0], sums])[self.bounds[:-1]]
        self.places = sums - np.repeat(before, counts)
        self.keys = (np.repeat(np.arange(len(counts)), counts) << 32) | self.places

    def find(self, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows and places of exact matches, then windows and documents of near ones.

        In a near match every word of the window occurs within ``slop`` words
        of the window's rarest word, in any order, in one document.
        """
        none = np.empty(0, np.int64)
        if not len(self.terms) or not len(phrases.windows):
            return none, none, none, none
        at = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        held = np.where(self.terms[at] == phrases.terms, np.diff(self.bounds)[at], 0)
        inside = np.arange(phrases.windows.shape[1]) < phrases.length[:, None]
        counts = np.where(inside, held[phrases.windows], np.iinfo(np.int64).max)
        alive = np.flatnonzero(counts.min(axis=1) > 0)
        if not len(alive):
            return none, none, none, none
        rarest_first = np.argsort(counts[alive], axis=1, kind="stable")
        lists = at[np.take_along_axis(phrases.windows[alive], rarest_first, axis=1)]
        n = np.take_along_axis(counts[alive], rarest_first[:, :1], axis=1)[:, 0]
        window = np.repeat(np.arange(len(alive)), n)
        anchor = self.places[np.repeat(self.bounds[lists[:, 0]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        exact, start = window, anchor - rarest_first[window, 0]
        near, centre = window, anchor
        document = np.searchsorted(self.starts, centre, "right") - 1
        for k in range(1, phrases.windows.shape[1]):
            wanted = (lists[exact, k] << 32) | (start + rarest_first[exact, k])
            found = self.keys[np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)] == wanted
            found = (found & (start >= 0)) | (k >= phrases.length[alive[exact]])
            exact, start = exact[found], start[found]
            lowest = (lists[near, k] << 32) | np.maximum(centre - slop, self.starts[document])
            nearest = self.keys[np.minimum(np.searchsorted(self.keys, lowest), len(self.keys) - 1)]
            highest = (lists[near, k] << 32) | np.minimum(centre + slop, self.starts[document + 1] - 1)
            found = ((nearest >= lowest) & (nearest <= highest)) | (k >= phrases.length[alive[near]])
            near, centre, document = near[found], centre[found], document[found]
        return alive[exact], start, alive[near], document


def find_phrases(index: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS, slop: int = NEAR_WORDS) -> DataFrame:
    """Look up all windows of the benchmark's items (``item_id``, ``text``) in the index.

    One row per indexed document: ``doc_id``, ``n_words``, ``spans`` (disjoint
    runs of hit words, first and last place), ``items`` with an exact match and
    ``near_items`` with a near one, each distinct and sorted.  An item without
    an id can hit words but is in no list; an item without words matches nothing.
    """
    spark = index.sparkSession
    kind = index.schema["doc_ids"].dataType.elementType
    schema = f"segment long, place int, doc_id {kind.simpleString()}, n_words long, spans array<struct<first:long,last:long>>, items array<string>, near_items array<string>"
    passes, number = None, 0
    for number, phrases in enumerate(_blocks(benchmark, size)):
        found = index.mapInArrow(_lookup(spark.sparkContext.broadcast(phrases), slop), schema)
        passes = found if passes is None else passes.union(found)
    if not number:
        return passes.drop("segment", "place")
    # Documents may share an id or have none, but each has a place of its own in the index.
    together = passes.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items")]).drop("segment", "place")
    return together.withColumn("spans", F.expr("""
        aggregate(spans, cast(array() as array<struct<first:long,last:long>>), (done, s) ->
            if(size(done) > 0 and s.first <= done[size(done) - 1].last + 1,
               concat(slice(done, 1, size(done) - 1),
                      array(struct(done[size(done) - 1].first as first, greatest(s.last, done[size(done) - 1].last) as last))),
               concat(done, array(s))))"""))


def _blocks(benchmark: DataFrame, size: int) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size; an empty one gives an empty block."""
    ids, texts, held, blocks = [], [], 0, 0
    for item in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(item[0])
        texts.append(item[1])
        held += len(item[1] or "") // 2 + 1
        if held >= BLOCK_WORDS:
            yield Phrases(ids, texts, size)
            ids, texts, held, blocks = [], [], 0, blocks + 1
    if ids or not blocks:
        yield Phrases(ids, texts, size)


def _lookup(shared, slop: int):
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            for doc_ids, *parts, number in zip(*batch.columns):
                segment = Segment(*(x.as_py() for x in parts))
                window, start, near, near_document = segment.find(phrases, slop)
                spans = _spans(start, start + phrases.length[window] - 1)
                owner = np.searchsorted(segment.starts, spans[0], "right") - 1
                first, last = spans - segment.starts[owner]
                document = np.searchsorted(segment.starts, start, "right") - 1
                n = len(segment.n_words)
                ranges = pa.StructArray.from_arrays([pa.array(first, pa.int64()), pa.array(last, pa.int64())], names=["first", "last"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, number.as_py()), pa.int64()), pa.array(np.arange(n), pa.int32()), doc_ids.values, pa.array(segment.n_words, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), ranges),
                    _items(phrases, window, document, n), _items(phrases, near, near_document, n),
                ], names=["segment", "place", "doc_id", "n_words", "spans", "items", "near_items"])

    return matches


def _spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Overlapping or adjoining ranges joined, in order: two rows, firsts and lasts."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    heads = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1] + 1])) if len(first) else np.empty(0, np.int64)
    return np.stack([first[heads], reach[np.append(heads[1:], len(first)) - 1] if len(first) else first])


def _items(phrases: Phrases, window: np.ndarray, document: np.ndarray, n_docs: int) -> pa.ListArray:
    """Per document the distinct ids of the windows' items, sorted as strings."""
    pairs = np.unique(np.stack([document, phrases.owner[window]], axis=1), axis=0)
    pairs = pairs[phrases.named[pairs[:, 1]]]
    named = sorted({(int(d), phrases.items[i]) for d, i in pairs})
    bounds = np.searchsorted(np.array([d for d, _ in named], np.int64), np.arange(n_docs + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array([i for _, i in named], pa.string()))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document how many of its words lie in benchmark phrases, and the verdict.

    A document is contaminated if phrases cover a twentieth of its words or more.
    """
    found = find_phrases(stored(build_index(documents), "postings", compression="zstd"), benchmark)
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first + 1)")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of a folder by its benchmark table."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
