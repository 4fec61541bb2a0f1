"""Removal of passages that repeat earlier ones, by a suffix array over lines.

Every line with a word is a symbol, and every place in a document starts a
suffix.  Prefix doubling sorts the suffixes: their order by one line gives the
order by two, four and more.  Suffixes of equal rank after a round share that
many lines; they are an interval of the array with such a common prefix.  A
suffix that shares its rank with no other one leaves the sort, so the work
follows the repeated text.

A longer repeat is the union of short passages, so no place needs to be compared
further than those reach.  They are the shortest passage worth removing that
starts at each line, and the shortest one of two lines or more that ends at each
line: the first kind covers the beginning of every repeat, the second all lines
after it and the blank lines between.  Two overlapping blocks of a power of two
cover a passage, so their ranks name the interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.llm.storage import stored
from assetweave.operators.joins import guarded_broadcast
from assetweave.sources.tables import read_table

# Shortest repeated run of lines that is removed, in words.
MIN_WORDS = 50
_WORD = "[^\\x20\\x09-\\x0D]+"


def line_suffixes(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each line with a word: its place, symbol and passages.

    ``span`` is the number of lines from here that first reach ``min_words``
    (null if the document ends before).  ``line`` is the line's number in the
    text, blank lines included, and ``last_lines`` has the last line of the
    passage of ``span`` lines and of each longer one, by one line each, for
    whose end no later start will do.
    """
    lines = f"""filter(transform(split(text, '\\n'), (l, i) -> struct(i as line, xxhash64(l) as rank, regexp_count(l, r'{_WORD}') as words)),
                       l -> l.words > 0)"""
    reach = """aggregate(slice(words, i + 1, {most}), struct(0 as words, 0 as span),
                         (a, w) -> if(a.words >= {least}, a, struct(a.words + w as words, a.span + 1 as span)),
                         a -> if(a.words >= {least}, a.span, null))"""
    spans = f"coalesce({reach.format(most=4, least=min_words)}, {reach.format(most=min_words, least=min_words)})"
    # The next line's passage ends at its span; before that end, this line is the latest start.
    longest = "if(get(spans, place + 1) is null, size(lines) - place, greatest(spans[place], get(spans, place + 1), 2))"
    last_lines = f"if(spans[place] is null, null, slice(numbers, place + spans[place], {longest} - spans[place] + 1))"
    rows = f"transform(lines, (l, place) -> struct(place, l.rank, l.line, spans[place] as span, {last_lines} as last_lines))"
    rows = _once("transform(words, (w, i) -> " + spans + ")", "spans", rows)
    rows = _once(lines, "lines", _once("lines.words", "words", _once("lines.line", "numbers", rows)))
    # Identities and finished rows come first, so that no text or array is repeated for each of its lines.
    return documents.select("doc_id", _document().alias("doc"), F.expr(rows).alias("rows")).select("doc_id", "doc", F.inline("rows"))


def _once(value: str, name: str, result: str) -> str:
    """SQL of ``result`` with ``name`` standing for ``value``.

    A column used in a lambda may be computed again for each element, which takes
    time that grows with the square of an array.  A lambda's own variable isn't.
    """
    return f"get(transform(array({value}), {name} -> {result}), 0)"


def _document():
    """Identity of a row: equal rows are one document."""
    return F.xxhash64("doc_id", "text")


def repeated_passages(suffixes: DataFrame) -> DataFrame:
    """Passages (``doc``, ``line``, ``last_line``) that occur before, in order of ``doc_id`` and place."""
    shared = suffixes.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    ranked = stored(suffixes.join(shared, "rank", "left_semi"), "line-ranks")
    length, found = 1, None
    while True:
        here = ranked.where(f"span < {2 * length} and span + size(last_lines) > {length}").select(
            "doc_id", "doc", "place", "rank", "line", "span", F.posexplode("last_lines").alias("more", "last_line"))
        here = here.withColumn("span", F.expr("span + more")).where(f"span >= {length} and span < {2 * length}").drop("more")
        end = ranked.select("doc", F.col("place").alias("end_place"), F.col("rank").alias("end_rank"))
        intervals = here.withColumn("end_place", F.col("place") + F.col("span") - length).join(end, ["doc", "end_place"])
        passages = _later(intervals)
        found = passages if found is None else found.unionByName(passages)
        if ranked.where(f"span + size(last_lines) > {2 * length}").isEmpty():
            return found
        following = ranked.select("doc", (F.col("place") - length).alias("place"), F.col("rank").alias("next_rank"))
        pairs = ranked.join(following, ["doc", "place"])
        # Ascending ids over the sorted pairs are ranks: a written order, equal for equal pairs.
        classes = pairs.groupBy("rank", "next_rank").agg(F.count("*").alias("n")).where("n > 1").orderBy("rank", "next_rank")
        classes = stored(classes.select("rank", "next_rank", F.monotonically_increasing_id().alias("new_rank")), "line-order")
        ranked = stored(pairs.join(classes, ["rank", "next_rank"]).drop("rank", "next_rank").withColumnRenamed("new_rank", "rank"), "line-ranks")
        length *= 2


def _later(intervals: DataFrame) -> DataFrame:
    """All but the first passage of each interval; one that overlaps the first in its own document stays."""
    key = ["rank", "end_rank", "span"]
    first = intervals.groupBy(*key).agg(F.min(F.struct("doc_id", "doc", "place")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = intervals.join(first, key).where("doc <> first.doc or place >= first.place + span")
    return later.select("doc", "line", "last_line")


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete runs of lines of at least ``min_words`` words that occur earlier, in this text or another.

    Earlier means a smaller ``doc_id``, then an earlier line.  All columns stay
    and ``n_removed_lines`` is added.  A text of which no word is left is
    dropped; null and blank texts stay as they are.  Equal rows count as one
    document and are all kept.
    """
    suffixes = stored(line_suffixes(documents, min_words), "line-suffixes")
    lines = repeated_passages(suffixes).select("doc", F.explode(F.sequence("line", "last_line")).alias("line"))
    removed = stored(lines.groupBy("doc").agg(F.collect_set("line").alias("_removed")), "removed-lines")  # no more than the document's own lines
    joined = documents.drop("n_removed_lines").withColumn("_doc", _document()).join(guarded_broadcast(removed.withColumnRenamed("doc", "_doc")), "_doc", "left")
    left = _once("split(text, '\\n')", "lines", "array_join(transform(array_except(sequence(0, size(lines) - 1), _removed), i -> lines[i]), '\\n')")
    return joined.withColumn("text", F.expr(f"if(_removed is null, text, {left})")).where(
        f"_removed is null or text rlike r'{_WORD}'").withColumn(
        "n_removed_lines", F.coalesce(F.size("_removed"), F.lit(0)).cast("long")).drop("_doc", "_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's documents without passages that repeat earlier ones."""
    return remove_repeats(read_table(spark, folder, "documents"))
