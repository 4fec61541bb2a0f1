"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is all that the
stage before kept and ``folder`` holds the other tables, and returns a
DataFrame.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.llm import bpe, decontamination, jaccard_join, line_dedup, quality_rules
from assetweave.llm.storage import stored
from assetweave.operators.joins import guarded_broadcast
from assetweave.sources.tables import read_table


def _row() -> Column:
    """Identity of a row, in order of ``doc_id`` with null last; never null itself."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))


def _identified(docs: DataFrame) -> DataFrame:
    """The texts with their row's identity as ``doc_id``."""
    return docs.select(_row().alias("doc_id"), "text")


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows whose identity isn't listed as ``doc_id``."""
    listed = stored(unwanted.select(F.col("doc_id").alias("_row")).distinct(), "unwanted")
    return docs.withColumn("_row", _row()).join(guarded_broadcast(listed), "_row", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that fail the base rules or that the weighted votes find bad."""
    counted = quality_rules.text_counts(_identified(docs)).drop("text")
    return _without(docs, quality_rules.judge(stored(counted, "text-counts")).where("not kept"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that occur earlier; a text that is nothing else goes."""
    left = line_dedup.remove_repeats(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word shingles.

    Of rows with equal id and text one stays.
    """
    found = stored(jaccard_join.near_duplicates(_identified(docs)), "near-duplicates")
    others = found.where("component_id <> doc_id").select("doc_id")
    copies = found.where("component_id = doc_id and n_shingles > 0").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    copies = stored(copies.select("doc_id"), "copies")
    if copies.isEmpty():
        return _without(docs, others)
    copied = docs.withColumn("_row", _row()).join(guarded_broadcast(copies.withColumnRenamed("doc_id", "_row")), "_row", "left_semi")
    return _without(docs, others.union(copies)).union(copied.dropDuplicates(["_row"]).select(*docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark phrases cover to a twentieth or more."""
    return _without(docs, decontamination.contamination(_identified(docs), read_table(spark, folder, "benchmark")).where("contaminated"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts, as little-endian unsigned 32-bit integers."""
    coded = bpe.encode(docs, bpe.read_ranks())
    return coded.drop("text").withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over a folder's documents, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
