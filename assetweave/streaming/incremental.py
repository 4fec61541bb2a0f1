"""Restartable file-stream loads of the asset and relation feeds.

Each load reads landed feed files with ``readStream`` and processes every
available file with ``trigger(availableNow=True)``.  ``foreachBatch`` reduces
the micro-batch and writes it as a delta folder named after the batch id;
Spark saves the stream position (its commit log) only after the batch
function returns.  A restart therefore resumes after the last finished
batch, and a replayed batch id rewrites the same delta, so replays change
nothing.

The stored state is mergeable, so the table does not depend on batch
boundaries or on the order in which versions arrive, and a batch never
rereads or rewrites what earlier batches stored (cost per batch grows with
the batch, not with the table):

* assets keep their versions, merged where several came together (see ``functions.documents``);
* edges keep the latest version per edge key (a ``max_by`` on feed order).

Readers reduce the base and the deltas together.  A running load folds the
deltas into a new base from time to time and removes what that replaced.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.functions.documents import assemble_documents, document_parts, reduce_parts
from assetweave.operators.assets import assets_from_documents, known_type_versions
from assetweave.operators.joins import feed_order
from assetweave.sources.stored import exists, hadoop_path, load_state, save_state

FEED_SCHEMA = "page_no bigint, position int, cursor string, fetched_at timestamp, body string"
MANIFEST = "_base.json"
DELTAS = "delta"
COMPACT_EVERY = 20


def _stored_parts(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Base (if any) and the deltas written after it, unreduced."""
    manifest = load_state(spark, os.path.join(state_dir, MANIFEST))
    parts = []
    delta_dir = os.path.join(state_dir, DELTAS)
    if exists(spark, delta_dir):
        deltas = spark.read.parquet(delta_dir)
        if "upto" in manifest:
            deltas = deltas.filter(F.col("batch") > F.lit(manifest["upto"]))
        parts.append(deltas.drop("batch"))
    if "base" in manifest:
        parts.append(spark.read.parquet(manifest["base"]))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_state(spark: SparkSession, state_dir: str, reduce) -> DataFrame | None:
    """The current state: base and later deltas reduced together (None before the first batch)."""
    parts = _stored_parts(spark, state_dir)
    return None if parts is None else reduce(parts)


def compact_state(spark: SparkSession, state_dir: str, reduce) -> str | None:
    """Fold the base and all deltas so far into a new base; returns its folder.

    Readers switch to the new base (and to deltas written after it) when the
    manifest is replaced.
    """
    delta_dir = os.path.join(state_dir, DELTAS)
    if not exists(spark, delta_dir):
        return None
    upto = spark.read.parquet(delta_dir).agg(F.max("batch")).first()[0]
    merged = read_state(spark, state_dir, reduce)
    base = os.path.join(state_dir, f"base-{uuid.uuid4().hex[:12]}")
    merged.write.parquet(base)
    save_state(spark, os.path.join(state_dir, MANIFEST), {"base": base, "upto": int(upto)})
    return base


class StateWriter:
    """Appends the batches of one run to a stored state and keeps the state small.

    After every ``compact_every`` batches the deltas are folded into a new
    base.  Folders that this run wrote and that a base has replaced are removed
    at the compaction after that one, so frames read in between keep working.
    Folders of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, state_dir: str, reduce, compact_every: int = COMPACT_EVERY) -> None:
        self.spark = spark
        self.state_dir = state_dir
        self.reduce = reduce
        self.compact_every = compact_every
        self.written: list[str] = []
        self.replaced: list[str] = []

    def append(self, batch_id: int, fresh: DataFrame) -> DataFrame:
        """Write a batch and return it as read back; the same batch again replaces its first writing."""
        folder = os.path.join(self.state_dir, DELTAS, f"batch={batch_id}")
        fresh.write.mode("overwrite").parquet(folder)
        self.written.append(folder)
        if len(self.written) > self.compact_every:
            base = compact_state(self.spark, self.state_dir, self.reduce)
            for old in self.replaced:
                path, fs = hadoop_path(self.spark, old)
                fs.delete(path, True)
            self.replaced, self.written = self.written, [base]
        return self.spark.read.schema(fresh.schema).parquet(folder)


def follow_files(spark: SparkSession, source_dir: str, checkpoint: str, handle, max_files: int | None) -> None:
    """Hand all files of a folder that are new to ``checkpoint`` to ``handle``, in batches, then stop."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(source_dir).writeStream
             .foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def dealt_out(batch: DataFrame) -> DataFrame:
    """The feed rows of a batch on all cores; a few files may hold one row group each, which only one task can read."""
    return batch.repartition(batch.sparkSession.sparkContext.defaultParallelism, "page_no", "position")


def incremental_asset_load(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                           asset_types: DataFrame, max_files: int | None = None, compact_every: int = COMPACT_EVERY) -> None:
    """Stream asset feed files into the stored versions (restartable, idempotent)."""
    state = StateWriter(spark, state_dir, reduce_asset_nodes, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = known_type_versions(dealt_out(batch), asset_types)
        state.append(batch_id, document_parts(versions, "asset_key", feed_order()))

    follow_files(spark, source_dir, checkpoint, handle, max_files)


def loaded_edges(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current edge rows (latest version per edge key) from the stored state."""
    edges = read_state(spark, state_dir, latest_per_edge)
    if edges is None:
        raise ValueError(f"no edge batch has been loaded into {state_dir}")
    return edges


def loaded_assets(spark: SparkSession, state_dir: str, asset_types: DataFrame, managers: DataFrame) -> DataFrame:
    """Current asset rows assembled from the stored versions."""
    parts = _stored_parts(spark, state_dir)
    if parts is None:
        raise ValueError(f"no asset batch has been loaded into {state_dir}")
    return assets_from_documents(assemble_documents(parts, "asset_key"), asset_types, managers)


def reduce_asset_nodes(df: DataFrame) -> DataFrame:
    """Reduction of stored asset versions to one row per asset."""
    return reduce_parts(df, "asset_key")


def latest_per_edge(df: DataFrame) -> DataFrame:
    """Reduction of stored edge rows: the latest version (greatest ``ord``) per edge key."""
    cols = [c for c in df.columns if c not in ("edge_key", "ord")]
    latest = df.groupBy("edge_key").agg(F.max_by(F.struct(*cols, "ord"), "ord").alias("e"))
    return latest.select("edge_key", *[F.col(f"e.{c}").alias(c) for c in cols], F.col("e.ord").alias("ord"))


def incremental_edge_load(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                          to_edges, max_files: int | None = None, compact_every: int = COMPACT_EVERY) -> None:
    """Stream relation feed files into the stored edge table (latest version per key).

    ``to_edges`` turns a batch of feed rows into edge rows with ``edge_key``
    and ``ord`` (feed position), e.g. a bound ``load_asset_relations``.
    """
    state = StateWriter(spark, state_dir, latest_per_edge, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.append(batch_id, to_edges(batch))

    follow_files(spark, source_dir, checkpoint, handle, max_files)
