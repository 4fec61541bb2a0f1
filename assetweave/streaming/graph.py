"""Keeps assets, relations and typed edge sets in step with the running feeds.

A batch of either feed updates its own table first and then every edge that it
touches, so the edge sets agree with both tables after each batch.  Spark
saves the feed's position only afterwards.  A batch that is run again after a
stop writes the same rows anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.functions.documents import assemble_documents, document_parts
from assetweave.operators.assets import OPTIONAL_COLUMNS, asset_batch, assets_from_documents, known_type_versions
from assetweave.operators.joins import feed_order
from assetweave.operators.relations import derive_typed_edges, load_asset_relations
from assetweave.operators.tables import best_per_key, upsert
from assetweave.sources.stored import exists, load_state
from assetweave.streaming.incremental import (
    DELTAS, MANIFEST, StateWriter, follow_files, latest_per_edge, read_state, reduce_asset_nodes)


class KeyedTable:
    """A table of changes of which the last row of each key counts."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.spark = spark
        self.path = path
        self.key = key
        self.changes = StateWriter(spark, path, self._latest)
        deltas = os.path.join(path, DELTAS)
        last = spark.read.parquet(deltas).agg(F.max("batch")).first()[0] if exists(spark, deltas) else None
        self.number = max(-1 if last is None else last, load_state(spark, os.path.join(path, MANIFEST)).get("upto", -1))

    def _latest(self, rows: DataFrame) -> DataFrame:
        return best_per_key(rows, self.key, F.col("ord"))

    def put(self, rows: DataFrame) -> None:
        """Insert or replace whole rows."""
        self.changes.append(self.number + 1, rows.withColumn("ord", F.lit(self.number + 1)))
        self.number += 1

    def read(self) -> DataFrame | None:
        rows = read_state(self.spark, self.path, self._latest)
        return None if rows is None else rows.drop("ord")


class GraphSync:
    """The stored graph below ``out``, which starts from the assets of an earlier load and no relations.

    ``follow`` processes what the feeds' folders hold and can be called again,
    also by a new object, when more files have arrived.
    """

    def __init__(self, spark: SparkSession, out: str, earlier: DataFrame, asset_types: DataFrame, relation_types: DataFrame,
                 managers: DataFrame) -> None:
        self.spark = spark
        self.out = out
        self.asset_types = asset_types
        self.relation_types = relation_types
        self.managers = managers
        self.asset_table = KeyedTable(spark, os.path.join(out, "assets"), "asset_key")
        self.edge_table = KeyedTable(spark, os.path.join(out, "edges"), "edge_key")
        self.documents = StateWriter(spark, os.path.join(out, "documents"), reduce_asset_nodes)
        self.relation_table = StateWriter(spark, os.path.join(out, "relations"), latest_per_edge)
        if self.asset_table.number < 0:
            self.asset_table.put(earlier.select("asset_key", "assettype_key", *OPTIONAL_COLUMNS))

    def assets(self) -> DataFrame:
        """Stored assets, those that no feed mentions included."""
        return self.asset_table.read()

    def relations(self) -> DataFrame | None:
        """Latest version of every relation (None before the first batch)."""
        return read_state(self.spark, self.relation_table.state_dir, latest_per_edge)

    def edges(self) -> DataFrame:
        """Active relations of the typed edge sets between active stored assets."""
        rows = self.edge_table.read()
        if rows is None:
            return self.spark.createDataFrame([], "edge_type string, edge_key string, src_key string, dst_key string")
        return rows.filter(F.col("edge_type").isNotNull()).select("edge_type", "edge_key", "src_key", "dst_key")

    def follow(self, asset_feed: str, relation_feed: str, max_files: int | None = None) -> DataFrame:
        """Process all available files of both feeds, write one edge set per type and return all of them."""
        follow_files(self.spark, asset_feed, os.path.join(self.out, "asset-position"), self._take_assets, max_files)
        follow_files(self.spark, relation_feed, os.path.join(self.out, "relation-position"), self._take_relations, max_files)
        published = os.path.join(self.out, "edge-sets", f"upto-{self.edge_table.number:08d}")
        edges = self.edges()
        edges.write.mode("ignore").partitionBy("edge_type").parquet(published)
        return self.spark.read.schema(edges.schema).parquet(published).select(edges.columns)

    def _take_assets(self, batch: DataFrame, batch_id: int) -> None:
        versions = known_type_versions(batch, self.asset_types)
        keys = self.documents.append(batch_id, document_parts(versions, "asset_key", feed_order())).select("asset_key").distinct()
        parts = read_state(self.spark, self.documents.state_dir, lambda parts: parts.join(keys, "asset_key", "left_semi"))
        current = assets_from_documents(assemble_documents(parts, "asset_key"), self.asset_types, self.managers)
        stored = self.assets().join(keys, "asset_key", "left_semi")
        self.asset_table.put(upsert(stored, asset_batch(current), "asset_key", supplied="supplied"))
        relations = self.relations()
        if relations is not None:
            ends = [relations.join(keys.toDF(end), end, "left_semi") for end in ("src_key", "dst_key")]
            self._refresh(ends[0].unionByName(ends[1]).dropDuplicates(["edge_key"]))

    def _take_relations(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self.relation_table.append(batch_id, load_asset_relations(batch, self.relation_types))
        self._refresh(self.relations().join(fresh.select("edge_key"), "edge_key", "left_semi"))

    def _refresh(self, relations: DataFrame) -> None:
        """Put the edges of the given relations; one that is in no edge set (any more) has no type."""
        self.edge_table.put(relations.select("edge_key").join(derive_typed_edges(relations, self.assets()), "edge_key", "left"))
