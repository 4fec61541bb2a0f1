"""Balanced shards by a k-d tree over document metadata.

Documents that share a text are one point, so copies stay in one shard.  The
tree splits at the weighted median of its widest dimension until each leaf is
one shard, so shards hold nearly equal bytes and similar documents.  Medians
are found from sums over ranges of a split key, a few thousand for each node,
whatever the number of documents.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetweave.llm.storage import stored
from assetweave.sources.tables import read_table

SHARDS = 16
DIMENSIONS = ("lang", "source", "length", "arrival")
# A split key holds the place along a dimension above a hash of the text, which splits equal places.
KEY_BITS = 60
STEP_BITS = 12
# A split is close enough when this share of a shard's bytes is left in doubt.
TOLERANCE = 0.001
CHUNK_ROWS = 50_000
_TEXT = ("text_hash", "text_crc32")


class Node(NamedTuple):
    """Shards ``first`` to ``first + shards - 1``; rows up to ``limit`` of ``dimension`` go left."""

    first: int
    shards: int
    dimension: str | None = None
    limit: int = 0
    left: Node | None = None
    right: Node | None = None


def shard_points(documents: DataFrame) -> DataFrame:
    """One row per distinct text with its bytes over all copies and a split key for each dimension."""
    sized = documents.select(
        "doc_id", "lang", "source", *_text_columns(), _size().alias("size"), F.length(F.coalesce("text", F.lit(""))).alias("chars"))
    first = F.min(F.struct("doc_id", "lang", "source", "chars")).alias("first")
    texts = sized.groupBy(*_TEXT).agg(F.sum("size").alias("weight"), first).select(*_TEXT, "weight", "first.*")
    most = F.lit((1 << 28) - 1)
    place = {
        "lang": F.crc32(F.coalesce("lang", F.lit("")).cast("binary")) / 16,
        "source": F.crc32(F.coalesce("source", F.lit("")).cast("binary")) / 16,
        "length": F.log2(F.col("chars") + 1) / 40 * most,
        "arrival": F.pmod(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.lit(1 << 40)) / F.lit(1 << 12),
    }
    tie = F.pmod(F.xxhash64(*_TEXT), F.lit(1 << 32))
    return texts.select(*_TEXT, "weight", *[(F.shiftleft(F.least(value.cast("long"), most.cast("long")), 32) + tie).alias(name) for name, value in place.items()])


def _text_columns() -> list[Column]:
    whole = F.coalesce("text", F.lit(""))
    return [F.xxhash64(whole).alias("text_hash"), F.crc32(whole.cast("binary")).alias("text_crc32")]


def _size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _number(node: Node, leaf) -> Column:
    """The row's value of ``leaf`` at the end of its way down the tree."""
    if node.dimension is None:
        return F.lit(leaf(node))
    return F.when(F.col(node.dimension) <= node.limit, _number(node.left, leaf)).otherwise(_number(node.right, leaf))


def grow_tree(points: DataFrame, shards: int = SHARDS) -> Node:
    """Split all leaves of a level at once until each is one shard."""
    tree = Node(0, shards)
    for _ in range(math.ceil(math.log2(max(1, shards)))):
        placed = points.withColumn("node", _number(tree, lambda leaf: leaf.first))
        spans = [F.max(d) - F.min(d) for d in DIMENSIONS]
        stats = {row[0]: row[1:] for row in placed.groupBy("node").agg(F.sum("weight"), *spans).collect()}
        leaves = {leaf.first: leaf for leaf in _leaves(tree) if leaf.shards > 1}
        widest = {first: max(DIMENSIONS, key=lambda d: (stats[first][1 + DIMENSIONS.index(d)] if first in stats else 0)) for first in leaves}
        limits = _medians(placed, {first: (widest[first], (stats[first][0] if first in stats else 0), leaf.shards) for first, leaf in leaves.items()})
        tree = _split(tree, widest, limits)
    return tree


def _leaves(node: Node) -> list[Node]:
    return [node] if node.dimension is None else [*_leaves(node.left), *_leaves(node.right)]


def _split(node: Node, widest: dict[int, str], limits: dict[int, int]) -> Node:
    if node.dimension is not None:
        return node._replace(left=_split(node.left, widest, limits), right=_split(node.right, widest, limits))
    if node.shards == 1:
        return node
    half = node.shards // 2
    return Node(node.first, node.shards, widest[node.first], limits[node.first], Node(node.first, half), Node(node.first + half, node.shards - half))


def _medians(placed: DataFrame, nodes: dict[int, tuple[str, int, int]]) -> dict[int, int]:
    """For each node the key of its dimension up to which its left shards' part of the weight lies.

    Each round sums the weight over equal ranges of the range in doubt.
    """
    low = dict.fromkeys(nodes, 0)
    before = dict.fromkeys(nodes, 0)
    open_nodes, bits = set(nodes), KEY_BITS
    while open_nodes and bits > 0:
        bits -= STEP_BITS
        key = F.lit(None).cast("long")
        for first in sorted(open_nodes):
            column = F.col(nodes[first][0])
            inside = (F.col("node") == first) & (column >= low[first]) & (column < low[first] + (1 << (bits + STEP_BITS)))
            key = F.when(inside, F.shiftright(column - low[first], bits)).otherwise(key)
        sums = placed.withColumn("range", key).where("range is not null").groupBy("node", "range").agg(F.sum("weight").alias("weight"))
        ranges: dict[int, dict[int, int]] = {first: {} for first in open_nodes}
        for row in sums.collect():
            ranges[row.node][row.range] = row.weight
        for first in sorted(open_nodes):
            _, weight, shards = nodes[first]
            wanted = weight * (shards // 2) / shards
            for number, part in sorted(ranges[first].items()):
                if before[first] + part > wanted:
                    low[first] += number << bits
                    if part <= TOLERANCE * weight / shards:
                        open_nodes.discard(first)
                    break
                before[first] += part
            else:
                low[first] += 1 << (bits + STEP_BITS)
                open_nodes.discard(first)
    return {first: limit - 1 for first, limit in low.items()}


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document its ``shard`` and its ``slot`` there, gapless from 0, with ``size`` and ``text_crc32``.

    ``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; null
    metadata is a value of its own and a null text has size 1.  Shards differ by
    little more than the weight of one text with all its copies.
    """
    points = stored(shard_points(documents), "shard-points")
    placed = points.select(*_TEXT, _number(grow_tree(points, shards), lambda leaf: leaf.first).alias("shard"))
    sized = documents.select("doc_id", _size().alias("size"), *_text_columns())
    # Slots are counted in chunks of bounded size, which start where the ones before them end.
    chunks = F.lit(max(1, points.count() // (shards * CHUNK_ROWS)))
    rows = stored(sized.join(placed, list(_TEXT)).withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_hash"), chunks)), "shard-rows")
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "chunk").count().select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_hash"))
    return rows.withColumn("place", place).join(starts, ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal a folder's documents into shards of nearly equal bytes."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
