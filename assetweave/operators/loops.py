"""Loops in relations: assets that lead back to themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetweave.sources.stored import written


def relation_loops(edges: DataFrame) -> DataFrame:
    """Assets that reach each other over ``edges`` (``src_key`` to ``dst_key``): asset_key, loop_id, size.

    Each asset learns the smallest key that reaches it and the smallest one
    that it reaches.  If they are the same, it shares a loop with that asset,
    which names the loop.  All others of a loop agree on both keys, so only
    relations between assets that agree go on to the next pass.  An asset in
    no other loop counts only with a relation to itself.
    """
    links = written(edges.filter("src_key is not null and dst_key is not null").select("src_key", "dst_key").distinct(), "loop-links")
    found = links.filter("src_key = dst_key").select(F.col("src_key").alias("asset_key"), F.col("src_key").alias("loop_id"), F.lit(True).alias("to_itself"))
    steps = links.filter("src_key <> dst_key")
    while not steps.isEmpty():
        keys = _smallest_keys(steps)
        found = found.union(keys.filter("before = after").select("asset_key", "before", F.lit(False)))
        still = keys.filter("before <> after").select("asset_key", F.struct("before", "after").alias("keys"))
        steps = written(steps.join(still.toDF("src_key", "src_keys"), "src_key").join(still.toDF("dst_key", "dst_keys"), "dst_key")
                        .filter("src_keys = dst_keys").select("src_key", "dst_key"), "loop-links")
    members = found.groupBy("asset_key").agg(F.min("loop_id").alias("loop_id"), F.max("to_itself").alias("to_itself"))
    members = written(members, "loop-members")
    sizes = members.groupBy("loop_id").agg(F.count("*").alias("size"))
    return members.join(sizes, "loop_id").filter("size > 1 or to_itself").select("asset_key", "loop_id", "size")


def _smallest_keys(steps: DataFrame) -> DataFrame:
    """Per asset the smallest key ``before`` it and ``after`` it along ``steps``, its own included.

    In each round only keys that became smaller are passed on.
    """
    along = steps.select(F.lit("before").alias("side"), F.col("src_key").alias("asset_key"), F.col("dst_key").alias("next_key"))
    against = steps.select(F.lit("after").alias("side"), F.col("dst_key").alias("asset_key"), F.col("src_key").alias("next_key"))
    ways = along.union(against)
    ends = ways.select("asset_key").distinct().select(F.explode(F.array(F.lit("before"), F.lit("after"))).alias("side"), "asset_key")
    keys = written(ends.select("side", "asset_key", F.col("asset_key").alias("smallest"), F.lit(True).alias("changed")), "loop-keys")
    while not keys.filter("changed").isEmpty():
        passed = keys.filter("changed").join(ways, ["side", "asset_key"]).groupBy("side", F.col("next_key").alias("asset_key")).agg(F.min("smallest").alias("smallest"))
        both = keys.select("side", "asset_key", "smallest", F.col("smallest").alias("old")).union(passed.withColumn("old", F.lit(None).cast("string")))
        keys = written(both.groupBy("side", "asset_key").agg(F.min("smallest").alias("smallest"), F.max("old").alias("old"))
                       .select("side", "asset_key", "smallest", (F.col("smallest") < F.col("old")).alias("changed")), "loop-keys")
    return keys.groupBy("asset_key").agg(*[F.min(F.when(F.col("side") == side, F.col("smallest"))).alias(side) for side in ("before", "after")])
