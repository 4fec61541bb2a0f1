"""Nearest places in the plane, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetweave.sources.stored import written

# Each level of the grid divides a cell into 8 x 8; the lowest one has 2^15 cells a side.
LEVEL_BITS = 3
LEVELS = 5
# The first levels have at most 8^6 cells, whatever the number of places.
SHARED_LEVELS = 3


def _distance(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _with_cells(places: DataFrame) -> DataFrame:
    """Add the cell (``cx``, ``cy``) of the lowest level to places."""
    low_x, low_y, span = places.agg(F.min("x"), F.min("y"), F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).first()
    side = (1 << LEVEL_BITS * LEVELS) - 1

    def cell(value: str, low: float | None) -> Column:
        return F.floor((F.col(value) - F.lit(low)) / F.lit(span or 1.0) * side).cast("int")

    return places.select("*", cell("x", low_x).alias("cx"), cell("y", low_y).alias("cy"))


def nearest_places(origins: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest place to each origin, the smallest key on a tie: origin_key, place_key, distance.

    Both frames hold ``asset_key``, ``x`` and ``y``.  The search goes down a
    grid of places, level by level.  A cell is left out once its nearest
    corner lies farther away than the farthest corner of another cell, which
    surely holds a place.  There is no largest distance.  Places at one
    position count as one.
    """
    grid = written(_with_cells(places.groupBy("x", "y").agg(F.min("asset_key").alias("place_key"))), "places")
    live = origins.select(F.col("asset_key").alias("origin_key"), "x", "y", F.lit(0).alias("px"), F.lit(0).alias("py"))
    per_origin = Window.partitionBy("origin_key")
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        boxes = grid.groupBy(F.shiftright("cx", shift).alias("cx"), F.shiftright("cy", shift).alias("cy")).agg(
            F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
        boxes = boxes.select("*", F.shiftright("cx", LEVEL_BITS).alias("px"), F.shiftright("cy", LEVEL_BITS).alias("py"))
        met = live.join(F.broadcast(boxes) if level <= SHARED_LEVELS else boxes, ["px", "py"])
        outside = [F.greatest(F.col(f"{c}0") - F.col(c), F.col(c) - F.col(f"{c}1"), F.lit(0.0)) for c in "xy"]
        across = [F.greatest(F.abs(F.col(c) - F.col(f"{c}0")), F.abs(F.col(c) - F.col(f"{c}1"))) for c in "xy"]
        bounded = met.withColumn("near", _distance(*outside)).withColumn("far", F.min(_distance(*across)).over(per_origin))
        live = bounded.filter("near <= far").select("origin_key", "x", "y", F.col("cx").alias("px"), F.col("cy").alias("py"))
    there = grid.select(F.col("cx").alias("px"), F.col("cy").alias("py"), "place_key", F.col("x").alias("to_x"), F.col("y").alias("to_y"))
    pairs = live.join(there, ["px", "py"]).select("origin_key", F.struct(
        _distance(F.col("x") - F.col("to_x"), F.col("y") - F.col("to_y")).alias("distance"), "place_key").alias("found"))
    return pairs.groupBy("origin_key").agg(F.min("found").alias("found")).select("origin_key", "found.place_key", "found.distance")
