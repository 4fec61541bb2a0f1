"""Distributed global ranking without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, coarse: list[Column], fine: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position by ``coarse``, then ``fine`` (together a total order).

    Rows with equal ``coarse`` values are a group that one task can sort, such
    as those whose key starts alike.  A row's position is its place in its
    group plus the rows of all groups before it, so it depends on the values
    alone and not on how Spark deals out the rows.  Only one count for each
    group meets in a single task.  Coarse values order ascending.
    """
    keys = [f"_group{k}" for k in range(len(coarse))]
    grouped = df.withColumns(dict(zip(keys, coarse)))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy(*keys).count().select(
        *[F.col(k).alias(f"{k}_of") for k in keys], F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    placed = grouped.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*fine)))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys]
    return placed.join(starts, same).withColumn(name, (F.col("_start") + F.col("_place")).cast("int")).select(*df.columns, name)
