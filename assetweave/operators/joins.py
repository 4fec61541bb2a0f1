"""Join helpers: size-checked broadcast and feed-order keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated side (bytes) that is shipped to every executor.  Above it
# the join stays a shuffle join and adaptive execution decides at run time.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (no job is run)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def guarded_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its estimated size is within ``limit_bytes``."""
    if estimated_bytes(df) <= limit_bytes:
        return F.broadcast(df)
    return df


def feed_order(page: str = "page_no", position: str = "position") -> Column:
    """Sortable feed position: page first, then place in the page."""
    return F.struct(F.col(page).alias("page_no"), F.col(position).alias("position"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when it has fewer partitions than cores.

    Small landed files hold few row groups, so their scan yields one or two
    partitions; per-row Python work (document normalisation) would then run
    on one or two cores.  A scan above the broadcast limit is never reshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) <= BROADCAST_LIMIT_BYTES and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
