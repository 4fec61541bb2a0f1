"""Keyed table maintenance: upsert, patch, insert-only, best row per key, distinct unions.

Stored tables are immutable Parquet snapshots; each operation returns the next
snapshot as a DataFrame, which the caller writes to a new folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, key: str | list[str], order: Column, keep: str = "max") -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order``.

    A partial aggregate (``max_by`` / ``min_by`` of the whole row), so a hot
    key is reduced map-side instead of being sorted as one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if keep == "max" else F.min_by
    best = df.groupBy(*keys).agg(pick(F.struct(*rest), order).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def upsert(target: DataFrame | None, batch: DataFrame, key: str, order: Column | None = None, supplied: str | None = None,
           action: str | None = None, insert: bool = True) -> DataFrame:
    """Insert new keys and update the supplied attributes of existing ones.

    Within the batch the latest row per key (by ``order``) wins.  A column the
    batch supplies replaces the stored value (an explicit null included); a
    stored column the batch lacks keeps its value; new batch columns are added.
    ``supplied`` names a batch column that lists the columns which each row
    supplies, for batches whose rows leave out different ones.  ``action``
    adds a column that says what became of the row: 'inserted', 'updated',
    'unchanged' or 'kept' (not in the batch).  Without ``insert`` only
    existing keys are patched.
    """
    if order is not None:
        batch = best_per_key(batch, key, order)
    if target is None:
        target = batch.drop(supplied or "").limit(0)
    if action:
        target = target.drop(action)
    columns = [c for c in batch.columns if c not in (key, supplied)]
    t = target.withColumn("_stored", F.lit(True)).alias("t")
    b = batch.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full" if insert else "left")
    in_batch, stored = F.col("_in_batch").isNotNull(), F.col("_stored").isNotNull()
    changed, out = F.lit(False), []
    for c in columns:
        new = F.col(f"b.{c}")
        if c in target.columns:
            given = in_batch & F.array_contains(f"b.{supplied}", c) if supplied else in_batch
            new = F.when(given, new).otherwise(F.col(f"t.{c}"))
            changed = changed | ~new.eqNullSafe(F.col(f"t.{c}"))
        else:
            changed = changed | new.isNotNull()
        out.append(new.alias(c))
    out += [F.col(f"t.{c}").alias(c) for c in target.columns if c != key and c not in columns]
    if action:
        out.append(F.when(~stored, "inserted").when(~in_batch, "kept").when(changed, "updated").otherwise("unchanged").alias(action))
    return joined.select(F.coalesce(F.col(f"b.{key}"), F.col(f"t.{key}")).alias(key), *out)


def update_by_key(target: DataFrame, patch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Patch the named columns of existing rows; keys absent from the target are ignored."""
    p = patch.select(F.col(key).alias("_pk"), *[F.col(c).alias(f"_p_{c}") for c in columns],
                     F.lit(True).alias("_hit"))
    joined = target.join(p, target[key] == p["_pk"], "left")
    out = [F.when(F.col("_hit"), F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in target.columns]
    return joined.select(*out)


def insert_if_absent(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Existing rows unchanged; batch rows whose key is not stored are added."""
    if target is None:
        return batch
    return target.unionByName(batch.join(target.select(key), key, "left_anti"), allowMissingColumns=True)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Distinct rows of several candidate sets with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def except_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not in a key set (NOT IN over distinct keys, as an anti join)."""
    return df.join(keys.select(key).distinct(), key, "left_anti")
