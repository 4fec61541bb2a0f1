"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from assetweave.session import scratch_path, ship_package


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once and return it as read back.

    What follows starts from the written table: nothing upstream runs twice,
    and a lost executor costs one read.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex[:12]}")
    ship_package(df.sparkSession)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
