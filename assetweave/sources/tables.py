"""Reading the landed tables of one register folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEEDS = ("asset_records", "relation_records", "party_relation_records")
DIMENSIONS = ("asset_types", "relation_types", "supervision_groups", "managers", "contracts", "parties")
SIDE_TABLES = ("plan_links", "location_scores", "infraction_sheet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_in_order(spark: SparkSession, folder: str, name: str, order: str = "_stored_order") -> DataFrame:
    """A landed table with a column that sorts its rows as they are stored: by file name, then by place in the file."""
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return read_table(spark, folder, name).select("*", place.alias(order))
