"""Periods in which a board stayed non-conform."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetweave.functions.dates import iso_date
from assetweave.operators.details import board_inspections
from assetweave.operators.inspections import is_non_conform, result_text


def nonconform_periods(inspections: DataFrame) -> DataFrame:
    """From each first failed inspection to the next date on which a board only passed.

    ``inspections`` holds asset_key, keuringsdatum and resultaat.  Rows without
    a valid date or a clear result say nothing.  They are counted per board
    and date first, so the ordered step sees at most one row a day.
    """
    r = result_text(F.col("resultaat"))
    failed = F.when(is_non_conform(r), 1).when(r.contains("conform"), 0)
    dates = (inspections.select(F.col("asset_key").alias("uuid"), iso_date(F.col("keuringsdatum")).alias("datum"), failed.alias("failed"))
             .filter("datum is not null and failed is not null").groupBy("uuid", "datum").agg(F.sum("failed").alias("failed")))
    in_order = Window.partitionBy("uuid").orderBy("datum")
    opens = (F.col("failed") > 0) & (F.lag("failed", 1, 0).over(in_order) == 0)
    numbered = dates.withColumn("opens", opens.cast("int")).withColumn("period", F.sum("opens").over(in_order)).filter("period > 0")
    periods = numbered.groupBy("uuid", "period").agg(
        F.min("datum").alias("opened"), F.min(F.when(F.col("failed") == 0, F.col("datum"))).alias("closed"), F.sum("failed").alias("bad_inspections"))
    return periods.select("uuid", "opened", "closed", "bad_inspections", F.datediff("closed", "opened").alias("days"))


def board_periods(assets: DataFrame, edges: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Non-conform periods of every active board."""
    return nonconform_periods(board_inspections(assets, edges, asset_types))
