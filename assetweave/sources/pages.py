"""Offset-paged listing responses and exported name-path cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.functions.text import strip_ws
from assetweave.operators.joins import guarded_broadcast

PAGE_FIELDS = "struct<`from`: bigint, size: bigint, totalCount: bigint, data: array<string>>"
GRAPH_FIELDS = "struct<`@graph`: array<string>>"
CURSOR_FIELDS = "struct<next_cursor: string>"


def read_graph_pages(pages: DataFrame, text: str = "value", keep: tuple = ()) -> DataFrame:
    """One record per ``@graph`` element of landed cursor pages (JSON-LD).

    A page without the list (or with null) yields no records.  Each record is
    the element's JSON text, with its place in the page; ``keep`` names page
    columns (e.g. page number, cursor) carried along.
    """
    graph = F.from_json(F.col(text), GRAPH_FIELDS).getField("@graph")
    return pages.select(*keep, F.posexplode(graph).alias("position", "body"))


def next_cursor(pages: DataFrame, text: str = "value") -> DataFrame:
    """The cursor that each page names for the one after it."""
    return pages.select(F.from_json(F.col(text), CURSOR_FIELDS).getField("next_cursor").alias("next_cursor"))


def graph_records(pages: DataFrame, text: str = "value") -> DataFrame:
    """Records of cursor pages (``page_no``, JSON text) with their place, document id and the page's next cursor."""
    cursor = F.from_json(F.col(text), CURSOR_FIELDS).getField("next_cursor")
    records = read_graph_pages(pages.withColumn("next_cursor", cursor), text, keep=("page_no", "next_cursor"))
    asset_id = F.from_json("body", "struct<`@id`: string>").getField("@id")
    return records.select("page_no", F.col("position").alias("ordinal"), "next_cursor", asset_id.alias("asset_id"), "body")


def read_offset_pages(pages: DataFrame, text: str = "value") -> DataFrame:
    """Records of ``{from, size, totalCount, data}`` pages, one row per data element.

    Pages are read in ``from`` order and reading ends after the first page with
    from + size >= totalCount, so later pages are ignored; a missing or null
    data list gives nothing.  Returns (page_from, record) with each element as
    JSON text.
    """
    parsed = pages.select(F.from_json(F.col(text), PAGE_FIELDS).alias("p")).select("p.*")
    last = parsed.filter(F.col("from") + F.col("size") >= F.col("totalCount")).agg(F.min("from").alias("_last"))
    kept = parsed.join(guarded_broadcast(last), F.col("_last").isNull() | (F.col("from") <= F.col("_last")), "inner")
    return kept.select(F.col("from").alias("page_from"), F.explode("data").alias("record"))


def path_cell_items(cell: Column) -> Column:
    """Name-path cell text as a list of trimmed parts.

    The JSON reader also takes single quotes, so it reads exported Python lists
    too.  Other text is split at the first of ``,``, ``|`` and ``;`` it holds;
    blank text has no parts and null stays null.
    """
    text = strip_ws(cell)
    separator = F.when(text.contains(","), ",").when(text.contains("|"), "[|]").otherwise(";")
    listed = F.when(text.startswith("["), F.from_json(text, "array<string>"))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.coalesce(listed, F.split(text, separator)), lambda part: strip_ws(part)))


def parse_path_cells(cells: DataFrame, column: str = "naampad_parts") -> DataFrame:
    """Replace the cell text column by its parsed list of parts."""
    return cells.withColumn(column, path_cell_items(F.col(column)))


def read_asset_csv(spark: SparkSession, path: str, column: str = "naampad_parts") -> DataFrame:
    """Exported asset CSV (all cells text) with the name-path column parsed to a list."""
    return parse_path_cells(spark.read.csv(path, header=True, inferSchema=False), column)
