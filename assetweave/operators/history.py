"""Change history of assets: which attributes each delivered version changed.

The versions of an asset are merged one after the other in feed order, and each
value is compared with what the merged document held before.  An asset with
very many versions is followed in stretches of pages, each of which starts from
the document merged so far, so its versions never meet in one place.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetweave.functions.documents import (
    PATH_SEP, attribute_path, document_parts, merge_nodes, merged_document, merged_part, read_members, reduce_parts)
from assetweave.operators.assets import known_type_versions
from assetweave.operators.joins import feed_order, guarded_broadcast
from assetweave.sources.stored import written

STRETCH_PAGES = 64
# Assets with more versions are followed in stretches.
MANY_VERSIONS = 5000
OUT_ROWS = 1000


def _comparable(value):
    """Numbers of equal value become equal, at any depth."""
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, list):
        return [_comparable(item) for item in value]
    if isinstance(value, dict):
        return {key: _comparable(item) for key, item in value.items()}
    return value


def _digest(value) -> bytes:
    text = json.dumps(_comparable(value), ensure_ascii=False, separators=(",", ":"), sort_keys=True)
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _same(old, new) -> bool:
    return old == new if isinstance(old, str) and isinstance(new, str) else _digest(old) == _digest(new)


def _merge_value(level: dict, key: str, new) -> bool:
    """Merge ``new`` into ``level[key]`` and say whether that changed it."""
    if key not in level:
        level[key] = new
        return True
    old = level[key]
    if isinstance(old, dict) and isinstance(new, dict):
        return any([_merge_value(old, name, value) for name, value in new.items()])
    level[key] = new
    return isinstance(old, dict) or isinstance(new, dict) or not _same(old, new)


def merge_version(merged: dict, body: str) -> list[str]:
    """Merge a version into the normalised document ``merged``; returns the attributes, named as written, that it changed."""
    names: dict[tuple, list] = {}
    values: dict[tuple, object] = {}
    for name, value in read_members(body):
        path = attribute_path(name)
        names.setdefault(path, []).append(name)
        values[path] = value
    changed: set = set()
    for path, value in values.items():
        level = merged
        if len(path) > 1:
            level = merged[path[0]] = merged[path[0]] if isinstance(merged.get(path[0]), dict) else {}
        if _merge_value(level, path[-1], value):
            changed.update(names[path])
    return sorted(changed)


def _python_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), OUT_ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, OUT_ROWS).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, OUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def _starts(versions: DataFrame) -> DataFrame:
    """For each stretch of an asset the number of versions before it (``start``) and the document merged from them (``body``)."""
    keyed = versions.withColumn("part_key", F.concat_ws(PATH_SEP, "asset_key", F.col("stretch").cast("string")))
    counts = keyed.groupBy("part_key", "asset_key", "stretch").agg(F.count_distinct("page_no", "position").alias("n"))
    parts = reduce_parts(document_parts(keyed, "part_key", feed_order()), "part_key").join(counts, "part_key")
    schema = pa.schema([("asset_key", pa.string()), ("stretch", pa.int64()), ("start", pa.int64()), ("body", pa.string())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for key, stretches in groupby(_python_rows(batches), lambda row: row[0]):
                merged: dict = {}
                start = 0
                for _, stretch, n, *part in stretches:
                    yield key, stretch, start, merged_document(merged)
                    merge_nodes(merged, merged_part([tuple(part)]))
                    start += n
        return _batches(rows(), schema)

    return (parts.select("asset_key", "stretch", "n", "page_no", "position", "body", "nodes").repartition("asset_key")
            .sortWithinPartitions("asset_key", "stretch").mapInArrow(add_up, "asset_key string, stretch long, start long, body string"))


def version_entries(versions: DataFrame) -> DataFrame:
    """All versions with their stretch, and a row without a place for what came before each stretch of an asset with many."""
    if "fetched_at" not in versions.columns:
        versions = versions.withColumn("fetched_at", F.lit(None).cast("timestamp"))
    versions = versions.filter("asset_key is not null and page_no is not null")
    often = versions.groupBy("asset_key").agg(F.count("*").alias("n")).filter(F.col("n") > MANY_VERSIONS)
    # Few assets have so many; written first, so that their number is known when the joins are planned.
    often = guarded_broadcast(written(often.select("asset_key", F.lit(True).alias("often")), "frequent-assets"))
    page_stretch = F.floor(F.col("page_no") / STRETCH_PAGES).cast("long")
    starts = _starts(versions.join(often, "asset_key", "left_semi").withColumn("stretch", page_stretch))
    placed = versions.join(often, "asset_key", "left").select(
        "asset_key", F.when(F.col("often"), page_stretch).otherwise(F.lit(0)).alias("stretch"), "page_no", "position",
        F.unix_micros("fetched_at").alias("fetched"), F.lit(0).cast("long").alias("start"), "body")
    return placed.unionByName(starts, allowMissingColumns=True)


def followed_versions(entries: DataFrame) -> DataFrame:
    """Every version with its number and the attributes that it changed, in code point order."""
    schema = pa.schema([("asset_key", pa.string()), ("version", pa.int64()), ("page_no", pa.int64()), ("position", pa.int32()),
                        ("fetched", pa.int64()), ("changed", pa.list_(pa.string()))])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (key, _), versions in groupby(_python_rows(batches), lambda row: row[:2]):
                merged: dict = {}
                number, last = 0, None
                for _, _, page, position, fetched, start, body in versions:
                    if page is None:
                        merged, number = json.loads(body), start
                    elif (page, position) != last:  # replays follow each other
                        number, last = number + 1, (page, position)
                        yield key, number, page, position, fetched, merge_version(merged, body)
        return _batches(rows(), schema)

    rows = entries.select("asset_key", "stretch", "page_no", "position", "fetched", "start", "body").repartition("asset_key", "stretch")
    followed = rows.sortWithinPartitions("asset_key", "stretch", "page_no", "position", "fetched").mapInArrow(
        follow, "asset_key string, version long, page_no long, position int, fetched long, changed array<string>")
    return followed.select("asset_key", "version", "page_no", "position", F.timestamp_micros("fetched").alias("fetched_at"), "changed")


def changed_attributes(entries: DataFrame) -> DataFrame:
    """The versions (``page_no``, ``position``) that changed something, with the attributes they changed."""
    return followed_versions(entries).filter(F.size("changed") > 0).select("page_no", "position", "changed")


def asset_history(records: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Every version of every asset in feed order, with the attributes that it changed.

    Versions of unknown type are left out and replayed rows count once.  An
    attribute that a version leaves out is unchanged.
    """
    return followed_versions(version_entries(known_type_versions(records, asset_types)))
