import json

import pytest
from pyspark.sql import functions as F

from assetweave.functions import geometry as G
from assetweave.operators import tables as TB
from assetweave.sources.pages import read_graph_pages


def test_upsert_updates_supplied_attributes_only(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, n int, s string")
    batch = spark.createDataFrame([("a", None, 1), ("a", 5, 2), ("c", 7, 1)], "k string, n int, o int")
    # a supplied null replaces the stored value; an unsupplied column keeps it
    plain = spark.createDataFrame([("a", None), ("c", 7)], "k string, n int")
    out = {r.k: (r.n, r.s) for r in TB.upsert(target, plain, "k").collect()}
    assert out == {"a": (None, "x"), "b": (2, "y"), "c": (7, None)}
    latest = TB.upsert(target, batch, "k", F.col("o")).select("k", "n", "s").collect()
    assert {r.k: (r.n, r.s) for r in latest} == {"a": (5, "x"), "b": (2, "y"), "c": (7, None)}
    again = TB.upsert(TB.upsert(target, batch, "k", F.col("o")), batch, "k", F.col("o")).select("k", "n", "s")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, latest))


def test_patch_insert_best_and_sets(spark):
    target = spark.createDataFrame([("a", 1, True), ("b", 2, False)], "k string, n int, f boolean")
    patch = spark.createDataFrame([("a", False), ("z", True)], "k string, f boolean")
    assert sorted(map(tuple, TB.update_by_key(target, patch, "k", ["f"]).collect())) == [("a", 1, False), ("b", 2, False)]
    batch = spark.createDataFrame([("a", 9, True), ("c", 3, True)], "k string, n int, f boolean")
    assert sorted(map(tuple, TB.insert_if_absent(target, batch, "k").collect())) == [
        ("a", 1, True), ("b", 2, False), ("c", 3, True)]
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z")], "k string, o int, v string")
    assert sorted(map(tuple, TB.best_per_key(rows, "k", F.col("o")).collect())) == [("a", 3, "y"), ("b", 2, "z")]
    assert TB.union_distinct(rows, rows).count() == 3
    assert TB.except_keys(rows, rows.filter("k = 'a'"), "k").count() == 1


def test_graph_pages(spark):
    pages = spark.createDataFrame([
        (1, '{"@graph": [{"@id": "a"}, {"@id": "b"}]}'), (2, '{"other": 1}'), (3, '{"@graph": null}')],
        "page_no long, value string")
    rows = read_graph_pages(pages, keep=("page_no",)).collect()
    assert [(r.page_no, r.position, json.loads(r.body)["@id"]) for r in rows] == [(1, 0, "a"), (1, 1, "b")]


@pytest.mark.parametrize("wkt,kind,depth", [
    ("SRID=3812;POINT Z(649328 665262 7)", "Point", 0),
    ("LINESTRING (649328 665262, 650000 666000)", "LineString", 1),
    ("POLYGON ((649328 665262, 650000 665262, 650000 666000, 649328 665262))", "Polygon", 2),
    ("MULTIPOINT ((649328 665262), (650000 666000))", "MultiPoint", 1),
    ("MULTIPOLYGON (((649328 665262, 650000 665262, 650000 666000, 649328 665262)))", "MultiPolygon", 3),
])
def test_wkt_to_geojson(spark, wkt, kind, depth):
    df = spark.createDataFrame([(wkt,)], "wkt string")
    geo = json.loads(G.with_geojson(df, "wkt", "g").first().g)
    assert geo["type"] == kind
    c = geo["coordinates"]
    for _ in range(depth):
        c = c[0]
    assert c[0] == pytest.approx(G.LON_0, abs=0.02) and c[1] == pytest.approx(G.LAT_0, abs=0.02)
    if kind == "Point":
        assert c[2] == 7
