import pytest
from pyspark.sql import functions as F

from assetweave.operators import filters as FL
from assetweave.sources.pages import parse_path_cells, read_offset_pages


def test_terms_use_three_valued_logic(spark):
    df = spark.createDataFrame([("a", "x1", ["p", "q"]), ("b", None, ["r"]), ("c", "y", None)],
                               "k string, s string, tags array<string>")
    def keys(terms, logic="AND"):
        return sorted(r.k for r in FL.select_terms(df, terms, logic).collect())
    assert keys([FL.Term("s", "STARTS_WITH", "x")]) == ["a"]
    assert keys([FL.Term("s", "STARTS_WITH", "x", negate=True)]) == ["c"]
    assert keys([FL.Term("s", "EQ", "y"), FL.Term("tags", "INTERSECTS", ["r"])], "OR") == ["b", "c"]
    assert keys([FL.Term("s", "IN", ["x1", "y"]), FL.Term("s", "GT", "x")]) == ["a", "c"]
    with pytest.raises(ValueError):
        FL.select_terms(df, [FL.Term("s", "LIKE", "x")])


def test_date_range_is_checked_before_reading():
    with pytest.raises(ValueError):
        FL.check_date_range(None, None)
    with pytest.raises(ValueError):
        FL.check_date_range("2022-01-01", "2021-01-01")
    assert FL.check_date_range("2021-01-01", None)[1] is None


def test_suggest_and_delete_like(spark):
    types = spark.createDataFrame([(f"onderdeel#Type{i}",) for i in range(15)] + [("onderdeel#Bord",)], "korteUri string")
    assert FL.suggest_types(types, "onderdeel#Bord").count() == 0
    assert FL.suggest_types(types, "x#type").count() == 10
    assets = spark.createDataFrame([("1", "PCC01"), ("2", "pcc"), ("3", None), ("4", "xpcc")], "asset_key string, naam string")
    assert sorted(r.asset_key for r in FL.delete_like(assets, "pcc%").collect()) == ["3", "4"]


def test_offset_pages_stop_after_last_page(spark):
    pages = spark.createDataFrame([
        ('{"from": 3, "size": 1, "totalCount": 3, "data": [{"uuid": "late"}]}',),
        ('{"from": 0, "size": 1, "totalCount": 3, "data": [{"uuid": "a"}]}',),
        ('{"from": 2, "size": 1, "totalCount": 3, "data": [{"uuid": "c"}]}',),
        ('{"from": 1, "size": 1, "totalCount": 3, "data": null}',),
    ], "value string")
    rows = read_offset_pages(pages).select("page_from", F.get_json_object("record", "$.uuid").alias("u")).collect()
    assert sorted((r.page_from, r.u) for r in rows) == [(0, "a"), (2, "c")]


@pytest.mark.parametrize("text,parts", [
    ('["A", " B ", "C"]', ["A", "B", "C"]),
    ("['A', 'B']", ["A", "B"]),
    ("A, B ,C", ["A", "B", "C"]),
    ("A|B;C", ["A", "B;C"]),
    ("A;B", ["A", "B"]),
    ("single", ["single"]),
    ("", []),
    (None, None),
])
def test_path_cells(spark, text, parts):
    cells = spark.createDataFrame([(text,)], "naampad_parts string")
    assert parse_path_cells(cells).first()[0] == parts


def test_path_cells_in_spark(spark):
    df = spark.createDataFrame([("k", "['a', 'b']")], "asset_key string, naampad_parts string")
    assert parse_path_cells(df).first().naampad_parts == ["a", "b"]
