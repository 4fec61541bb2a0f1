"""Keeping a stored asset table up to date, and tables that are replaced while being read."""

import os

import pytest

from assetweave import queries as q
from assetweave.operators.assets import OPTIONAL_COLUMNS, asset_batch
from assetweave.operators.tables import upsert
from assetweave.plans import jobs as J
from assetweave.sources.stored import StoredTable, load_state, save_state
from tests import brute

DOC = {"is_active": '"AIMDBStatus_isActief": true', "toestand": '"AIMToestand_toestand": null', "naam": '"AIMNaamObject_naam": "new"'}
COLUMNS = "asset_key string, assettype_key string, is_active boolean, toestand string, naam string, naampad string"


def test_absent_attributes_stay_and_null_ones_replace(spark):
    stored = spark.createDataFrame([
        ("both", "t1", False, "old", "old", "p"), ("same", "t1", True, None, "new", "p"), ("kept", "t1", None, "s", None, None)], COLUMNS)
    batch = [("both", "t2", True, None, "new", None), ("same", "t1", True, None, "new", None), ("new", "t1", True, None, "new", None)]
    doc = "{" + ", ".join(DOC.values()) + "}"
    assets = asset_batch(spark.createDataFrame([(*row, doc) for row in batch], COLUMNS + ", doc string"))
    result = upsert(stored, assets, "asset_key", supplied="supplied", action="action")
    assert {r.asset_key: tuple(r)[1:] for r in result.collect()} == {
        "both": ("t2", True, None, "new", "p", "updated"), "same": ("t1", True, None, "new", "p", "unchanged"),
        "kept": ("t1", None, "s", None, None, "kept"), "new": ("t1", True, None, "new", None, "inserted")}
    patched = upsert(stored, assets, "asset_key", supplied="supplied", action="action", insert=False)
    assert {r.asset_key: r.action for r in patched.collect()} == {"both": "updated", "same": "unchanged", "kept": "kept"}


def test_update_matches_a_plain_merge_and_repeats_without_change(spark, odd, tmp_dir):
    out = os.path.join(tmp_dir, "assets")
    types = {r["uri"]: r["uuid"][:8] for r in brute.rows(odd, "asset_types")}
    expected = {r["asset_key"]: r for r in brute.rows(odd, "earlier_assets")}
    actions = dict.fromkeys(expected, "kept")
    for key, doc in brute.merged_assets(odd).items():
        row = {"asset_key": key, "assettype_key": types[doc["@type"]], **dict.fromkeys(OPTIONAL_COLUMNS)} | {
            c: expected.get(key, {}).get(c) for c in OPTIONAL_COLUMNS}
        for column, attribute in OPTIONAL_COLUMNS.items():
            if attribute in doc:
                row[column] = brute.tail(doc[attribute]) if column == "toestand" else doc[attribute]
        actions[key] = "inserted" if key not in expected else "unchanged" if row == {c: expected[key][c] for c in row} else "updated"
        expected[key] = row
    got = q.upsert_assets(spark, odd, out).collect()
    assert {r.asset_key: (r.assettype_key, *(r[c] for c in OPTIONAL_COLUMNS), r.action) for r in got} == {
        k: (r["assettype_key"], *(r[c] for c in OPTIONAL_COLUMNS), actions[k]) for k, r in expected.items()}
    assert len(got) == len(expected) and len(set(actions.values())) == 4
    again = q.upsert_assets(spark, odd, out)
    assert {r.action for r in again.collect()} == {"unchanged", "kept"}
    assert sorted(map(str, (r[:6] for r in again.collect()))) == sorted(map(str, (r[:6] for r in got)))


def test_table_is_replaced_while_it_is_read(spark, tmp_dir):
    table = StoredTable(spark, os.path.join(tmp_dir, "t"))
    assert table.read() is None
    first = table.replace(spark.range(10))
    second = table.replace(table.read().where("id > 4"))
    assert (first.count(), second.count(), table.read().count()) == (10, 5, 5)
    with pytest.raises(Exception):  # a failed write leaves the table as it is
        table.replace(spark.range(5).selectExpr("raise_error('stopped') as id"))
    assert table.read().count() == 5
    assert table.replace(table.read().where("id > 7")).count() == 2
    table.remove_superseded()
    assert table.read().count() == 2 and sum(n.startswith("snapshot-") for n in os.listdir(table.path)) == 2


def test_deleted_names_leave_the_table(spark, small, tmp_dir):
    out = os.path.join(tmp_dir, "t")
    left = q.delete_assets_like(spark, small, "pcc%", out)
    assert StoredTable(spark, out).read().count() == left.count() < q.load_assets(spark, small).count()
    fewer = J.replace_assets(StoredTable(spark, out).read(), "%a%", out)
    assert all("a" not in (r.naam or "").lower() for r in fewer.collect())


def test_state_survives_a_stop_between_writing_and_naming(spark, tmp_dir):
    path = os.path.join(tmp_dir, "s.json")
    assert load_state(spark, path) == {}
    save_state(spark, path, {"n": 1})
    os.rename(path, f"{path}.tmp")
    assert load_state(spark, path) == {"n": 1}
