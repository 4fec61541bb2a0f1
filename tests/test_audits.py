"""Audit rules on small made-up registers."""

import pytest

from assetweave import queries as q
from assetweave.operators import audits as AU

TYPES = [("aaaaaaaa-1", "onderdeel#Laagspanningsbord", "u#b"), ("bbbbbbbb-1", "lgc:installatie#LS", "u#l"), ("cccccccc-1", "onderdeel#Meter", "u#m")]


@pytest.fixture(scope="module")
def types(spark):
    return spark.createDataFrame(TYPES, "uuid string, korteUri string, uri string").selectExpr("*", "array('x') kenmerken")


def test_broken_relations(spark):
    assets = spark.createDataFrame([("a", True), ("b", False), ("c", None)], "asset_key string, is_active boolean")
    edges = spark.createDataFrame(
        [("1", "a", "a", True), ("2", "x", "b", True), ("3", "b", "x", True), ("4", "c", "b", True), ("5", "a", "c", True), ("6", "x", "x", False), ("7", None, "a", True)],
        "edge_key string, src_key string, dst_key string, is_active boolean").selectExpr("*", "'r' rel_name")
    got = {r.edge_key: r.reason for r in AU.broken_relations(edges, assets).collect()}
    assert got == {"2": "missing_source", "3": "missing_target", "4": "inactive_source", "5": "inactive_target", "7": "missing_source"}


def test_replayed_rows(spark):
    rows = [(1, 0, "é"), (1, 0, "é"), (1, 0, "é"), (1, 1, "b"), (2, 0, "b"), (3, 0, None), (3, 0, None)]
    feed = spark.createDataFrame(rows, "page_no long, position int, body string")
    got = {tuple(r) for r in AU.replayed_rows({"f": feed, "g": feed.limit(0)}).collect()}
    assert got == {("f", 1, 4, 2, 4, 3), ("f", 2, 1, 0, 0, 1), ("f", 3, 2, 1, 0, 2)}


def test_structure_drift(spark, types):
    schema = "asset_key string, assettype_key string, is_active boolean, naampad string"
    old = [("1", "aaaaaaaa", True, "same/x"), ("2", "aaaaaaaa", None, "gone"), ("3", "aaaaaaaa", True, "moved/x"), ("4", "cccccccc", False, "same/y"), ("5", "aaaaaaaa", True, None)]
    new = [("1", "aaaaaaaa", True, "same/z"), ("6", "aaaaaaaa", True, "same/x"), ("3", "cccccccc", True, "moved/x"), ("7", "bbbbbbbb", True, "new")]
    later = spark.createDataFrame(new, schema).selectExpr("*", "split(naampad, '/') naampad_parts")
    got = {r.root: (r.change, r.gained, r.lost) for r in AU.structure_drift(spark.createDataFrame(old, schema), later, types).collect()}
    assert got == {"gone": ("vanished", [], ["0:onderdeel#Laagspanningsbord"]), "new": ("appeared", ["0:lgc:installatie#LS"], []),
                   "moved": ("changed", ["1:onderdeel#Meter"], ["1:onderdeel#Laagspanningsbord"])}


def test_attribute_profile(spark, types):
    docs = [("1", "aaaaaaaa", '{"x": "A", "y": null}'), ("2", "aaaaaaaa", '{"x": "a"}'), ("3", "aaaaaaaa", '{"x": "a"}'), ("4", "cccccccc", '{"x": ""}')]
    got = {tuple(r) for r in AU.attribute_profile(spark.createDataFrame(docs, "asset_key string, assettype_key string, doc string"), types).collect()}
    board = "onderdeel#Laagspanningsbord"
    assert got == {(board, "x", 3, 3, 1.0, 2), (board, "y", 1, 0, 0.0, 0), ("onderdeel#Meter", "x", 1, 1, 1.0, 1)}


def test_broken_and_typed_relations_are_all_active_ones(spark, small):
    kinds = {r.edge_type for r in q.derive_typed_edges(spark, small).select("edge_type").distinct().collect()}
    broken = [r.edge_key for r in q.broken_relations(spark, small).collect() if r.rel_name in kinds]
    typed = [r.edge_key for r in q.derive_typed_edges(spark, small).collect()]
    active = [r.edge_key for r in q.load_asset_relations(spark, small).collect() if r.is_active and r.rel_name in kinds]
    assert broken and sorted(broken + typed) == sorted(active)


def test_legacy_boards_and_supervision(spark, small):
    migrated = q.migration_audit(spark, small).collect()
    legacy = {r.asset_key for t in ("lgc:installatie#LS", "lgc:installatie#LSDeel") for r in q.active_of_type(spark, small, [t]).collect()}
    assert sorted(r.legacy_key for r in migrated) == sorted(legacy)
    for r in migrated:
        assert (r.status == "migrated") == (r.successors > 0)
        wanted = (r.successor_date or "") >= r.legacy_date and r.successor_date is not None if r.successors and r.legacy_date is not None else None
        assert r.carried_over == wanted
    assert sum(r.rows for r in q.migration_counts(spark, small).collect()) == len(migrated)
    for r in q.supervision_audit(spark, small).collect():
        names = [(n or "").strip().lower() for n in (r.group_name, r.agent_name)]
        assert r.finding == ("missing" if names == ["", ""] else "conflict") and (names[0] != names[1] or names[0] == "")


def test_migration_losses(spark, small):
    live = {t: {r.asset_key for r in q.active_of_type(spark, small, [t]).collect()} for t in (*AU.SUPERVISED_TYPES,)}
    successors = {}
    for r in q.migration_edges(spark, small).collect():
        if r.src_key in live[AU.LS_TYPE] | live[AU.LSDEEL_TYPE] and r.dst_key in live[AU.BOARD_TYPE]:
            successors.setdefault(r.src_key, set()).add(r.dst_key)
    filled = {}
    for r in q.flatten_documents(spark, small).where("value is not null").collect():
        filled.setdefault(r.asset_key, {})[r.path] = r.value
    expected = {(old, path, value) for old, new in successors.items() for path, value in filled[old].items()
                if not any(path in filled[key] for key in new)}
    got = [tuple(r) for r in q.migration_losses(spark, small).collect()]
    assert expected and set(got) == expected and len(got) == len(expected)
