"""Changes of attributes per version against merging the versions one by one."""

import copy
import json

import pytest

from assetweave import queries as q
from assetweave.functions.documents import attribute_path, read_document, read_members
from assetweave.operators import history as H
from tests import brute


def value_at(doc, path):
    for key in path:
        if not isinstance(doc, dict) or key not in doc:
            return "absent"
        doc = doc[key]
    return json.dumps(doc, sort_keys=True)


def plain(versions):
    """(asset, page, position) -> (place, changed attributes)"""
    merged, count, out = {}, {}, {}
    for key, page, position, body in sorted(set(versions), key=lambda v: v[1:3]):
        doc = merged.setdefault(key, {})
        before = copy.deepcopy(doc)
        brute.deep_merge(doc, read_document(body))
        count[key] = count.get(key, 0) + 1
        paths = {name: attribute_path(name) for name, _ in read_members(body)}
        changed = sorted(name for name, path in paths.items() if value_at(doc, path) != value_at(before, path))
        out[key, page, position] = count[key], changed
    return out


@pytest.mark.parametrize("pages", [1, H.STRETCH_PAGES])
def test_plain_values_and_objects_replace_each_other(spark, monkeypatch, pages):
    monkeypatch.setattr(H, "STRETCH_PAGES", pages)
    values = [{"a:B": {"x": 1, "y": {"z": [1, {"p": 1, "q": 2}]}}}, {"a:B": 5}, {"a:B": {"x": 1}}, {"a:B": {"y": {"z": [1, {"q": 2, "p": 1}]}}},
              {"a:B": {"y": {"z": [1, {"q": 2, "p": 1}]}}}, {"a:B": {"y": {}}}, {"a:B": {"y": None}}, {"a:B": {"y": {}}}, {"a:B": {"y": {"z": [1, {"q": 2, "p": 1}]}}},
              {"C.d": None}, {}, {"C.d": None, "é": "x"}, {"C.d": 1}, {"C.d": "1"}, {"é": "x"}]
    versions = [("k", page, 0, json.dumps(value)) for page, value in enumerate(values)]
    versions += [("other", page, 1, json.dumps(values[page % 3])) for page in range(9)] + versions[:4]
    frame = spark.createDataFrame(versions, "asset_key string, page_no long, position int, body string")
    got = {(r.page_no, r.position): r.changed for r in H.changed_attributes(H.version_entries(frame)).collect()}
    assert got == {(page, position): changed for (_, page, position), (_, changed) in plain(versions).items() if changed}


@pytest.mark.parametrize("pages", [1, 3, 100])
def test_assets_with_many_versions_are_followed_in_stretches(spark, monkeypatch, pages):
    monkeypatch.setattr(H, "STRETCH_PAGES", pages)
    monkeypatch.setattr(H, "MANY_VERSIONS", 4)
    values = [{"a:B": {"x": 1, "y": {"z": 2}}, "n": 1}, {"a:B": 5}, {"a:B": {"x": 1}}, {"a:B": {"y": {"z": 2}}}, {"n": 2}, {"n": True}, {"a:B": {"y": None}}]
    versions = [("often", page, 0, json.dumps(values[page % 7])) for page in range(20)] + [("seldom", page, 1, json.dumps(values[page])) for page in range(3)]
    frame = spark.createDataFrame(versions + versions[::3], "asset_key string, page_no long, position int, body string")
    entries = H.version_entries(frame)
    got = {(r.asset_key, r.page_no, r.position): (r.version, r.changed) for r in H.followed_versions(entries).collect()}
    assert got == plain(versions)
    # No more rows than versions and stretches, however many attributes the versions hold.
    assert entries.count() == frame.count() + -(-20 // pages)


def test_numbers_of_equal_value_are_no_change():
    assert H._digest([1, {"a": 2.0}]) == H._digest([1.0, {"a": 2}]) != H._digest([1, {"a": 2.5}])


def test_history_of_the_register(spark, odd, monkeypatch):
    monkeypatch.setattr(H, "STRETCH_PAGES", 5)
    known = {r["uri"] for r in brute.rows(odd, "asset_types")}
    versions = []
    for r in brute.rows(odd, "asset_records"):
        body = json.loads(r["body"])
        if body.get("@type") in known:
            versions.append((brute.tail(body["@id"])[:36], r["page_no"], r["position"], r["body"]))
    got = q.asset_history(spark, odd).collect()
    assert {(r.asset_key, r.page_no, r.position): (r.version, r.changed) for r in got} == plain(versions)
    assert len(got) == len(plain(versions))
