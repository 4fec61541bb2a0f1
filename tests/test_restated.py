"""More queries compared with plain-Python restatements on the odd folder."""

import hashlib
import json

import pytest

from assetweave import queries as q
from assetweave.functions.documents import flatten_document, read_document
from tests import brute

LS = "https://lgc.example.org/ns/installatie#LS"
LSDEEL = "https://lgc.example.org/ns/installatie#LSDeel"


@pytest.fixture(scope="module")
def merged(odd):
    return brute.merged_assets(odd)


@pytest.fixture(scope="module")
def members(odd, merged):
    short = {r["uri"]: r["korteUri"] for r in brute.rows(odd, "asset_types")}
    out = {}
    for key, doc in merged.items():
        path = doc.get("NaampadObject_naampad")
        if doc.get("AIMDBStatus_isActief") is False or path is None:
            continue
        parts = path.split("/")
        if parts[0].strip() == "":
            continue
        out[key] = (parts, short[doc["@type"]])
    return out


def test_pairing(spark, odd, merged):
    rel_types = {r["uri"]: r["naam"] for r in brute.rows(odd, "relation_types")}
    edges = brute.latest_edges(odd, "relation_records", set(rel_types))
    ls = {k for k, d in merged.items() if d["@type"] == LS and d.get("AIMDBStatus_isActief") is True}
    deel_all = {k for k, d in merged.items() if d["@type"] == LSDEEL}
    deel = {k for k in deel_all if merged[k].get("AIMDBStatus_isActief") is True}
    pairs = {}
    for _, e in edges.values():
        if rel_types[e["@type"]] != "Voedt":
            continue
        s, d = (brute.tail(e[f"RelatieObject.{x}"]["@id"])[:36] for x in ("bron", "doel"))
        if s in ls and d in deel_all:
            pairs.setdefault(d, set()).add(s)
    paired_ls = set().union(*pairs.values()) if pairs else set()
    expected = {d: ("voedt", min(s)) for d, s in pairs.items()}
    expected.update({k: ("single_ls", k) for k in ls - paired_ls})
    expected.update({k: ("single_lsdeel", None) for k in deel - set(pairs)})
    got = {r.uuid: (r.match, r.ls_key) for r in q.pair_legacy_boards(spark, odd).collect()}
    assert got == expected


def test_flatten_matches_python(spark, odd, merged):
    got = {}
    for r in q.flatten_documents(spark, odd).collect():
        got.setdefault(r.asset_key, {})[r.path] = r.value
    expected = {k: {x["path"]: x["value"] for x in flatten_document(d)} for k, d in merged.items()}
    assert got == {k: v for k, v in expected.items() if v}


def test_normalized_feed_rows(spark, odd):
    rows = {(r["page_no"], r["position"]): r["body"] for r in brute.rows(odd, "asset_records")}
    got = {(r.page_no, r.position): json.loads(r.doc) for r in q.normalize_document_keys(spark, odd).collect()}
    assert got == {k: read_document(b) for k, b in rows.items()}


def test_short_uri_law(spark, odd):
    assert all(r.short == r.korteUri for r in q.short_uri(spark, odd).join(
        spark.read.parquet(f"{odd}/asset_types.parquet"), "uri").collect())
