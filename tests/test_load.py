"""Loads compared with plain-Python restatements on the odd folder (nulls, replays, repeated keys)."""

import json
import re

from assetweave import queries as q
from assetweave.operators.relations import load_asset_relations
from assetweave.plans.register import Register
from tests import brute


def test_load_assets_matches_merge(spark, odd):
    merged = brute.merged_assets(odd)
    got = {r.asset_key: r for r in Register(spark, odd, materialize=False).assets.collect()}
    assert set(got) == set(merged)
    types = {r["uri"]: r["uuid"][:8] for r in brute.rows(odd, "asset_types")}
    for key, doc in merged.items():
        row = got[key]
        assert json.loads(row.doc) == doc
        assert row.assettype_key == types[doc["@type"]]
        assert row.is_active == doc.get("AIMDBStatus_isActief")
        assert row.toestand == brute.tail(doc.get("AIMToestand_toestand"))
        assert row.naam == doc.get("AIMNaamObject_naam")
        path = doc.get("NaampadObject_naampad")
        assert row.naampad == path
        if path is not None:
            parts = path.split("/")
            assert row.naampad_parts == parts
            assert row.naampad_parent == ("/".join(parts[:-1]) if len(parts) >= 2 else None)
        group = ((doc.get("tz") or {}).get("Toezicht_toezichtgroep") or {}).get("DtcToezichtGroep_id")
        assert row.toezichtgroep_key == (group[:8] if group else None)


def test_asset_relations_latest_known_version(spark, odd):
    types = {r["uri"]: r for r in brute.rows(odd, "relation_types")}
    expected = brute.latest_edges(odd, "relation_records", set(types))
    got = {r.edge_key: r for r in q.load_asset_relations(spark, odd).collect()}
    assert set(got) == set(expected)
    for key, (_, body) in expected.items():
        row = got[key]
        assert row.src_key == brute.tail(body["RelatieObject.bron"]["@id"])[:36]
        assert row.dst_key == brute.tail(body["RelatieObject.doel"]["@id"])[:36]
        assert row.rel_key == types[body["@type"]]["uuid"][:4]
        flag = body.get("AIMDBStatus.isActief")
        assert row.is_active == (True if flag is None else flag)


def test_party_relations_kind_key_and_role(spark, odd):
    expected = brute.latest_edges(odd, "party_relation_records")
    got = {r.edge_key: r for r in q.load_party_relations(spark, odd).collect()}
    assert set(got) == set(expected)
    for key, (_, body) in expected.items():
        row = got[key]
        src = body["RelatieObject.bron"]
        agent = src.get("@type") == "http://purl.org/dc/terms/Agent"
        assert row.src_kind == ("agent" if agent else "asset")
        assert row.src_key == brute.tail(src["@id"])[: 13 if agent else 36]
        rol = body.get("HeeftBetrokkene.rol")
        assert row.rol == (brute.tail(rol) if rol and "/" in rol else None)
        assert row.is_active == body.get("AIMDBStatus.isActief", True)


def test_typed_edges_need_active_edge_and_active_endpoints(spark, odd):
    assets = {r.asset_key: r.is_active for r in Register(spark, odd).assets.select("asset_key", "is_active").collect()}
    edges = q.load_asset_relations(spark, odd).collect()
    expected = {e.edge_key for e in edges
                if e.rel_name in ("Voedt", "Sturing", "Bevestiging", "HoortBij", "HeeftKeuring") and e.is_active
                and assets.get(e.src_key) is True and assets.get(e.dst_key) is True}
    got = q.derive_typed_edges(spark, odd).collect()
    assert {r.edge_key for r in got} == expected
    assert len(got) == len(expected)
    migration = {e.edge_key for e in edges if e.rel_name == "GemigreerdNaar" and e.is_active}
    assert {r.edge_key for r in q.migration_edges(spark, odd).collect()} == migration


def test_parties_latest_fetch_and_name_fallback(spark, odd):
    rows = sorted(brute.rows(odd, "parties"), key=lambda r: r["fetched_at"])
    expected = {}
    for r in rows:
        body = json.loads(r["body"])
        name = body.get("purl:Agent.naam")
        expected[brute.tail(r["agent_id"])[:13]] = name if name is not None else body.get("naam")
    got = {r.agent_key: r.name for r in q.load_parties(spark, odd).collect()}
    assert got == expected


def test_contract_links_follow_list_order(spark, odd):
    merged = brute.merged_assets(odd)
    expected = {}
    for key, doc in merged.items():
        for i, link in enumerate((doc.get("bs") or {}).get("Bestek_bestekkoppeling") or []):
            ident = (link.get("DtcBestekkoppeling_bestekId") or {}).get("DtcIdentificator_identificator")
            expected[(key, i)] = (ident[:8] if ident else None, brute.tail(link.get("DtcBestekkoppeling_status")))
    got = q.contract_links(spark, odd).collect()
    assert {(r.asset_key, r.ordinal): (r.contract_key, r.status) for r in got} == expected
    assert len({r.link_key for r in got}) == len(got)


def _pick(doc):
    log = (doc.get("geo") or {}).get("Geometrie_log")
    if log:
        first = (log[0] or {}).get("DtcLog_geometrie")
        if isinstance(first, dict) and first:
            return next(iter(first.values())), "log"
    loc = (doc.get("loc") or {}).get("Locatie_geometrie")
    if loc:
        return loc, "location"
    point = ((doc.get("loc") or {}).get("Locatie_puntlocatie") or {}).get("3Dpunt_puntgeometrie") or {}
    for name, prefix, source in (("DtcCoord_lambert72", "DtcCoordLambert72", "lambert72"),
                                 ("DtcCoord_lambert2008", "DtcCoordLambert2008", "lambert2008")):
        c = point.get(name)
        if c is not None:
            xyz = " ".join(repr(c[f"{prefix}_{a}coordinaat"]) for a in "xyz")
            return f"POINT Z ({xyz})", source
    return None, None


def test_pick_geometry_rule(spark, odd):
    merged = brute.merged_assets(odd)
    got = {r.asset_key: (r.wkt, r.source) for r in q.pick_geometry(spark, odd).collect()}
    assert got == {k: _pick(d) for k, d in merged.items()}


def test_relation_bodies_are_parsed_once_for_all_their_columns(spark):
    body = '{"@id": "x/1", "@type": "t", "RelatieObject.bron": {"@id": "x/2"}, "RelatieObject.doel": {"@id": "x/3"}}'
    records = spark.createDataFrame([(1, 0, body), (1, 1, "{}"), (1, 2, None)], "page_no long, position int, body string")
    types = spark.createDataFrame([("t", "12345678-9", "Voedt")], "uri string, uuid string, naam string")
    edges = load_asset_relations(records, types)
    assert len(re.findall(r", body#\d+, Some\(", edges._jdf.queryExecution().optimizedPlan().toString())) == 1
    assert [tuple(edge) for edge in edges.collect()] == [("1", "2", "3", "1234", "Voedt", True, (1, 0))]
