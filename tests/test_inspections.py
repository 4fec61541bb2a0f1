"""Inspection lookups compared with plain-Python restatements on the odd folder."""

import json

import pytest

from assetweave import queries as q
from tests import brute

BOARD = "https://otl.example.org/ns/onderdeel#Laagspanningsbord"
INSPECTION = "https://otl.example.org/ns/onderdeel#ElektrischeKeuring"


@pytest.fixture(scope="module")
def graph(odd):
    assets = brute.merged_assets(odd)
    rel_types = {r["uri"]: r for r in brute.rows(odd, "relation_types")}
    edges = brute.latest_edges(odd, "relation_records", set(rel_types))
    party = brute.latest_edges(odd, "party_relation_records")
    parties = {}
    for r in sorted(brute.rows(odd, "parties"), key=lambda r: r["fetched_at"]):
        body = json.loads(r["body"])
        name = body.get("purl:Agent.naam")
        parties[brute.tail(r["agent_id"])[:13]] = (brute.tail(r["agent_id"])[:36], name if name is not None else body.get("naam"))
    return assets, rel_types, edges, party, parties


def _rel(body, rel_types):
    return rel_types[body["@type"]]["naam"]


def test_latest_inspection(spark, odd, graph):
    assets, rel_types, edges, _, _ = graph
    boards = [k for k, d in assets.items() if d["@type"] == BOARD and d.get("AIMDBStatus_isActief") is True]
    expected = {}
    for b in boards:
        cands = []
        for _, (_, e) in edges.items():
            if _rel(e, rel_types) != "HeeftKeuring" or brute.tail(e["RelatieObject.bron"]["@id"])[:36] != b:
                continue
            dst = brute.tail(e["RelatieObject.doel"]["@id"])[:36]
            doc = assets.get(dst)
            if doc is None or doc.get("KeuringObject_keuringsdatum") is None:
                continue
            cands.append((doc["KeuringObject_keuringsdatum"], dst, brute.tail(doc.get("ElektrischeKeuring_resultaat"))))
        expected[b] = max(cands)[0] if cands else None
    got = {r.asset_key: r for r in q.latest_inspection(spark, odd).collect()}
    assert set(got) == set(expected)
    for b, datum in expected.items():
        assert got[b].datum_laatste_keuring == datum


def test_role_agents_first_in_feed_order(spark, odd, graph):
    assets, _, _, party, parties = graph
    firsts = {}
    for order, body in sorted(party.values(), key=lambda x: x[0]):
        src = body["RelatieObject.bron"]
        if src.get("@type") == "http://purl.org/dc/terms/Agent":
            continue
        rol = body.get("HeeftBetrokkene.rol")
        rol = brute.tail(rol) if rol and "/" in rol else None
        key = (brute.tail(src["@id"])[:36], rol)
        firsts.setdefault(key, brute.tail(body["RelatieObject.doel"]["@id"])[:13])
    got = {r.asset_key: r for r in q.asset_role_agents(spark, odd).collect()}
    assert set(got) == set(assets)
    for a in assets:
        for role in ("toezichtsgroep", "toezichter", "schadebeheerder"):
            agent = firsts.get((a, role))
            row = got[a]
            assert getattr(row, f"{role}_agent_key") == agent
            assert getattr(row, f"{role}_agent_name") == (parties.get(agent, (None, None))[1] if agent else None)


def test_active_contract_numbers(spark, odd, graph):
    assets = graph[0]
    numbers = {}
    for r in brute.rows(odd, "contracts"):
        numbers[r["uuid"][:8]] = r["eDeltaDossiernummer"]
    got = {r.asset_key: r for r in q.active_contract_numbers(spark, odd).collect()}
    for key, doc in assets.items():
        nums = []
        for link in (doc.get("bs") or {}).get("Bestek_bestekkoppeling") or []:
            status = link.get("DtcBestekkoppeling_status") or ""
            ident = (link.get("DtcBestekkoppeling_bestekId") or {}).get("DtcIdentificator_identificator")
            if "/actief" in status and ident and ident[:8] in numbers and numbers[ident[:8]] is not None:
                nums.append(numbers[ident[:8]])
        assert got[key].actief_bestekken == "|".join(nums)
        assert got[key].n_active == len(nums)


def test_inspection_details_rows(spark, odd, graph):
    assets, rel_types, edges, _, _ = graph
    boards = {k for k, d in assets.items() if d["@type"] == BOARD and d.get("AIMDBStatus_isActief") is True}
    found = {}
    for _, (_, e) in edges.items():
        if _rel(e, rel_types) != "HeeftKeuring" or e.get("AIMDBStatus.isActief") is False:
            continue
        src = brute.tail(e["RelatieObject.bron"]["@id"])[:36]
        dst = brute.tail(e["RelatieObject.doel"]["@id"])[:36]
        doc = assets.get(dst)
        if src in boards and doc and doc["@type"] == INSPECTION and doc.get("AIMDBStatus_isActief") is True:
            found.setdefault(src, []).append(dst)
    rows = q.inspection_details(spark, odd).collect()
    assert len(rows) == sum(len(v) for v in found.values()) + len(boards - set(found))
    assert {(r.uuid, r.inspection_key) for r in rows} == (
        {(b, i) for b, v in found.items() for i in v} | {(b, None) for b in boards - set(found)})


def _category(datum, result):
    import datetime as dt
    import re
    d = None
    if datum and re.fullmatch(r"\d{4}-\d{2}-\d{2}", datum):
        try:
            d = dt.date.fromisoformat(datum)
        except ValueError:
            d = None
    r = (result or "").strip().lower()
    if "niet gekend" in r or r == "geen keuring":
        r = ""
    nc = ("niet-conform" in r or "niet conform" in r or "inbreuk" in r or r.startswith("niet-")
          or ("niet" in r and "conform" in r))
    if d is None:
        return "geen keuring"
    if d <= dt.date(2021, 1, 1):
        return ("vervallen keuring, niet conform" if nc else
                "vervallen keuring, conform" if "conform" in r else "geen keuring")
    return ("niet-conform met inbreuken" if nc else "conform met opmerkingen" if "opmerk" in r else
            "conform" if "conform" in r else "geen keuring")


def test_report_rows_restated(spark, odd, graph):
    assets, _, _, _, _ = graph
    groups = {}
    for r in sorted(brute.rows(odd, "supervision_groups"), key=lambda r: r["uuid"]):
        groups[r["uuid"][:8]] = r["naam"]
    latest = {r.asset_key: r for r in q.latest_inspection(spark, odd).collect()}
    roles = {r.asset_key: r for r in q.asset_role_agents(spark, odd).collect()}
    numbers = {r.asset_key: r.actief_bestekken for r in q.active_contract_numbers(spark, odd).collect()}
    targets = {t.lower(): t for t in ("EW-Noord A", "EW-Zuid A", "EW-Oost A", "EW-West A", "Tunnels Oost")}
    report = {r.uuid: r for r in q.inspection_report(spark, odd).collect()}
    assert set(report) == set(latest)
    for key, row in report.items():
        doc = assets[key]
        gid = ((doc.get("tz") or {}).get("Toezicht_toezichtgroep") or {}).get("DtcToezichtGroep_id")
        agent_group = roles[key].toezichtsgroep_agent_name
        group = groups.get(gid[:8]) if gid else None
        group = group if group is not None else (agent_group if agent_group is not None else "UNKNOWN")
        assert row.toezichtgroep == group
        assert row.category == _category(latest[key].datum_laatste_keuring, latest[key].resultaat_keuring)
        assert row.actief_bestekken == numbers[key]
        resolved = group if group.strip().upper() != "UNKNOWN" else (
            agent_group or roles[key].toezichter_agent_name or None)
        k = (resolved or "").strip()
        canonical = "Andere" if not k else ("Tunnels Oost" if k.lower() == "tunnels oost team"
                                            else targets.get(k.lower(), "Andere"))
        excluded = (str(row.toestand).lower() in ("verwijderd", "overgedragen") or group == "Onbekend team"
                    or (group == "UNKNOWN" and "DN/2017/X05" in (numbers[key] or "").split("|")))
        assert row.excluded == excluded
        assert row.sheet == ("Niet meegenomen" if excluded else canonical)
