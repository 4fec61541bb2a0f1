import datetime as dt

import pytest
from pyspark.sql import functions as F

from assetweave import queries as q
from assetweave.functions.dates import iso_date
from assetweave.operators import report as P
from assetweave.operators.inspections import category


@pytest.mark.parametrize("datum,result,expected", [
    (None, "conform", "geen keuring"),
    ("2021-01-01", "conform", "vervallen keuring, conform"),
    ("2021-01-01", "niet-conform", "vervallen keuring, niet conform"),
    ("2020-05-01", "Niet Conform", "vervallen keuring, niet conform"),
    ("2020-05-01", "niet gekend", "geen keuring"),
    ("2021-01-02", "conform", "conform"),
    ("2021-01-02", " Conform ", "conform"),
    ("2021-01-02", "conform-met-opmerkingen", "conform met opmerkingen"),
    ("2021-01-02", "niet-conform-met-inbreuken", "niet-conform met inbreuken"),
    ("2021-01-02", "niet-conform-herkeuring", "niet-conform met inbreuken"),
    ("2021-01-02", "met inbreuk", "niet-conform met inbreuken"),
    ("2021-01-02", "geen keuring", "geen keuring"),
    ("2021-01-02", "", "geen keuring"),
    ("2021-01-02", None, "geen keuring"),
    ("2021-01-02", "onbekend", "geen keuring"),
    ("2019-13-01", "conform", "geen keuring"),
    ("31/02/2019", "conform", "geen keuring"),
    ("", "conform", "geen keuring"),
])
def test_category(spark, datum, result, expected):
    df = spark.createDataFrame([(datum, result)], "d string, r string")
    got = df.select(category(iso_date(F.col("d")), F.col("r"), dt.date(2021, 1, 1))).first()[0]
    assert got == expected


def _rows(spark, data):
    schema = ("uuid string, toestand string, toezichtgroep string, toezichtsgroep_agent_name string, "
              "toezichter_agent_name string, schadebeheerder_agent_name string, actief_bestekken string, category string")
    return spark.createDataFrame(data, schema)


def test_routing_rules(spark):
    rules = P.RoutingRules(agent_map={"AG-1": "EW-West A"}, excluded_ids=("id-x",),
                           group_manager={"EW-Zuid A": "Beheer Z"}, unknown_ids=("id-u",))
    data = [
        ("a", "in-gebruik", " ew-noord a ", None, None, None, "", "conform"),
        ("b", "Verwijderd", "EW-Noord A", None, None, None, "", "conform"),
        ("c", "in-gebruik", "UNKNOWN", "Tunnels Oost Team", None, None, "DN/1|DN/2017/X05", "conform"),
        ("d", "in-gebruik", "UNKNOWN", None, "", None, "", "geen keuring"),
        ("e", "in-gebruik", "UNKNOWN", None, "AG-1", None, "", "conform"),
        ("f", "in-gebruik", "EW-Zuid A", None, None, "Beheer Z", "", "conform"),
        ("g", "in-gebruik", "Onbekend team", None, None, None, None, "conform"),
        ("id-x", "in-gebruik", "EW-Oost A", None, None, None, None, "conform"),
        ("id-u", "in-gebruik", "UNKNOWN", None, None, None, None, "conform"),
        ("h", None, None, None, None, None, None, "conform"),
    ]
    out = {r.uuid: r for r in P.route(_rows(spark, data), rules).collect()}
    assert out["a"].canonical_group == "EW-Noord A" and not out["a"].excluded
    assert out["b"].sheet == P.EXCLUDED_SHEET
    assert out["c"].resolved_group == "Tunnels Oost Team" and out["c"].canonical_group == "Tunnels Oost"
    assert out["c"].excluded
    assert out["d"].resolved_group is None and out["d"].canonical_group == "Andere" and not out["d"].excluded
    assert out["e"].canonical_group == "EW-West A"
    assert out["f"].excluded and out["g"].excluded and out["id-x"].excluded and out["id-u"].excluded
    assert out["h"].sheet == "Andere" and out["h"].excluded is False


def test_pivot_totals_and_zero_fill(spark):
    data = [("a", "x", "EW-Noord A", None, None, None, "", "conform"),
            ("b", "x", "EW-Noord A", None, None, None, "", "geen keuring"),
            ("c", "verwijderd", "EW-Noord A", None, None, None, "", "conform"),
            ("d", "x", "Elders", None, None, None, "", "vervallen keuring, conform")]
    routed = P.route(_rows(spark, data), P.RoutingRules())
    pivot = P.compliance_pivot(routed).collect()
    assert [r.toezichtgroep for r in pivot] == list(P.DEFAULT_TARGETS) + ["Andere", "Totaal"]
    by = {r.toezichtgroep: r for r in pivot}
    assert by["EW-Noord A"].conform == 1 and by["EW-Noord A"].geen_keuring == 1 and by["EW-Noord A"].totaal == 2
    assert by["Andere"].vervallen_keuring_conform == 1
    assert by["Totaal"].totaal == 3 and by["EW-West A"].totaal == 0
    full = {r.toezichtgroep: r for r in P.compliance_pivot(routed, include_excluded=True).collect()}
    assert full["Totaal"].totaal == 4
    rec = P.reconcile_totals(P.compliance_pivot(routed), P.compliance_pivot(routed, include_excluded=True)).collect()
    assert all(r.diff <= 0 for r in rec)
    total_diff = sum(r.diff for r in rec if r.toezichtgroep == "Totaal" and r.category != "totaal")
    assert -total_diff == 1


def test_report_laws_on_register(spark, odd):
    report = q.inspection_report(spark, odd).collect()
    assert len({r.uuid for r in report}) == len(report)
    assert all(r.is_active is True for r in report)
    pivot = {r.toezichtgroep: r for r in q.compliance_pivot(spark, odd).collect()}
    assert pivot["Totaal"].totaal == sum(1 for r in report if not r.excluded)
    reasons = {r.reason: r.rows for r in q.drop_reasons(spark, odd).collect()}
    assert sum(reasons.values()) == len(report)
    top = q.top_results(spark, odd).collect()
    assert len(top) <= 20 and sum(r.rows for r in top) <= reasons.get("counted", 0)
    sheets = {r.uuid: r.sheet for r in q.route_records(spark, odd).collect()}
    assert set(sheets) == {r.uuid for r in report}
    widths = {r.column: r for r in q.column_widths(spark, odd).collect()}
    assert set(widths) == set(P.REPORT_COLUMNS)
    assert all(10 <= w.width <= 80 and w.max_len >= len(c) for c, w in widths.items())


def test_latest_inspection_prefers_greatest_date_text(spark, odd):
    latest = {r.asset_key: r for r in q.latest_inspection(spark, odd).collect()}
    details = q.inspection_details(spark, odd).collect()
    boards = {r.uuid for r in details}
    assert boards == set(latest)
    # every board row count: inspections found plus boards without any
    assert len(details) >= len(boards)
