"""Non-conform periods on made-up inspections, and against the report's own inspections."""

import datetime

from assetweave import queries as q
from assetweave.operators.periods import nonconform_periods


def day(text):
    return datetime.date.fromisoformat(text)


def test_periods(spark):
    rows = [("a", "2020-01-01", "conform"), ("a", "2020-02-01", "niet-conform"), ("a", "2020-02-01", "conform"), ("a", "2020-03-01", " Inbreuk "),
            ("a", "2020-03-05", "geen keuring"), ("a", "2020-03-11", "conform-met-opmerkingen"), ("a", "2020-04-01", "conform"), ("a", "2021-01-01", "niet-conform"),
            ("b", "2020-01-01", "niet-conform"), ("b", "2020-01-01", "niet-conform"), ("b", "", "conform"), ("b", None, "conform"), ("b", "2020-05-01", None),
            ("b", "2020-06-01", "onbekend"), ("c", "2020-01-01", "conform"), ("d", "2020-13-01", "niet-conform")]
    got = {tuple(r) for r in nonconform_periods(spark.createDataFrame(rows, "asset_key string, keuringsdatum string, resultaat string")).collect()}
    assert got == {("a", day("2020-02-01"), day("2020-03-11"), 2, 39), ("a", day("2021-01-01"), None, 1, None), ("b", day("2020-01-01"), None, 2, None)}


def test_every_failed_inspection_is_in_one_period(spark, small):
    categories = {r.inspection_key: (r.datum, r.category) for r in q.classify_inspections(spark, small, "1900-01-01").collect()}
    failed = {}
    for r in q.inspection_details(spark, small).collect():
        datum, category = categories.get(r.inspection_key, (None, None))
        if category == "niet-conform met inbreuken":
            failed.setdefault(r.uuid, []).append(datum)
    periods = q.nonconform_periods(spark, small).collect()
    assert failed and {p.uuid for p in periods} == set(failed)
    for uuid, dates in failed.items():
        mine = sorted((p.opened, p.closed or datetime.date.max, p.bad_inspections) for p in periods if p.uuid == uuid)
        assert all(a[1] < b[0] for a, b in zip(mine, mine[1:]))
        assert [sum(o <= d < c for d in dates) for o, c, _ in mine] == [n for _, _, n in mine] and sum(n for _, _, n in mine) == len(dates)
