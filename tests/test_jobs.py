import os

import pytest
from pyspark.sql import functions as F

from assetweave import queries as q
from assetweave.operators import dimensions as D
from assetweave.operators.plan_links import eligible_assets
from assetweave.plans import jobs as J
from assetweave.plans.register import Register
from assetweave.sources.stored import StoredTable


def test_type_flags_patch_keeps_other_columns_and_resumes(spark, small, tmp_dir):
    fresh = D.load_asset_types(Register(spark, small).asset_types)
    stored = fresh.withColumn("naam", F.lit("kept")).withColumn("vplan_kenmerk", F.lit(None).cast("boolean"))
    table = StoredTable(spark, os.path.join(tmp_dir, "types"))
    table.replace(stored)
    with pytest.raises(RuntimeError):
        J.refresh_type_flags(fresh, tmp_dir, per_write=5, stop_after=2)
    done = sorted(r.uuid for r in fresh.collect())[:10]
    assert J.StepLog(spark, tmp_dir).load() == {"mark": done[-1]}
    assert {r.uuid for r in table.read().collect() if r.vplan_kenmerk is not None} == set(done)
    out = J.refresh_type_flags(fresh, tmp_dir, per_write=7).collect()
    assert all(r.naam == "kept" and r.vplan_kenmerk is not None for r in out) and len(out) == fresh.count()
    assert J.StepLog(spark, tmp_dir).load() == {}


def test_plan_links_resume_at_saved_mark(spark, small, tmp_dir):
    reg = Register(spark, small)
    eligible = eligible_assets(reg.assets, reg.asset_types)
    links = reg.table("plan_links")
    with pytest.raises(RuntimeError):
        J.load_plan_links_resumable(spark, links, eligible, tmp_dir, chunks=4, stop_after=2)
    mark = J.StepLog(spark, tmp_dir).load()["mark"]
    assert mark is not None
    done = J.load_plan_links_resumable(spark, links, eligible, tmp_dir, chunks=4)
    expected = q.load_plan_links(spark, small)
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, expected.select(*done.columns).collect()))


def test_plan_links_of_assets_added_between_stop_and_restart(spark, tmp_dir):
    keys = [f"{k:04d}" for k in range(400)]
    links = spark.createDataFrame([(k, f"l{k}", "v", "n", None, None) for k in keys],
                                  "asset_uuid string, vplankoppeling_uuid string, vplan_uuid string, vplan_nummer string, "
                                  "inDienstDatum string, uitDienstDatum string")
    eligible = spark.createDataFrame([(k,) for k in keys], "asset_key string")
    known = eligible.where("asset_key < '0250'")
    with pytest.raises(RuntimeError):
        J.load_plan_links_resumable(spark, links, known, tmp_dir, chunks=4, stop_after=2)
    mark = J.StepLog(spark, tmp_dir).load()["mark"]
    done = [r.asset_key for r in J.load_plan_links_resumable(spark, links, eligible, tmp_dir, chunks=4).collect()]
    assert sorted(done) == keys and "0000" < mark < "0250"


def test_graph_pages_stop_between_records_and_cursor(spark, tmp_dir):
    responses = [(k, f'{{"@graph": [{{"@id": "a{k}"}}, {{"@id": "b", "x": {k}}}], "next_cursor": "c{k + 1}"}}') for k in range(7)]
    pages = spark.createDataFrame([*responses, (7, '{"@graph": null, "next_cursor": "end"}'), (8, "{}")], "page_no long, value string")
    first = pages.where("page_no < 3")
    assert J.load_graph_pages(first, tmp_dir, per_write=2).count() == 6
    assert J.StepLog(spark, tmp_dir).load() == {"page_no": 2, "next_cursor": "c3"}
    with pytest.raises(RuntimeError):
        J.load_graph_pages(pages.where("page_no < 4"), tmp_dir, stop_before_save=True)
    got = J.load_graph_pages(pages, tmp_dir, per_write=3).collect()
    assert sorted((r.page_no, r.ordinal, r.next_cursor, r.asset_id) for r in got) == sorted(
        (k, place, f"c{k + 1}", name) for k in range(7) for place, name in enumerate((f"a{k}", "b")))
    assert J.StepLog(spark, tmp_dir).load()["page_no"] == 8
