import os

import pytest
from pyspark.sql import functions as F

from assetweave import queries as q
from assetweave.operators import relations as R
from assetweave.plans import jobs as J
from assetweave.plans.register import Register
from assetweave.sources.tables import read_table
from assetweave.streaming import incremental as S

ASSET_COLUMNS = ["asset_key", "assettype_key", "is_active", "toestand", "naampad", "toezichtgroep_key",
                 "longitude", "latitude"]


def _land(records, folder, name, lo, hi):
    """Land the pages [lo, hi) as one feed file (a later file may hold older pages)."""
    records.filter((F.col("page_no") >= lo) & (F.col("page_no") < hi)).coalesce(1).write.parquet(
        os.path.join(folder, name))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_asset_stream_resumes_and_ignores_replays(spark, odd, tmp_dir):
    records = read_table(spark, odd, "asset_records")
    pages = records.agg(F.max("page_no")).first()[0] + 1
    landing, state, ckpt = (os.path.join(tmp_dir, p) for p in ("landing", "state", "ckpt"))
    types = read_table(spark, odd, "asset_types")
    # newest pages arrive first; the run stops after them
    os.makedirs(landing)
    _land(records, os.path.join(tmp_dir, "staged"), "late", pages // 2, pages)
    os.rename(os.path.join(tmp_dir, "staged", "late"), os.path.join(landing, "late"))
    S.incremental_asset_load(spark, os.path.join(landing, "*"), state, ckpt, types, max_files=1)
    # restart with the older pages and a replay of the newest ones
    # fold the first batches into a base; later batches append deltas after it
    assert S.compact_state(spark, state, S.reduce_asset_nodes) is not None
    _land(records, os.path.join(tmp_dir, "staged"), "early", 0, pages // 2)
    _land(records, os.path.join(tmp_dir, "staged"), "replay", pages // 2, pages)
    for name in ("early", "replay"):
        os.rename(os.path.join(tmp_dir, "staged", name), os.path.join(landing, name))
    S.incremental_asset_load(spark, os.path.join(landing, "*"), state, ckpt, types, max_files=1)
    streamed = S.loaded_assets(spark, state, types, read_table(spark, odd, "managers"))
    batch = Register(spark, odd, materialize=False).assets
    assert _rows(streamed, ASSET_COLUMNS) == _rows(batch, ASSET_COLUMNS)


def test_edge_stream_equals_batch_load(spark, small, tmp_dir):
    records = read_table(spark, small, "relation_records")
    landing = os.path.join(tmp_dir, "landing")
    records.repartitionByRange(4, "page_no", "position").write.parquet(landing)
    types = read_table(spark, small, "relation_types")
    state, ckpt = os.path.join(tmp_dir, "state"), os.path.join(tmp_dir, "ckpt")
    S.incremental_edge_load(spark, landing, state, ckpt, lambda b: R.load_asset_relations(b, types), max_files=1)
    cols = ["edge_key", "src_key", "dst_key", "rel_key", "is_active"]
    assert _rows(S.loaded_edges(spark, state), cols) == _rows(q.load_asset_relations(spark, small), cols)


def test_full_load_resumes_after_a_stop(spark, small, tmp_dir):
    out = os.path.join(tmp_dir, "run")
    with pytest.raises(RuntimeError):
        J.full_load(spark, small, out, fail_after="load_assets")
    done = J.StepLog(spark, out).load()
    assert list(done) == ["load_asset_types", "load_relation_types", "load_supervision_groups", "load_managers",
                          "load_contracts", "load_parties", "load_assets"]
    steps = {r.step: r.rows for r in J.full_load(spark, small, out).collect()}
    assert steps["load_assets"] == q.load_assets(spark, small).count()
    assert steps["load_asset_relations"] == q.load_asset_relations(spark, small).count()
    assert steps["derive_typed_edges"] == q.derive_typed_edges(spark, small).count()
    assert steps["load_plan_links"] == q.load_plan_links(spark, small).count()
    assert steps["contract_links"] == q.contract_links(spark, small).count()


def test_routed_outputs_partition_the_report(spark, small, tmp_dir):
    report = q.routed_report(spark, small)
    counts = {r.sheet: r.rows for r in J.write_routed(report, os.path.join(tmp_dir, "routed")).collect()}
    assert sum(counts.values()) == report.count()
    again = {r.sheet: r.rows for r in J.write_routed(report, os.path.join(tmp_dir, "routed")).collect()}
    assert again == counts


def test_state_stays_small_over_many_batches(spark, tmp_dir):
    rows = spark.range(100).selectExpr("'e' || id % 7 edge_key", "id value", "named_struct('page_no', id, 'position', 0) ord")
    state = S.StateWriter(spark, tmp_dir, S.latest_per_edge, compact_every=5)
    most = 0
    for batch in range(100):
        state.append(batch, rows.where(f"value = {batch}"))
        if batch == 60:
            state.append(60, rows.where("value = 60"))  # replayed after a stop
        folders = [n for d in (tmp_dir, os.path.join(tmp_dir, S.DELTAS)) for n in os.listdir(d) if n.startswith(("base-", "batch="))]
        most = max(most, len(folders))
    assert most <= 14
    assert {r.edge_key: r.value for r in S.loaded_edges(spark, tmp_dir).collect()} == {f"e{k % 7}": k for k in range(93, 100)}


def test_asset_batch_in_one_row_group_is_shared_out(spark, tmp_dir):
    landing, state = (os.path.join(tmp_dir, p) for p in ("landing", "state"))
    # assets made up for this test
    body = F.format_string('{"@id": "https://x.example/assets/%036d-a", "@type": "https://x.example/ns#Lamp"}', "id")
    spark.range(2000).select(F.expr("id div 100").alias("page_no"), F.expr("int(id % 100)").alias("position"), F.lit("c").alias("cursor"),
                             F.lit("2026-03-01").cast("timestamp").alias("fetched_at"), body.alias("body")).coalesce(1).write.parquet(landing)
    types = spark.range(1).select(F.lit("https://x.example/ns#Lamp").alias("uri"))
    splits = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(splits)
    spark.conf.set(splits, "4096")  # many splits, of which only one holds the row group
    try:
        S.incremental_asset_load(spark, landing, state, os.path.join(tmp_dir, "ckpt"), types)
    finally:
        spark.conf.set(splits, usual)
    stored = spark.read.parquet(os.path.join(state, "delta"))
    assert stored.count() == 2000
    assert stored.select(F.input_file_name()).distinct().count() > 1
