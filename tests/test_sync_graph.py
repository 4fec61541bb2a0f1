"""The followed graph against one load of everything that has arrived."""

import os

from pyspark.sql import functions as F

from assetweave import queries as q
from assetweave.operators.relations import TYPED_EDGE_SETS
from assetweave.plans.register import Register
from assetweave.streaming.graph import GraphSync


def expected(assets, relations):
    live = {r.asset_key for r in assets if r.is_active}
    return sorted((r.rel_name, r.edge_key, r.src_key, r.dst_key) for r in relations
                  if r.is_active and r.rel_name in TYPED_EDGE_SETS and r.src_key in live and r.dst_key in live)


def test_feeds_in_parts_with_a_restart(spark, small, tmp_dir):
    reg = Register(spark, small)
    feeds = {name: os.path.join(tmp_dir, name) for name in ("asset", "relation")}
    arguments = (spark, os.path.join(tmp_dir, "graph"), reg.table("earlier_assets"), reg.asset_types, reg.relation_types, reg.managers)

    def land(part):  # some rows arrive every time, and the last landing has only these
        for name, path in feeds.items():
            half = F.xxhash64("body") % 2 == part
            reg.table(f"{name}_records").where(half | (F.xxhash64("body") % 7 == 0)).repartition(2).write.mode("append").parquet(path)

    columns = ["asset_key", "assettype_key", "is_active", "toestand", "naam", "naampad"]
    for part in (0, 1, -1):
        land(part)
        sync = GraphSync(*arguments)
        got = [tuple(r) for r in sync.follow(feeds["asset"], feeds["relation"], max_files=1).collect()]
        assert got and sorted(got) == expected(sync.assets().collect(), sync.relations().collect())
    assert sorted(map(str, sync.assets().select(columns).collect())) == sorted(map(str, q.upsert_assets(spark, small).select(columns).collect()))
    assert sorted(got) == expected(q.upsert_assets(spark, small).collect(), q.load_asset_relations(spark, small).collect())


def test_an_edge_goes_with_its_asset(spark, small, tmp_dir):
    reg = Register(spark, small)
    sync = GraphSync(spark, tmp_dir, reg.table("earlier_assets"), reg.asset_types, reg.relation_types, reg.managers)
    feeds = [os.path.join(tmp_dir, f"{name}-feed") for name in ("asset", "relation")]
    reg.asset_records.limit(0).write.parquet(feeds[0])
    reg.table("relation_records").write.parquet(feeds[1])
    before = {r.edge_key: r.src_key for r in sync.follow(*feeds).collect()}
    edge, source = next(iter(before.items()))
    asset = reg.asset_records.where(F.col("body").contains(f"/{source}")).select("page_no", "position", "cursor", "fetched_at", "body").first()
    # A version made up for the test: the same asset, no longer active.
    body = F.regexp_replace("body", r'"AIMDBStatus.isActief": *true', '"AIMDBStatus.isActief": false')
    spark.createDataFrame([asset], reg.asset_records.schema).withColumn("body", body).write.mode("append").parquet(feeds[0])
    after = {r.edge_key for r in sync.follow(*feeds).collect()}
    assert edge not in after and after == {e for e, s in before.items() if e in after} and len(after) < len(before)


def test_edges_are_read_from_the_published_sets(spark, small, tmp_dir):
    reg = Register(spark, small)
    sync = GraphSync(spark, tmp_dir, reg.table("earlier_assets"), reg.asset_types, reg.relation_types, reg.managers)
    feeds = [os.path.join(tmp_dir, f"{name}-feed") for name in ("asset", "relation")]
    for name, feed in zip(("asset", "relation"), feeds):
        reg.table(f"{name}_records").write.parquet(feed)
    edges = sync.follow(*feeds)
    assert edges.columns == ["edge_type", "edge_key", "src_key", "dst_key"]
    assert edges.inputFiles() and all("/edge-sets/" in name for name in edges.inputFiles())
    assert sorted(map(tuple, edges.collect())) == sorted(map(tuple, sync.edges().collect()))
