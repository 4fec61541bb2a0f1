"""Audits of the register: what to repair at its source, and what changed or moved on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetweave.functions.geometry import point_xyz
from assetweave.functions.text import blank, strip_ws
from assetweave.operators.assets import BOARD_TYPE, active, assets_of_types, with_type_names
from assetweave.operators.details import flatten_documents
from assetweave.operators.inspections import asset_role_agents, newest_inspections
from assetweave.operators.joins import guarded_broadcast
from assetweave.operators.nearest import nearest_places
from assetweave.operators.pairs import LS_TYPE, LSDEEL_TYPE
from assetweave.operators.relations import migration_edges
from assetweave.operators.trees import placed_types, tree_members, tree_signatures

SUPERVISED_TYPES = (BOARD_TYPE, LS_TYPE, LSDEEL_TYPE)


def broken_relations(edges: DataFrame, assets: DataFrame) -> DataFrame:
    """Active edges with an endpoint that is no current asset or not an active one, and the first reason."""
    ends = assets.select("asset_key", F.coalesce("is_active", F.lit(False)).alias("live"))
    both = (edges.filter(F.col("is_active") == F.lit(True)).select("edge_key", "rel_name", "src_key", "dst_key")
            .join(ends.toDF("src_key", "src_live"), "src_key", "left")
            .join(ends.toDF("dst_key", "dst_live"), "dst_key", "left"))
    reason = (F.when(F.col("src_live").isNull(), "missing_source").when(F.col("dst_live").isNull(), "missing_target")
              .when(~F.col("src_live"), "inactive_source").when(~F.col("dst_live"), "inactive_target"))
    return both.select("edge_key", "rel_name", "src_key", "dst_key", reason.alias("reason")).filter("reason is not null")


def replayed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and page, the landed rows that repeat an earlier landing of the same page and position."""
    out = None
    for name, records in feeds.items():
        places = records.groupBy("page_no", "position").agg(
            F.count("*").alias("copies"), F.sum(F.octet_length("body")).alias("bytes"), F.max(F.octet_length("body")).alias("kept"))
        pages = places.groupBy("page_no").agg(
            F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("replays"),
            F.coalesce(F.sum(F.col("bytes") - F.col("kept")), F.lit(0)).cast("long").alias("replay_bytes"), F.max("copies").alias("landings"))
        pages = pages.select(F.lit(name).alias("feed"), "*")
        out = pages if out is None else out.unionByName(pages)
    return out


def supervision_audit(assets: DataFrame, asset_types: DataFrame, groups: DataFrame, party_edges: DataFrame, parties: DataFrame,
                      types=SUPERVISED_TYPES) -> DataFrame:
    """Active boards without any supervising group name, or with a group and an agent of different names."""
    boards = active(assets_of_types(assets, asset_types, list(types)))
    names = guarded_broadcast(groups.select(F.col("group_key").alias("toezichtgroep_key"), F.col("naam").alias("group_name")))
    agents = asset_role_agents(boards, party_edges, parties).select("asset_key", F.col("toezichtsgroep_agent_name").alias("agent_name"))
    group, agent = F.col("group_name"), F.col("agent_name")
    finding = (F.when(blank(group) & blank(agent), "missing")
               .when(~blank(group) & ~blank(agent) & (F.lower(strip_ws(group)) != F.lower(strip_ws(agent))), "conflict"))
    return (boards.join(names, "toezichtgroep_key", "left").join(agents, "asset_key")
            .select(F.col("asset_key").alias("uuid"), "naam", "naampad", "group_name", "agent_name", finding.alias("finding"))
            .filter("finding is not null"))


def migration_audit(assets: DataFrame, asset_types: DataFrame, edges: DataFrame) -> DataFrame:
    """Whether each active legacy board has an active successor, and one inspected no earlier than itself."""
    legacy = with_type_names(active(assets_of_types(assets, asset_types, [LS_TYPE, LSDEEL_TYPE])), asset_types).select(
        F.col("asset_key").alias("legacy_key"), F.col("short_uri").alias("legacy_type"))
    boards = active(assets_of_types(assets, asset_types, [BOARD_TYPE])).select("asset_key")
    dates = newest_inspections(assets, edges, legacy.select(F.col("legacy_key").alias("asset_key")).unionByName(boards)).select(
        "asset_key", F.col("datum_laatste_keuring").alias("date"))
    successors = (migration_edges(edges).select(F.col("src_key").alias("legacy_key"), F.col("dst_key").alias("asset_key")).distinct()
                  .join(boards.withColumn("live", F.lit(1)), "asset_key", "left").join(dates, "asset_key", "left")
                  .groupBy("legacy_key").agg(F.count("live").alias("successors"), F.max(F.when(F.col("live") == 1, F.col("date"))).alias("successor_date")))
    status = F.when(F.col("successors") > 0, "migrated").when(F.col("successors") == 0, "broken").otherwise("open")
    carried = F.when((F.col("successors") > 0) & F.col("legacy_date").isNotNull(),
                     F.coalesce(F.col("successor_date") >= F.col("legacy_date"), F.lit(False)))
    return (legacy.join(successors, "legacy_key", "left").join(dates.toDF("legacy_key", "legacy_date"), "legacy_key", "left")
            .select("legacy_key", "legacy_type", status.alias("status"), F.coalesce("successors", F.lit(0)).cast("long").alias("successors"),
                    "legacy_date", "successor_date", carried.alias("carried_over")))


def migration_losses(assets: DataFrame, asset_types: DataFrame, edges: DataFrame) -> DataFrame:
    """Attribute values of migrated legacy boards that none of their successors has a value for.

    Only documents of legacy boards with an active successor, and of these
    successors, are flattened.  Empty texts and empty lists are values.
    """
    legacy = active(assets_of_types(assets, asset_types, [LS_TYPE, LSDEEL_TYPE])).select(F.col("asset_key").alias("legacy_key"), "doc")
    boards = active(assets_of_types(assets, asset_types, [BOARD_TYPE])).select(F.col("asset_key").alias("successor_key"), "doc")
    moved = (migration_edges(edges).select(F.col("src_key").alias("legacy_key"), F.col("dst_key").alias("successor_key")).distinct()
             .join(boards.select("successor_key"), "successor_key", "left_semi"))
    old = flatten_documents(legacy.join(moved, "legacy_key", "left_semi"), "legacy_key").filter(F.col("value").isNotNull())
    new = flatten_documents(boards.join(moved, "successor_key", "left_semi"), "successor_key").filter(F.col("value").isNotNull())
    carried = moved.join(new.select("successor_key", "path"), "successor_key").select("legacy_key", "path")
    return old.join(carried, ["legacy_key", "path"], "left_anti").select("legacy_key", "path", "value")


def suggest_successors(assets: DataFrame, asset_types: DataFrame, edges: DataFrame) -> DataFrame:
    """The nearest active board to each legacy board without an active successor (nulls where a position is missing)."""
    waiting = migration_audit(assets, asset_types, edges).filter("status <> 'migrated'").select("legacy_key")
    x, y, _ = point_xyz(F.col("wkt"))
    placed = assets.select("asset_key", x.alias("x"), y.alias("y")).filter("x is not null and y is not null")
    boards = active(assets_of_types(assets, asset_types, [BOARD_TYPE])).select("asset_key")
    found = nearest_places(placed.join(waiting.toDF("asset_key"), "asset_key", "left_semi"), placed.join(boards, "asset_key", "left_semi"))
    return waiting.join(found.toDF("legacy_key", "successor_key", "distance_m"), "legacy_key", "left")


def structure_drift(earlier: DataFrame, assets: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Installation roots whose level structure differs between two loads, with the types gained and lost."""
    def structures(load: DataFrame, name: str) -> DataFrame:
        return tree_signatures(tree_members(load, asset_types)).select(
            "root", F.col("structure_id").alias(f"{name}_id"), placed_types(F.col("structure")).alias(f"{name}_types"))

    before = structures(earlier.withColumn("naampad_parts", F.split("naampad", "/")), "earlier")
    both = before.join(structures(assets, "later"), "root", "full")
    none = F.array().cast("array<string>")
    old, new = F.coalesce("earlier_types", none), F.coalesce("later_types", none)
    change = F.when(F.col("earlier_id").isNull(), "appeared").when(F.col("later_id").isNull(), "vanished").otherwise("changed")
    return both.filter(~F.col("earlier_id").eqNullSafe(F.col("later_id"))).select(
        "root", change.alias("change"), "earlier_id", "later_id",
        F.array_sort(F.array_except(new, old)).alias("gained"), F.array_sort(F.array_except(old, new)).alias("lost"))


def attribute_profile(assets: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Per asset type and document path: how many assets have it, fill it, and with how many different values."""
    typed = with_type_names(assets, asset_types).select(F.col("short_uri").alias("type_name"), "asset_key", "doc")
    totals = guarded_broadcast(typed.groupBy("type_name").agg(F.count("*").alias("total")))
    # Equal values meet first, so a path with one value in very many assets is a single row afterwards.
    values = flatten_documents(typed.select(F.struct("type_name", "asset_key").alias("asset"), "doc"), "asset").groupBy(
        F.col("asset.type_name").alias("type_name"), "path", "value").agg(F.count("*").alias("n"))
    filled = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    paths = values.groupBy("type_name", "path").agg(F.sum("n").alias("assets"), filled.alias("filled"), F.count("value").alias("distinct_values"))
    return paths.join(totals, "type_name").select(
        "type_name", "path", "assets", "filled", (F.col("filled") / F.col("total")).alias("fill_rate"), "distinct_values")
