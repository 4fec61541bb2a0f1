"""Legacy board pairing, consolidation and missing-link checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetweave.operators.assets import active, assets_of_types
from assetweave.operators.inspections import newest_inspections
from assetweave.operators.joins import guarded_broadcast
from assetweave.operators.report import UNKNOWN_GROUP, group_names

LS_TYPE = "lgc:installatie#LS"
LSDEEL_TYPE = "lgc:installatie#LSDeel"
FEEDS = "Voedt"
BELONGS_TO = "HoortBij"


def pair_legacy_boards(assets: DataFrame, edges: DataFrame, asset_types: DataFrame, groups: DataFrame) -> DataFrame:
    """Voedt pairs of active LS to LSDeel, plus unpaired active LS and LSDeel singles.

    One row per chosen asset (the LSDeel when present, else the LS) with its
    lowest-rank candidate; among several pairs for one LSDeel the smallest LS key.
    """
    ls_all = assets_of_types(assets, asset_types, [LS_TYPE])
    deel_all = assets_of_types(assets, asset_types, [LSDEEL_TYPE])
    ls_active = active(ls_all).select(F.col("asset_key").alias("src_key"))
    fed = (edges.filter(F.col("rel_name") == FEEDS)
           .join(ls_active, "src_key", "left_semi")
           .join(deel_all.select(F.col("asset_key").alias("dst_key")), "dst_key", "left_semi"))
    pairs = (fed.groupBy(F.col("dst_key").alias("lsdeel_key")).agg(F.min("src_key").alias("ls_key"))
             .select(F.col("lsdeel_key").alias("uuid"), F.lit("LSDeel").alias("type"), F.lit("voedt").alias("match"),
                     "ls_key", "lsdeel_key"))
    paired_ls = fed.select(F.col("src_key").alias("asset_key")).distinct()
    single_ls = (active(ls_all).select("asset_key").join(paired_ls, "asset_key", "left_anti")
                 .select(F.col("asset_key").alias("uuid"), F.lit("LS").alias("type"), F.lit("single_ls").alias("match"),
                         F.col("asset_key").alias("ls_key"), F.lit(None).cast("string").alias("lsdeel_key")))
    single_deel = (active(deel_all).select("asset_key").join(pairs.select(F.col("uuid").alias("asset_key")),
                                                             "asset_key", "left_anti")
                   .select(F.col("asset_key").alias("uuid"), F.lit("LSDeel").alias("type"),
                           F.lit("single_lsdeel").alias("match"), F.lit(None).cast("string").alias("ls_key"),
                           F.col("asset_key").alias("lsdeel_key")))
    chosen = pairs.unionByName(single_ls).unionByName(single_deel)
    names = guarded_broadcast(group_names(groups))
    info = assets.select(F.col("asset_key").alias("uuid"), "naam", "naampad", "toezichtgroep_key")
    return (chosen.join(info, "uuid", "left").join(names, "toezichtgroep_key", "left")
            .select("uuid", "type", "match", "ls_key", "lsdeel_key",
                    F.coalesce("group_naam", F.lit(UNKNOWN_GROUP)).alias("toezichtgroep"), "naam", "naampad"))


def consolidate_pairs(pairs: DataFrame, assets: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep the newer inspection of the two sides of each pair or single.

    A null date loses; equal date texts keep the LSDeel side.
    """
    sides = (pairs.select(F.col("ls_key").alias("asset_key")).unionByName(
        pairs.select(F.col("lsdeel_key").alias("asset_key"))).filter(F.col("asset_key").isNotNull()).distinct())
    newest = newest_inspections(assets, edges, sides)

    def side(col: str, tag: str) -> DataFrame:
        return newest.select(F.col("asset_key").alias(col), F.col("datum_laatste_keuring").alias(f"d_{tag}"),
                             F.col("resultaat_keuring").alias(f"r_{tag}"))
    j = pairs.join(side("ls_key", "ls"), "ls_key", "left").join(side("lsdeel_key", "deel"), "lsdeel_key", "left")
    take_deel = F.col("d_deel").isNotNull() & (F.col("d_ls").isNull() | (F.col("d_deel") >= F.col("d_ls")))
    take_ls = ~take_deel & F.col("d_ls").isNotNull()
    return j.select(
        "uuid",
        F.when(take_deel, F.col("lsdeel_key")).when(take_ls, F.col("ls_key")).alias("source_key"),
        F.when(take_deel, F.col("d_deel")).when(take_ls, F.col("d_ls")).alias("datum_laatste_keuring"),
        F.when(take_deel, F.col("r_deel")).when(take_ls, F.col("r_ls")).alias("resultaat_keuring"))


def pair_by_parent(assets: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Opt-in sibling match: active LSDeel whose name-path parent is an active LS's name path."""
    ls = active(assets_of_types(assets, asset_types, [LS_TYPE])).select(
        F.col("asset_key").alias("ls_key"), F.col("naampad").alias("match_path")).filter(F.col("match_path").isNotNull())
    deel = active(assets_of_types(assets, asset_types, [LSDEEL_TYPE])).select(
        F.col("asset_key").alias("lsdeel_key"), F.col("naampad_parent").alias("match_path")).filter(
        F.col("match_path").isNotNull())
    return ls.join(deel, "match_path", "inner").select("ls_key", "lsdeel_key")


def missing_relation(assets: DataFrame, edges: DataFrame, asset_types: DataFrame, source_types: list[str],
                     target_type: str, rel_name: str = BELONGS_TO) -> DataFrame:
    """Active assets of the source types with no ``rel_name`` edge to an active target-type asset."""
    sources = active(assets_of_types(assets, asset_types, source_types))
    targets = active(assets_of_types(assets, asset_types, [target_type])).select(F.col("asset_key").alias("dst_key"))
    linked = (edges.filter(F.col("rel_name") == rel_name).join(targets, "dst_key", "left_semi")
              .select(F.col("src_key").alias("asset_key")))
    return sources.join(linked, "asset_key", "left_anti").select(F.col("asset_key").alias("uuid"), "naam")


def missing_role(assets: DataFrame, party_edges: DataFrame, parties: DataFrame, asset_types: DataFrame,
                 type_short_uri: str, role: str = "toezichter") -> DataFrame:
    """Active assets of a type without a party edge in ``role`` to a known agent."""
    known = guarded_broadcast(parties.select(F.col("agent_key").alias("dst_agent_key")))
    having = (party_edges.filter((F.col("src_kind") == "asset") & (F.col("rol") == role))
              .join(known, "dst_agent_key", "left_semi").select(F.col("src_key").alias("asset_key")))
    sources = active(assets_of_types(assets, asset_types, [type_short_uri]))
    return sources.join(having, "asset_key", "left_anti").select(F.col("asset_key").alias("uuid"), "naam")
