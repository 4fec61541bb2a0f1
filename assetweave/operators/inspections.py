"""Inspection lookups: latest inspection, role agents, active contracts, classification."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetweave.functions.dates import as_date, iso_date
from assetweave.functions.text import strip_ws
from assetweave.functions.uris import uri_tail
from assetweave.operators.assets import INSPECTION_TYPE, active, assets_of_types, contract_links, inspection_fields
from assetweave.operators.joins import guarded_broadcast

HAS_INSPECTION = "HeeftKeuring"
ROLES = ("toezichtsgroep", "toezichter", "schadebeheerder")
DEFAULT_CUTOFF = _dt.date(2021, 1, 1)

CATEGORIES = (
    "conform",
    "conform met opmerkingen",
    "niet-conform met inbreuken",
    "vervallen keuring, conform",
    "vervallen keuring, niet conform",
    "geen keuring",
)


def newest_inspections(assets: DataFrame, edges: DataFrame, owners: DataFrame) -> DataFrame:
    """Newest dated inspection per owner over HeeftKeuring edges of any activity.

    Candidates are current assets of any type and activity whose inspection
    date is not null (empty text counts); the greatest date text wins, ties
    broken by the greater inspection key.  ``owners`` holds ``asset_key``.
    Returns (asset_key, inspection_key, datum_laatste_keuring, resultaat_keuring).
    """
    dated = inspection_fields(assets).filter(F.col("keuringsdatum").isNotNull()).select(
        F.col("asset_key").alias("dst_key"), "keuringsdatum", "resultaat_uri")
    hops = (edges.filter(F.col("rel_name") == HAS_INSPECTION)
            .join(owners.select(F.col("asset_key").alias("src_key")), "src_key", "left_semi")
            .join(dated, "dst_key", "inner"))
    best = hops.groupBy("src_key").agg(F.max_by(
        F.struct(F.col("dst_key").alias("inspection_key"), "keuringsdatum", "resultaat_uri"),
        F.struct("keuringsdatum", "dst_key")).alias("b"))
    return best.select(F.col("src_key").alias("asset_key"), "b.inspection_key",
                       F.col("b.keuringsdatum").alias("datum_laatste_keuring"),
                       uri_tail(F.col("b.resultaat_uri")).alias("resultaat_keuring"))


def latest_inspection(assets: DataFrame, edges: DataFrame, asset_types: DataFrame, type_short_uri: str) -> DataFrame:
    """Newest linked inspection per active asset of a type (nulls when none)."""
    owners = active(assets_of_types(assets, asset_types, [type_short_uri])).select("asset_key")
    newest = newest_inspections(assets, edges, owners)
    return owners.join(newest, "asset_key", "left")


def first_agent_per_role(party_edges: DataFrame, roles=ROLES, only_active: bool = False) -> DataFrame:
    """Per asset, the target agent of the first edge (feed order) in each role.

    A partial aggregate (``min_by`` per role) - no per-asset gathering.
    Returns asset_key and one ``<role>_agent_key`` column per role.
    """
    pe = party_edges.filter(F.col("src_kind") == "asset")
    if only_active:
        pe = pe.filter(F.col("is_active") == F.lit(True))
    pe = pe.filter(F.col("rol").isin(list(roles)))
    aggs = [F.min_by(F.col("dst_agent_key"), F.when(F.col("rol") == r, F.col("ord"))).alias(f"{r}_agent_key")
            for r in roles]
    return pe.groupBy(F.col("src_key").alias("asset_key")).agg(*aggs)


def asset_role_agents(assets: DataFrame, party_edges: DataFrame, parties: DataFrame, roles=ROLES) -> DataFrame:
    """First agent per supervision role of every current asset, with uuid and name."""
    firsts = first_agent_per_role(party_edges, roles)
    out = assets.select("asset_key").join(firsts, "asset_key", "left")
    agents = guarded_broadcast(parties.select("agent_key", "uuid", "name"))
    cols = ["asset_key"]
    for r in roles:
        a = agents.select(F.col("agent_key").alias(f"{r}_agent_key"), F.col("uuid").alias(f"{r}_agent_uuid"),
                          F.col("name").alias(f"{r}_agent_name"))
        out = out.join(a, f"{r}_agent_key", "left")
        cols += [f"{r}_agent_key", f"{r}_agent_uuid", f"{r}_agent_name"]
    return out.select(*cols)


def contract_numbers(contracts: DataFrame) -> DataFrame:
    """Dossier number per contract key (the greatest uuid when a key repeats)."""
    return (contracts.groupBy(F.substring("uuid", 1, 8).alias("contract_key"))
            .agg(F.max_by("eDeltaDossiernummer", "uuid").alias("dossier")))


def active_contract_numbers(assets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Pipe-joined dossier numbers of each asset's active links, in link order."""
    links = (contract_links(assets).filter(F.col("status_uri").contains("/actief"))
             .join(guarded_broadcast(contract_numbers(contracts)), "contract_key", "inner")
             .filter(F.col("dossier").isNotNull()))
    per_asset = links.groupBy("asset_key").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "dossier"))).alias("l"))
    numbers = F.transform(F.col("l"), lambda x: x.getField("dossier"))
    joined = assets.select("asset_key").join(per_asset, "asset_key", "left")
    return joined.select("asset_key",
                         F.coalesce(F.array_join(numbers, "|"), F.lit("")).alias("actief_bestekken"),
                         F.when(numbers.isNull(), 0).otherwise(F.size(numbers)).cast("int").alias("n_active"))


def result_text(resultaat: Column) -> Column:
    """Result in lower case without outer spaces; empty when it is missing or says that none is known."""
    r = F.lower(strip_ws(resultaat))
    is_blank = r.isNull() | (r == "") | r.contains("niet gekend") | (r == "geen keuring")
    return F.when(is_blank, F.lit("")).otherwise(r)


def is_non_conform(r: Column) -> Column:
    """Whether a ``result_text`` reports an installation that failed its inspection."""
    return (r.contains("niet-conform") | r.contains("niet conform") | r.contains("inbreuk")
            | r.startswith("niet-") | (r.contains("niet") & r.contains("conform")))


def category(datum: Column, resultaat: Column, cutoff) -> Column:
    """One of six compliance categories for an inspection date and result text."""
    r = result_text(resultaat)
    non_conform = is_non_conform(r)
    cut = F.lit(as_date(cutoff))
    return (F.when(datum.isNull(), F.lit("geen keuring"))
            .when(datum <= cut,
                  F.when(non_conform, F.lit("vervallen keuring, niet conform"))
                  .when(r.contains("conform"), F.lit("vervallen keuring, conform"))
                  .otherwise(F.lit("geen keuring")))
            .otherwise(
                F.when(non_conform, F.lit("niet-conform met inbreuken"))
                .when(r.contains("opmerk"), F.lit("conform met opmerkingen"))
                .when(r.contains("conform"), F.lit("conform"))
                .otherwise(F.lit("geen keuring"))))


def classify_inspections(assets: DataFrame, asset_types: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Category of every current inspection asset."""
    insp = inspection_fields(assets_of_types(assets, asset_types, [INSPECTION_TYPE]))
    datum = iso_date(F.col("keuringsdatum"))
    res = uri_tail(F.col("resultaat_uri"))
    return insp.select(F.col("asset_key").alias("inspection_key"), datum.alias("datum"), res.alias("resultaat"),
                       category(datum, res, cutoff).alias("category"))
