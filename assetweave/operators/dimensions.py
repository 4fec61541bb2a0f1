"""Dimension tables: asset types, relation types, groups, managers, contracts, parties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetweave.functions.dates import active_at, as_timestamp
from assetweave.functions.documents import normalize_json
from assetweave.functions.uris import prefix_key, uri_tail

VPLAN_FEATURE = "Vplan"
CONNECTION_FEATURE = "Elektrisch aansluitpunt"


def load_asset_types(asset_types: DataFrame) -> DataFrame:
    """Asset type dimension with 8-character key and the two feature flags."""
    def has(feature: str):
        return F.coalesce(F.array_contains(F.col("kenmerken"), feature), F.lit(False))

    return asset_types.select(
        prefix_key(F.col("uuid"), 8).alias("type_key"), "uuid", "naam",
        F.col("afkorting").alias("label"), "uri", F.col("korteUri").alias("short_uri"),
        "definitie", "actief",
        has(VPLAN_FEATURE).alias("vplan_kenmerk"), has(CONNECTION_FEATURE).alias("aansluitpunt_kenmerk"))


def load_relation_types(relation_types: DataFrame) -> DataFrame:
    """Relation type dimension: 4-character key, short name after '#', active default true."""
    uri = F.col("uri")
    short = F.when(uri.isNull(), F.lit(None)).when(F.instr(uri, "#") > 0, F.substring_index(uri, "#", -1)).otherwise(uri)
    return relation_types.select(
        prefix_key(F.col("uuid"), 4).alias("rel_key"), "uuid", "naam", "label", "uri", short.alias("short"),
        "definitie", F.coalesce(F.col("actief"), F.lit(True)).alias("actief"), "gericht")


def load_supervision_groups(groups: DataFrame, as_of) -> DataFrame:
    """Supervising groups with their active flag at ``as_of``."""
    van, tot = F.col("actiefInterval.van"), F.col("actiefInterval.tot")
    return groups.select(
        prefix_key(F.col("uuid"), 8).alias("group_key"), "uuid", "naam", "type", "omschrijving",
        van.alias("van"), tot.alias("tot"), active_at(van, tot, as_timestamp(as_of)).alias("actief"))


def load_managers(managers: DataFrame, as_of) -> DataFrame:
    """Managers keyed by uuid prefix, with their active flag at ``as_of``."""
    van, tot = F.col("actiefInterval.van"), F.col("actiefInterval.tot")
    return managers.select(
        prefix_key(F.col("uuid"), 8).alias("manager_key"), "uuid", "naam", "referentie", "type",
        van.alias("van"), tot.alias("tot"), active_at(van, tot, as_timestamp(as_of)).alias("actief"))


def load_contracts(contracts: DataFrame) -> DataFrame:
    """Contract dimension keyed by the first 8 characters of the uuid."""
    return contracts.select(prefix_key(F.col("uuid"), 8).alias("contract_key"), "uuid", "type", "externId",
                            "eDeltaDossiernummer", "eDeltaBesteknummer", "aannemerNaam",
                            "aannemerReferentie", "actief")


PARTY_FIELDS = "struct<`purl:Agent.naam`: string, naam: string, `AIMDBStatus.isActief`: boolean>"


def load_parties(parties: DataFrame) -> DataFrame:
    """Party (agent) vertices: 13-character key, uuid, display name, normalised doc.

    Rows that share a key keep the latest fetched one.
    """
    tail = uri_tail(F.col("agent_id"))
    fields = F.from_json(F.col("body"), PARTY_FIELDS)
    rows = parties.select(
        F.substring(tail, 1, 13).alias("agent_key"),
        F.struct(
            F.substring(tail, 1, 36).alias("uuid"),
            F.coalesce(fields.getField("purl:Agent.naam"), fields.getField("naam")).alias("name"),
            fields.getField("AIMDBStatus.isActief").alias("is_active"),
            F.col("body"),
        ).alias("p"),
        "fetched_at")
    latest = rows.groupBy("agent_key").agg(F.max_by("p", "fetched_at").alias("p"))
    return latest.select("agent_key", "p.uuid", "p.name", "p.is_active", normalize_json(F.col("p.body")).alias("doc"))


# Reference SQL (DuckDB dialect) of the dimension builds, for cross-checking.
ASSET_TYPE_DIMENSION_SQL = """
SELECT substr(uuid, 1, 8) AS type_key, uuid, naam, afkorting AS label, uri, korteUri AS short_uri, definitie, actief,
       coalesce(list_contains(kenmerken, 'Vplan'), false) AS vplan_kenmerk,
       coalesce(list_contains(kenmerken, 'Elektrisch aansluitpunt'), false) AS aansluitpunt_kenmerk
FROM asset_types
"""

RELATION_TYPE_DIMENSION_SQL = """
SELECT substr(uuid, 1, 4) AS rel_key, uuid, naam, label, uri,
       CASE WHEN uri IS NULL THEN NULL WHEN strpos(uri, '#') > 0 THEN regexp_extract(uri, '[^#]*$') ELSE uri END AS short,
       definitie, coalesce(actief, true) AS actief, gericht
FROM relation_types
"""

CONTRACT_DIMENSION_SQL = """
SELECT substr(uuid, 1, 8) AS contract_key, uuid, type, externId, eDeltaDossiernummer, eDeltaBesteknummer,
       aannemerNaam, aannemerReferentie, actief
FROM contracts
"""
