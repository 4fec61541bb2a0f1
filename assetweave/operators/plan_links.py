"""Maintenance-plan links of assets whose type carries the Vplan feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetweave.functions.dates import iso_date
from assetweave.operators.assets import with_type_names
from assetweave.operators.dimensions import VPLAN_FEATURE

LINK_KEY = "vplankoppeling_uuid"


def eligible_assets(assets: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Current assets (any activity) whose type lists the Vplan feature."""
    named = with_type_names(assets, asset_types)
    return named.filter(F.coalesce(F.array_contains("kenmerken", VPLAN_FEATURE), F.lit(False))).select("asset_key")


def plan_links(links: DataFrame, eligible: DataFrame) -> DataFrame:
    """One row per distinct link of an eligible asset; dates parsed as ISO dates."""
    kept = links.join(eligible.select(F.col("asset_key").alias("asset_uuid")), "asset_uuid", "left_semi")
    return kept.dropDuplicates([LINK_KEY]).select(
        LINK_KEY, F.col("asset_uuid").alias("asset_key"), "vplan_uuid", "vplan_nummer",
        iso_date(F.col("inDienstDatum")).alias("in_dienst"), iso_date(F.col("uitDienstDatum")).alias("uit_dienst"))


def insert_absent(stored: DataFrame | None, batch: DataFrame, key: str = LINK_KEY) -> DataFrame:
    """Stored rows unchanged plus batch rows whose key is not stored yet."""
    if stored is None:
        return batch
    return stored.unionByName(batch.join(stored.select(key), key, "left_anti"))


def resume_after(eligible: DataFrame, mark: str | None) -> DataFrame:
    """Eligible keys at or after the saved progress mark (all when unset), not yet done."""
    kept = eligible if mark is None else eligible.filter(F.col("asset_key") >= F.lit(mark))
    return kept.select("asset_key", F.lit(False).alias("done"))


# Reference SQL (DuckDB dialect): the current type of an asset is that of its
# latest version of known type; links of assets whose type lists Vplan.
PLAN_LINKS_SQL = """
WITH v AS (SELECT page_no, position,
                  substr(regexp_extract(json_extract_string(body, '$."@id"'), '[^/]*$'), 1, 36) AS asset_key,
                  json_extract_string(body, '$."@type"') AS type_uri FROM asset_records),
k AS (SELECT v.*, a.kenmerken FROM v JOIN asset_types a ON a.uri = v.type_uri),
c AS (SELECT *, row_number() OVER (PARTITION BY asset_key ORDER BY page_no DESC, position DESC) AS rn FROM k),
e AS (SELECT asset_key FROM c WHERE rn = 1 AND coalesce(list_contains(kenmerken, 'Vplan'), false)),
l AS (SELECT DISTINCT ON (vplankoppeling_uuid) * FROM plan_links WHERE asset_uuid IN (SELECT asset_key FROM e))
SELECT vplankoppeling_uuid, asset_uuid AS asset_key, vplan_uuid, vplan_nummer,
       CASE WHEN regexp_full_match(inDienstDatum, '\\d{4}-\\d{2}-\\d{2}')
            THEN TRY_CAST(try_strptime(inDienstDatum, '%Y-%m-%d') AS DATE) END AS in_dienst,
       CASE WHEN regexp_full_match(uitDienstDatum, '\\d{4}-\\d{2}-\\d{2}')
            THEN TRY_CAST(try_strptime(uitDienstDatum, '%Y-%m-%d') AS DATE) END AS uit_dienst
FROM l
"""
