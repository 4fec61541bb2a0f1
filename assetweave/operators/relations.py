"""Edge tables: asset relations, party relations and the derived typed edge sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetweave.functions.uris import AGENT_TYPE_URI, prefix_key, uri_key, uri_tail
from assetweave.operators.assets import active, with_parsed
from assetweave.operators.joins import feed_order, guarded_broadcast

RELATION_FIELDS = (
    "struct<`@id`: string, `@type`: string,"
    " `RelatieObject.bron`: struct<`@id`: string, `@type`: string>,"
    " `RelatieObject.doel`: struct<`@id`: string, `@type`: string>,"
    " `AIMDBStatus.isActief`: boolean, `HeeftBetrokkene.rol`: string>"
)

TYPED_EDGE_SETS = ("Voedt", "Sturing", "Bevestiging", "HoortBij", "HeeftKeuring")
MIGRATION = "GemigreerdNaar"


def _parsed(records: DataFrame) -> DataFrame:
    """Feed position and parsed body of each version; a later filter on the body's fields doesn't parse it again."""
    return with_parsed(records.select(feed_order().alias("ord"), "body"), "body", RELATION_FIELDS).select("ord", F.col("d").alias("r"))


def load_asset_relations(records: DataFrame, relation_types: DataFrame) -> DataFrame:
    """Current asset-to-asset edges, latest kept version per edge key.

    Versions of unknown relation type are dropped before the latest version
    is chosen.  The reduction is a partial aggregate (``max_by`` on feed
    order), so a key with many versions never gathers them in one task.
    Keeps ``ord`` (feed position of the winning version) for feed-order rules.
    """
    types = guarded_broadcast(relation_types.select(
        F.col("uri").alias("type_uri"), prefix_key(F.col("uuid"), 4).alias("rel_key"), F.col("naam").alias("rel_name")))
    parsed = _parsed(records)
    versions = parsed.select(
        "ord",
        uri_key(F.col("r").getField("@id"), 36).alias("edge_key"),
        F.col("r").getField("@type").alias("type_uri"),
        uri_key(F.col("r").getField("RelatieObject.bron").getField("@id"), 36).alias("src_key"),
        uri_key(F.col("r").getField("RelatieObject.doel").getField("@id"), 36).alias("dst_key"),
        F.coalesce(F.col("r").getField("AIMDBStatus.isActief"), F.lit(True)).alias("is_active"),
    ).join(types, "type_uri", "inner")
    latest = versions.groupBy("edge_key").agg(F.max_by(
        F.struct("src_key", "dst_key", "rel_key", "rel_name", "is_active", "ord"), "ord").alias("e"))
    return latest.select("edge_key", "e.src_key", "e.dst_key", "e.rel_key", "e.rel_name", "e.is_active", "e.ord")


def unknown_relation_types(records: DataFrame, relation_types: DataFrame) -> DataFrame:
    """Relation versions dropped for an unknown type, counted per type URI."""
    uris = guarded_broadcast(relation_types.select(F.col("uri").alias("type_uri")).distinct())
    versions = _parsed(records).select(F.col("r").getField("@type").alias("type_uri"), "ord").dropDuplicates(["ord"])
    return versions.join(uris, "type_uri", "left_anti").groupBy("type_uri").agg(F.count("*").alias("versions"))


def load_party_relations(records: DataFrame) -> DataFrame:
    """Edges from an asset or agent to an agent, with role; latest version per edge."""
    r = F.col("r")
    src = r.getField("RelatieObject.bron")
    is_agent = F.coalesce(src.getField("@type") == F.lit(AGENT_TYPE_URI), F.lit(False))
    rol = r.getField("HeeftBetrokkene.rol")
    versions = _parsed(records).select(
        "ord",
        uri_key(r.getField("@id"), 36).alias("edge_key"),
        F.when(is_agent, F.lit("agent")).otherwise(F.lit("asset")).alias("src_kind"),
        F.when(is_agent, uri_key(src.getField("@id"), 13)).otherwise(uri_key(src.getField("@id"), 36)).alias("src_key"),
        uri_key(r.getField("RelatieObject.doel").getField("@id"), 13).alias("dst_agent_key"),
        F.when(F.instr(rol, "/") > 0, uri_tail(rol)).alias("rol"),
        F.coalesce(r.getField("AIMDBStatus.isActief"), F.lit(True)).alias("is_active"),
    )
    latest = versions.groupBy("edge_key").agg(F.max_by(
        F.struct("src_kind", "src_key", "dst_agent_key", "rol", "is_active", "ord"), "ord").alias("e"))
    return latest.select("edge_key", "e.src_kind", "e.src_key", "e.dst_agent_key", "e.rol", "e.is_active", "e.ord")


def derive_typed_edges(edges: DataFrame, assets: DataFrame, names=TYPED_EDGE_SETS) -> DataFrame:
    """Active edges of the named types whose both endpoints are active current assets."""
    live = active(assets).select("asset_key")
    typed = edges.filter(F.col("rel_name").isin(list(names)) & (F.col("is_active") == F.lit(True)))
    return (typed
            .join(live.withColumnRenamed("asset_key", "src_key"), "src_key", "left_semi")
            .join(live.withColumnRenamed("asset_key", "dst_key"), "dst_key", "left_semi")
            .select(F.col("rel_name").alias("edge_type"), "edge_key", "src_key", "dst_key"))


def migration_edges(edges: DataFrame) -> DataFrame:
    """Active migration edges (legacy asset to successor); endpoints unchecked."""
    return (edges.filter((F.col("rel_name") == MIGRATION) & (F.col("is_active") == F.lit(True)))
            .select("edge_key", "src_key", "dst_key"))


def outbound_neighbours(edges: DataFrame, sources: DataFrame, targets: DataFrame, rel_name: str) -> DataFrame:
    """One outbound hop over active edges of ``rel_name`` from ``sources`` to ``targets``."""
    hop = edges.filter((F.col("rel_name") == rel_name) & (F.col("is_active") == F.lit(True)))
    return (hop.join(sources.select(F.col("asset_key").alias("src_key")), "src_key", "left_semi")
            .join(targets.select(F.col("asset_key").alias("dst_key")), "dst_key", "left_semi")
            .select("src_key", "edge_key", "dst_key"))


# Reference SQL (DuckDB dialect): latest known-type version per edge key.
ASSET_RELATIONS_SQL = """
WITH v AS (
  SELECT page_no, position,
         substr(regexp_extract(json_extract_string(body, '$."@id"'), '[^/]*$'), 1, 36) AS edge_key,
         json_extract_string(body, '$."@type"') AS type_uri,
         substr(regexp_extract(json_extract_string(body, '$."RelatieObject.bron"."@id"'), '[^/]*$'), 1, 36) AS src_key,
         substr(regexp_extract(json_extract_string(body, '$."RelatieObject.doel"."@id"'), '[^/]*$'), 1, 36) AS dst_key,
         coalesce(CAST(json_extract(body, '$."AIMDBStatus.isActief"') AS BOOLEAN), true) AS is_active
  FROM relation_records),
k AS (SELECT v.*, substr(t.uuid, 1, 4) AS rel_key, t.naam AS rel_name FROM v JOIN relation_types t ON t.uri = v.type_uri),
r AS (SELECT *, row_number() OVER (PARTITION BY edge_key ORDER BY page_no DESC, position DESC) AS rn FROM k)
SELECT edge_key, src_key, dst_key, rel_key, rel_name, is_active FROM r WHERE rn = 1
"""

MIGRATION_EDGES_SQL = f"""
SELECT edge_key, src_key, dst_key FROM ({ASSET_RELATIONS_SQL}) e
WHERE rel_name = 'GemigreerdNaar' AND is_active
"""

# Reference SQL (DuckDB dialect): latest version per party edge key.
PARTY_RELATIONS_SQL = """
WITH v AS (
  SELECT page_no, position,
         substr(regexp_extract(json_extract_string(body, '$."@id"'), '[^/]*$'), 1, 36) AS edge_key,
         coalesce(json_extract_string(body, '$."RelatieObject.bron"."@type"') = 'http://purl.org/dc/terms/Agent', false)
           AS is_agent,
         regexp_extract(json_extract_string(body, '$."RelatieObject.bron"."@id"'), '[^/]*$') AS src_tail,
         substr(regexp_extract(json_extract_string(body, '$."RelatieObject.doel"."@id"'), '[^/]*$'), 1, 13)
           AS dst_agent_key,
         json_extract_string(body, '$."HeeftBetrokkene.rol"') AS rol_uri,
         coalesce(CAST(json_extract(body, '$."AIMDBStatus.isActief"') AS BOOLEAN), true) AS is_active
  FROM party_relation_records),
r AS (SELECT *, row_number() OVER (PARTITION BY edge_key ORDER BY page_no DESC, position DESC) AS rn FROM v)
SELECT edge_key, CASE WHEN is_agent THEN 'agent' ELSE 'asset' END AS src_kind,
       CASE WHEN is_agent THEN substr(src_tail, 1, 13) ELSE substr(src_tail, 1, 36) END AS src_key,
       dst_agent_key,
       CASE WHEN strpos(rol_uri, '/') > 0 THEN regexp_extract(rol_uri, '[^/]*$') END AS rol,
       is_active
FROM r WHERE rn = 1
"""
