"""Detail export: every active inspection of every active board, with flattened attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetweave.functions.documents import flatten_json
from assetweave.functions.uris import uri_tail
from assetweave.operators.assets import BOARD_TYPE, INSPECTION_TYPE, active, assets_of_types, inspection_fields
from assetweave.operators.inspections import HAS_INSPECTION, first_agent_per_role
from assetweave.operators.joins import guarded_broadcast

DETAIL_COLUMNS = ("uuid", "naampad", "toezichtgroep", "toezichter", "inspection_key", "keuringsdatum", "resultaat")


def detail_order() -> tuple:
    """Report order: name path ascending, date descending, inspection key ascending."""
    return (F.asc_nulls_first("naampad"), F.desc_nulls_last("keuringsdatum"), F.asc_nulls_first("inspection_key"))


def board_inspections(assets: DataFrame, edges: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Every active inspection linked to an active board, once per pair: asset_key, inspection_key, keuringsdatum, resultaat."""
    boards = active(assets_of_types(assets, asset_types, [BOARD_TYPE]))
    insp = inspection_fields(active(assets_of_types(assets, asset_types, [INSPECTION_TYPE]))).select(
        F.col("asset_key").alias("dst_key"), "keuringsdatum", uri_tail(F.col("resultaat_uri")).alias("resultaat"))
    return (edges.filter((F.col("rel_name") == HAS_INSPECTION) & (F.col("is_active") == F.lit(True)))
            .select("src_key", "dst_key").distinct()  # several edges may link one pair
            .join(boards.select(F.col("asset_key").alias("src_key")), "src_key", "left_semi")
            .join(insp, "dst_key", "inner")
            .select(F.col("src_key").alias("asset_key"), F.col("dst_key").alias("inspection_key"),
                    "keuringsdatum", "resultaat"))


def inspection_details(assets: DataFrame, edges: DataFrame, party_edges: DataFrame, parties: DataFrame,
                       asset_types: DataFrame) -> DataFrame:
    """One row per active board and active inspection, or one empty row for a board without any.

    Group and supervisor are the names of the first agents (feed order) of the
    board's active party edges in those roles.
    """
    boards = active(assets_of_types(assets, asset_types, [BOARD_TYPE]))
    hops = board_inspections(assets, edges, asset_types)
    firsts = first_agent_per_role(party_edges, ("toezichtsgroep", "toezichter"), only_active=True)
    names = guarded_broadcast(parties.select("agent_key", "name"))
    rows = (boards.select("asset_key", "naampad").join(hops, "asset_key", "left")
            .join(firsts, "asset_key", "left")
            .join(names.select(F.col("agent_key").alias("toezichtsgroep_agent_key"), F.col("name").alias("toezichtgroep")),
                  "toezichtsgroep_agent_key", "left")
            .join(names.select(F.col("agent_key").alias("toezichter_agent_key"), F.col("name").alias("toezichter")),
                  "toezichter_agent_key", "left"))
    return rows.select(F.col("asset_key").alias("uuid"), "naampad", "toezichtgroep", "toezichter",
                       "inspection_key", "keuringsdatum", "resultaat")


def flatten_documents(docs: DataFrame, key: str = "asset_key", prefix: str | None = None,
                      drop=("_id", "_rev")) -> DataFrame:
    """Long (key, path, value) rows of flattened JSON documents."""
    flat = docs.select(key, F.explode(flatten_json(prefix, drop)(F.col("doc"))).alias("f"))
    return flat.select(key, F.col("f.path").alias("path"), F.col("f.value").alias("value"))


def details_with_labels(details: DataFrame, assets: DataFrame, labels: DataFrame) -> DataFrame:
    """Detail rows with the board's label and the inspection's flattened attributes (long form)."""
    listed = details.select("inspection_key").distinct()
    documents = assets.select(F.col("asset_key").alias("inspection_key"), "doc").join(listed, "inspection_key", "left_semi")
    flat = flatten_documents(documents, "inspection_key", prefix="keuring")
    labelled = details.join(labels.select(F.col("asset_key").alias("uuid"), "label"), "uuid", "left")
    return labelled.join(flat, "inspection_key", "left").select("uuid", "inspection_key", "label", "path", "value")
