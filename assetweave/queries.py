"""Named queries over a landed register folder.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame; the
folder holds one ``<table>.parquet`` per landed table.  Parameters keep the
defaults of the register's standard reports and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import uuid

from assetweave.functions import clock as C
from assetweave.functions.documents import normalize_json
from assetweave.functions.geometry import linestring_vertices, with_geojson, with_projected_vertices
from assetweave.functions.uris import short_uri as short_uri_of
from assetweave.operators import assets as A
from assetweave.operators import audits as AU
from assetweave.operators import details as DT
from assetweave.operators import dimensions as D
from assetweave.operators import enrich as EN
from assetweave.operators import filters as FL
from assetweave.operators import history as H
from assetweave.operators import inspections as I
from assetweave.operators import pairs as PR
from assetweave.operators import periods as PD
from assetweave.operators import plan_links as PL
from assetweave.operators import relations as R
from assetweave.operators import report as P
from assetweave.plans import jobs as J
from assetweave.plans.register import Register
from assetweave.session import scratch_path
from assetweave.sources.stored import StoredTable
from assetweave.sources.tables import read_in_order

HOME_HOST = "https://otl.example.org/"
DEFAULT_ROOT = "PCC0001"


# -- dimensions ---------------------------------------------------------------

def load_asset_types(spark: SparkSession, folder: str) -> DataFrame:
    return D.load_asset_types(Register(spark, folder).asset_types)


def load_relation_types(spark: SparkSession, folder: str) -> DataFrame:
    return D.load_relation_types(Register(spark, folder).relation_types)


def load_supervision_groups(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    reg = Register(spark, folder, as_of)
    return D.load_supervision_groups(reg.groups, reg.as_of)


def load_managers(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    reg = Register(spark, folder, as_of)
    return D.load_managers(reg.managers, reg.as_of)


def load_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return D.load_contracts(Register(spark, folder).contracts)


def load_parties(spark: SparkSession, folder: str) -> DataFrame:
    return Register(spark, folder).parties


# -- vertices and edges ---------------------------------------------------------

def load_assets(spark: SparkSession, folder: str) -> DataFrame:
    return Register(spark, folder).assets.select(*A.VERTEX_COLUMNS)


def contract_links(spark: SparkSession, folder: str) -> DataFrame:
    return A.contract_links(Register(spark, folder).assets).drop("status_uri")


def load_asset_relations(spark: SparkSession, folder: str) -> DataFrame:
    return Register(spark, folder).edges.drop("ord")


def load_party_relations(spark: SparkSession, folder: str) -> DataFrame:
    return Register(spark, folder).party_edges.drop("ord")


def derive_typed_edges(spark: SparkSession, folder: str) -> DataFrame:
    reg = Register(spark, folder)
    return R.derive_typed_edges(reg.edges, reg.assets)


def migration_edges(spark: SparkSession, folder: str) -> DataFrame:
    return R.migration_edges(Register(spark, folder).edges)


def outbound_neighbours(spark: SparkSession, folder: str, rel_name: str = "HeeftKeuring",
                        src_type: str = A.BOARD_TYPE, dst_type: str = A.INSPECTION_TYPE) -> DataFrame:
    reg = Register(spark, folder)
    FL.require_types(reg.asset_types, [src_type, dst_type])
    src = A.active(A.assets_of_types(reg.assets, reg.asset_types, [src_type]))
    dst = A.active(A.assets_of_types(reg.assets, reg.asset_types, [dst_type]))
    return R.outbound_neighbours(reg.edges, src, dst, rel_name)


# -- inspections and the summary report ---------------------------------------------

def latest_inspection(spark: SparkSession, folder: str, type_short_uri: str = A.BOARD_TYPE) -> DataFrame:
    reg = Register(spark, folder)
    FL.require_types(reg.asset_types, [type_short_uri])
    return I.latest_inspection(reg.assets, reg.edges, reg.asset_types, type_short_uri)


def asset_role_agents(spark: SparkSession, folder: str) -> DataFrame:
    reg = Register(spark, folder)
    return I.asset_role_agents(reg.assets, reg.party_edges, reg.parties)


def active_contract_numbers(spark: SparkSession, folder: str) -> DataFrame:
    reg = Register(spark, folder)
    return I.active_contract_numbers(reg.assets, reg.contracts)


def classify_inspections(spark: SparkSession, folder: str, cutoff=I.DEFAULT_CUTOFF) -> DataFrame:
    reg = Register(spark, folder)
    return I.classify_inspections(reg.assets, reg.asset_types, cutoff)


def routed_report(spark: SparkSession, folder: str, rules=None, type_short_uri: str = A.BOARD_TYPE,
                   cutoff=I.DEFAULT_CUTOFF) -> DataFrame:
    """Report rows with every routing column (resolved and canonical group, exclusion, sheet)."""
    reg = Register(spark, folder)
    FL.require_types(reg.asset_types, [type_short_uri])
    return P.inspection_report(reg.assets, reg.edges, reg.party_edges, reg.asset_types, reg.parties, reg.groups,
                               reg.contracts, rules, type_short_uri, cutoff)


def inspection_report(spark: SparkSession, folder: str, rules=None, type_short_uri: str = A.BOARD_TYPE,
                      cutoff=I.DEFAULT_CUTOFF) -> DataFrame:
    return routed_report(spark, folder, rules, type_short_uri, cutoff).select(*P.REPORT_COLUMNS)


def resolve_report_group(spark: SparkSession, folder: str) -> DataFrame:
    return routed_report(spark, folder).select("uuid", "resolved_group")


def canonical_group(spark: SparkSession, folder: str, rules=None) -> DataFrame:
    return routed_report(spark, folder, rules).select("uuid", "resolved_group", "canonical_group")


def excluded_assets(spark: SparkSession, folder: str, rules=None) -> DataFrame:
    return routed_report(spark, folder, rules).select("uuid", "excluded")


def route_records(spark: SparkSession, folder: str, rules=None) -> DataFrame:
    return routed_report(spark, folder, rules).select("uuid", "sheet")


def compliance_pivot(spark: SparkSession, folder: str, rules=None, include_excluded: bool = False) -> DataFrame:
    return P.compliance_pivot(routed_report(spark, folder, rules), rules, include_excluded)


def drop_reasons(spark: SparkSession, folder: str, cutoff=I.DEFAULT_CUTOFF) -> DataFrame:
    return P.drop_reasons(routed_report(spark, folder), cutoff)


def top_results(spark: SparkSession, folder: str, cutoff=I.DEFAULT_CUTOFF, k: int = 20) -> DataFrame:
    return P.top_results(routed_report(spark, folder), cutoff, k)


def column_widths(spark: SparkSession, folder: str) -> DataFrame:
    return P.column_widths(inspection_report(spark, folder))


# -- selections -------------------------------------------------------------------


def active_of_type(spark: SparkSession, folder: str, types=(A.BOARD_TYPE,)) -> DataFrame:
    reg = Register(spark, folder)
    FL.require_types(reg.asset_types, list(types))
    return FL.active_of_type(reg.assets, reg.asset_types, list(types))


DEFAULT_TERMS = (
    FL.Term("toestand", "IN", ["in-gebruik", "in-ontwerp"]),
    FL.Term("is_active", "EQ", False, negate=True),
)


def select_assets_by_terms(spark: SparkSession, folder: str, terms=DEFAULT_TERMS, logic: str = "AND") -> DataFrame:
    return FL.select_terms(Register(spark, folder).assets, list(terms), logic).select("asset_key")


def filter_inspections_by_date(spark: SparkSession, folder: str, start="2020-01-01", end="2024-12-31") -> DataFrame:
    FL.check_date_range(start, end)
    reg = Register(spark, folder)
    return FL.inspections_in_range(reg.assets, reg.asset_types, start, end)


def lookup_assets(spark: SparkSession, folder: str, uuids=None) -> DataFrame:
    """Without an explicit list, looks up the keys of the boards (every key that the register holds of that type)."""
    reg = Register(spark, folder)
    if uuids is None:
        keys = A.assets_of_types(reg.assets, reg.asset_types, [A.BOARD_TYPE]).select("asset_key")
        return reg.assets.join(keys, "asset_key", "left_semi").select(
            "asset_key", "assettype_key", "naam", "naampad", "is_active")
    return FL.lookup_assets(reg.assets, list(uuids))


def suggest_types(spark: SparkSession, folder: str, requested: str = "onderdeel#Laagspanning") -> DataFrame:
    return FL.suggest_types(Register(spark, folder).asset_types, requested)


def delete_assets_like(spark: SparkSession, folder: str, pattern: str = "pcc%", out: str | None = None) -> DataFrame:
    """Write the asset table without the matching names to ``out`` and return what is left."""
    out = out or scratch_path(spark, f"asset-table-{uuid.uuid4().hex[:12]}")
    return J.replace_assets(Register(spark, folder).assets, pattern, out).select("asset_key", "naam")


def upsert_assets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the stored asset table at ``out`` up to date; a new one starts from the earlier load's rows."""
    reg = Register(spark, folder)
    table = StoredTable(spark, out or scratch_path(spark, f"asset-table-{uuid.uuid4().hex[:12]}"))
    if table.read() is None:
        table.replace(reg.table("earlier_assets"))
    return J.update_assets(table, reg.assets).select("asset_key", "assettype_key", *A.OPTIONAL_COLUMNS, "action")


def upsert_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows of the updated asset table per action."""
    return upsert_assets(spark, folder, out).groupBy("action").agg(F.count("*").alias("rows"))


def nonconform_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods between a failed inspection of a board and the next one that it passed."""
    reg = Register(spark, folder)
    return PD.board_periods(reg.assets, reg.edges, reg.asset_types)


def asset_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every asset in feed order, each with the attributes that it changed."""
    reg = Register(spark, folder)
    return H.asset_history(reg.asset_records, reg.asset_types)


# -- graph checks and pairing -------------------------------------------------------------

def missing_hoortbij(spark: SparkSession, folder: str,
                     source_types=("onderdeel#Stroomkring", A.BOARD_TYPE), target_type: str = PR.LSDEEL_TYPE) -> DataFrame:
    reg = Register(spark, folder)
    FL.require_types(reg.asset_types, [*source_types, target_type])
    return PR.missing_relation(reg.assets, reg.edges, reg.asset_types, list(source_types), target_type)


def missing_supervisor(spark: SparkSession, folder: str, type_short_uri: str = "onderdeel#Camera") -> DataFrame:
    reg = Register(spark, folder)
    FL.require_types(reg.asset_types, [type_short_uri])
    return PR.missing_role(reg.assets, reg.party_edges, reg.parties, reg.asset_types, type_short_uri)


def pair_legacy_boards(spark: SparkSession, folder: str) -> DataFrame:
    reg = Register(spark, folder)
    return PR.pair_legacy_boards(reg.assets, reg.edges, reg.asset_types, reg.groups)


def consolidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    reg = Register(spark, folder)
    pairs = PR.pair_legacy_boards(reg.assets, reg.edges, reg.asset_types, reg.groups)
    return PR.consolidate_pairs(pairs, reg.assets, reg.edges)


def pair_by_parent(spark: SparkSession, folder: str) -> DataFrame:
    reg = Register(spark, folder)
    return PR.pair_by_parent(reg.assets, reg.asset_types)


# -- details ----------------------------------------------------------------------------

def inspection_details(spark: SparkSession, folder: str) -> DataFrame:
    reg = Register(spark, folder)
    return DT.inspection_details(reg.assets, reg.edges, reg.party_edges, reg.parties, reg.asset_types)


def flatten_documents(spark: SparkSession, folder: str, prefix: str | None = None, drop=("_id", "_rev")) -> DataFrame:
    reg = Register(spark, folder)
    return DT.flatten_documents(reg.assets.select("asset_key", "doc"), "asset_key", prefix, drop)


# -- trees --------------------------------------------------------------------------------


# -- documents, geometry and time -------------------------------------------------------------

def normalize_document_keys(spark: SparkSession, folder: str) -> DataFrame:
    records = Register(spark, folder).asset_records.dropDuplicates(["page_no", "position"])
    return records.select("page_no", "position", normalize_json(F.col("body")).alias("doc"))


def short_uri(spark: SparkSession, folder: str, home: str = HOME_HOST) -> DataFrame:
    types = Register(spark, folder).asset_types
    return types.select("uri", short_uri_of(F.col("uri"), home).alias("short"))


def pick_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return Register(spark, folder).assets.select("asset_key", "wkt", F.col("wkt_source").alias("source"))


def reproject_points(spark: SparkSession, folder: str) -> DataFrame:
    points = A.with_wgs84_point(pick_geometry(spark, folder), "wkt")
    return points.select("asset_key", "longitude", "latitude").filter(F.col("longitude").isNotNull())


def reproject_geometries(spark: SparkSession, folder: str) -> DataFrame:
    geoms = pick_geometry(spark, folder)
    is_line, vertices = linestring_vertices(F.col("wkt"))
    lines = geoms.filter(is_line).select("asset_key", vertices.alias("xyz"))
    return with_projected_vertices(lines, "xyz", "coordinates").select(
        "asset_key", F.lit("LineString").alias("geometry_type"), "coordinates")


def _fetch_times(spark: SparkSession, folder: str) -> DataFrame:
    return Register(spark, folder).asset_records.select("fetched_at").distinct()


def format_local_time(spark: SparkSession, folder: str, zone: str = C.DEFAULT_ZONE) -> DataFrame:
    return _fetch_times(spark, folder).select("fetched_at", C.format_local_time(F.col("fetched_at"), zone).alias("local_text"))


def in_daily_window(spark: SparkSession, folder: str, start: str | None = "23:00:00", end: str | None = "06:00:00",
                    zone: str = C.DEFAULT_ZONE) -> DataFrame:
    return _fetch_times(spark, folder).select("fetched_at", C.in_daily_window(F.col("fetched_at"), start, end, zone).alias("inside"))


def until_next_window(spark: SparkSession, folder: str, start: str = "23:00:00", zone: str = C.DEFAULT_ZONE) -> DataFrame:
    return _fetch_times(spark, folder).select("fetched_at", C.until_next_start(F.col("fetched_at"), start, zone).alias("seconds"))


# -- profiling and checks ---------------------------------------------------------------------


# Table links of the stored graph: plural names of the vertex tables that
# x_key columns point to, and the endpoints of the edge tables.
DIAGRAM_OVERRIDES = {"assettype": "assettypes", "rel": "relatietypes", "contract": "bestekken",
                     "toezichtgroep": "toezichtgroepen", "beheerder": "beheerders", "dst_agent": "agents",
                     "src": "assets", "dst": "assets", "agent": "agents", "asset": "assets", "group": "toezichtgroepen",
                     "manager": "beheerders", "type": "assettypes"}
DIAGRAM_EDGES = [("assetrelaties", "assets", "assets"), ("betrokkenerelaties", "assets", "agents"),
                 ("bestekkoppelingen", "assets", "bestekken")]


# -- plan links ---------------------------------------------------------------------------------

def load_plan_links(spark: SparkSession, folder: str) -> DataFrame:
    reg = Register(spark, folder)
    return PL.plan_links(reg.table("plan_links"), PL.eligible_assets(reg.assets, reg.asset_types))


def resume_after_mark(spark: SparkSession, folder: str, mark: str | None = None) -> DataFrame:
    reg = Register(spark, folder)
    return PL.resume_after(PL.eligible_assets(reg.assets, reg.asset_types), mark)


# -- enrichment and exports ----------------------------------------------------------------------

def enrich_location_scores(spark: SparkSession, folder: str) -> DataFrame:
    reg = Register(spark, folder)
    return EN.enrich_location_scores(inspection_report(spark, folder), reg.table("location_scores")).select(
        "uuid", "score_locatie", "klasse_locatie_tot_5")


def enrich_infractions(spark: SparkSession, folder: str) -> DataFrame:
    reg = Register(spark, folder)
    sheet = reg.table("infraction_sheet")
    cats = [c for c in sheet.columns if c.startswith(EN.INFRACTION_PREFIX)]
    return EN.enrich_infractions(inspection_report(spark, folder), sheet).select(
        "uuid", EN.INFRACTION_TEXT, *cats)


def enrich_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched detail sheets of the report workbook, stacked with their sheet name and key column."""
    reg = Register(spark, folder)
    report = inspection_report(spark, folder)
    details = DT.inspection_details(reg.assets, reg.edges, reg.party_edges, reg.parties, reg.asset_types)
    workbook = {"Rapport": report, "Details": details, "Pivot": compliance_pivot(spark, folder)}
    enriched = EN.enrich_tables(workbook, reg.table("location_scores"), reg.table("infraction_sheet"))
    keys = {"Rapport": "uuid", "Details": "uuid"}
    parts = []
    for name, table in enriched.items():
        key = keys.get(name, "uuid")
        cols = [F.lit(name).alias("sheet"), F.col(key).alias("key_value")] + [
            F.col(c) for c in table.columns
            if c in ("score_locatie", "klasse_locatie_tot_5", EN.INFRACTION_TEXT) or c.startswith(EN.INFRACTION_PREFIX)]
        parts.append(table.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


EXPORT_SQL = (
    "SELECT a.asset_key, a.naam, a.naampad, e.rel_name, e.dst_key, e.is_active AS edge_active "
    "FROM {assets} a JOIN {edges} e ON e.src_key = a.asset_key "
    "WHERE e.rel_name = :rel_name AND a.is_active"
)


def export_query(spark: SparkSession, folder: str, sql: str = EXPORT_SQL, args=None) -> DataFrame:
    reg = Register(spark, folder)
    return J.export_query(spark, sql, args or {"rel_name": "HeeftKeuring"},
                          assets=reg.assets.drop("doc"), edges=reg.edges)


def write_report_by_group(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, f"report-by-group-{uuid.uuid4().hex[:12]}")
    return J.write_routed(routed_report(spark, folder), out)


def full_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, f"full-load-{uuid.uuid4().hex[:12]}")
    return J.full_load(spark, folder, out)


# -- added queries ---------------------------------------------------------------------------

def asset_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """GeoJSON (WGS84) of every current asset's chosen geometry: points, lines, polygons and multi-forms."""
    geoms = pick_geometry(spark, folder).filter(F.col("wkt").isNotNull())
    return with_geojson(geoms, "wkt", "geojson").select("asset_key", "source", "geojson")


def unknown_relation_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Relation versions dropped because their type URI is not in the relation type listing, per URI."""
    reg = Register(spark, folder)
    return R.unknown_relation_types(reg.table("relation_records"), reg.relation_types)


# -- audits ------------------------------------------------------------------------------------

def broken_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Active relations that lead to or from a missing or inactive asset."""
    reg = Register(spark, folder)
    return AU.broken_relations(reg.edges, reg.assets)


def broken_relation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Broken relations per relation type and reason."""
    return broken_relations(spark, folder).groupBy("rel_name", "reason").agg(F.count("*").alias("rows"))


def feed_replay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replayed rows per page of the three feeds."""
    reg = Register(spark, folder)
    return AU.replayed_rows({name: reg.table(name) for name in ("asset_records", "relation_records", "party_relation_records")})


def supervision_audit(spark: SparkSession, folder: str, types=AU.SUPERVISED_TYPES) -> DataFrame:
    """Active boards whose supervising group is missing or contradictory."""
    reg = Register(spark, folder)
    FL.require_types(reg.asset_types, list(types))
    groups = D.load_supervision_groups(reg.groups, reg.as_of)
    return AU.supervision_audit(reg.assets, reg.asset_types, groups, reg.party_edges, reg.parties, types)


def migration_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Progress of replacing legacy boards and carrying over their inspections."""
    reg = Register(spark, folder)
    return AU.migration_audit(reg.assets, reg.asset_types, reg.edges)


def migration_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy boards per type and migration status."""
    return migration_audit(spark, folder).groupBy("legacy_type", "status").agg(F.count("*").alias("rows"))


def migration_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute values that only migrated legacy boards hold."""
    reg = Register(spark, folder)
    return AU.migration_losses(reg.assets, reg.asset_types, reg.edges)


def suggest_successors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest new board to each legacy board without a successor."""
    reg = Register(spark, folder)
    return AU.suggest_successors(reg.assets, reg.asset_types, reg.edges)


def structure_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Installation roots whose structure changed since the earlier load."""
    reg = Register(spark, folder)
    return AU.structure_drift(reg.table("earlier_assets"), reg.assets, reg.asset_types)


def attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fill rate and distinct values of every attribute per asset type."""
    reg = Register(spark, folder)
    return AU.attribute_profile(reg.assets, reg.asset_types)
