"""Inspection compliance report: rows, group resolution, routing, pivot and checks."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetweave.functions.dates import as_date, iso_date
from assetweave.functions.text import strip_ws
from assetweave.operators.assets import BOARD_TYPE
from assetweave.operators.inspections import (DEFAULT_CUTOFF, active_contract_numbers,
                                              asset_role_agents, category, latest_inspection)
from assetweave.operators.joins import guarded_broadcast

UNKNOWN_GROUP = "UNKNOWN"
OTHER_GROUP = "Andere"
EXCLUDED_SHEET = "Niet meegenomen"
TOTAL_ROW = "Totaal"

# Report groups of the summary export and the built-in alias for one of them.
DEFAULT_TARGETS = ("EW-Noord A", "EW-Zuid A", "EW-Oost A", "EW-West A", "Tunnels Oost")
DEFAULT_ALIASES = {"tunnels oost team": "Tunnels Oost"}

# Pivot count columns and the category each one counts, in output order.
PIVOT_COLUMNS = (
    ("conform", "conform"),
    ("conform_met_opmerkingen", "conform met opmerkingen"),
    ("niet_conform_met_inbreuken", "niet-conform met inbreuken"),
    ("vervallen_keuring_conform", "vervallen keuring, conform"),
    ("vervallen_keuring_niet_conform", "vervallen keuring, niet conform"),
    ("geen_keuring", "geen keuring"),
)

REPORT_COLUMNS = ("uuid", "naam", "naampad", "toestand", "is_active", "toezichtgroep", "toezichtsgroep_agent_name",
                  "toezichter_agent_name", "schadebeheerder_agent_name", "datum_laatste_keuring",
                  "resultaat_keuring", "category", "actief_bestekken", "longitude", "latitude", "excluded", "sheet")


@dataclass(frozen=True)
class RoutingRules:
    """Configured groups, aliases and exclusions of the summary report."""

    targets: tuple = DEFAULT_TARGETS
    aliases: dict = field(default_factory=lambda: dict(DEFAULT_ALIASES))
    agent_map: dict = field(default_factory=dict)
    excluded_ids: tuple = ()
    excluded_groups: tuple = ("Onbekend team",)
    group_manager: dict = field(default_factory=dict)
    unknown_ids: tuple = ()
    unknown_contract: str = "DN/2017/X05"


def _lookup(mapping: dict, key: Column) -> Column:
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def group_names(groups: DataFrame) -> DataFrame:
    """Group name per 8-character group key (greatest uuid when a key repeats)."""
    return (groups.groupBy(F.substring("uuid", 1, 8).alias("toezichtgroep_key"))
            .agg(F.max_by("naam", "uuid").alias("group_naam")))


def report_rows(assets: DataFrame, edges: DataFrame, party_edges: DataFrame, asset_types: DataFrame,
                parties: DataFrame, groups: DataFrame, contracts: DataFrame,
                type_short_uri: str = BOARD_TYPE, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Report rows before routing: one per active asset of the type."""
    latest = latest_inspection(assets, edges, asset_types, type_short_uri)
    roles = asset_role_agents(latest.select("asset_key"), party_edges, parties)
    numbers = active_contract_numbers(assets.join(latest.select("asset_key"), "asset_key", "left_semi"), contracts)
    names = guarded_broadcast(group_names(groups))
    base = (latest.join(assets.select("asset_key", "naam", "naampad", "toestand", "is_active", "longitude",
                                      "latitude", "toezichtgroep_key"), "asset_key", "inner")
            .join(roles, "asset_key", "left")
            .join(numbers, "asset_key", "left")
            .join(names, "toezichtgroep_key", "left"))
    return base.select(
        F.col("asset_key").alias("uuid"), "naam", "naampad", "toestand", "is_active",
        F.coalesce(F.col("group_naam"), F.col("toezichtsgroep_agent_name"), F.lit(UNKNOWN_GROUP)).alias("toezichtgroep"),
        "toezichtsgroep_agent_name", "toezichter_agent_name", "schadebeheerder_agent_name",
        "datum_laatste_keuring", "resultaat_keuring",
        category(iso_date(F.col("datum_laatste_keuring")), F.col("resultaat_keuring"), cutoff).alias("category"),
        "actief_bestekken", "longitude", "latitude")


def resolved_group(rows: DataFrame) -> Column:
    """Best available group name: group, else group agent, else supervisor."""
    def filled(c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))
    g = F.col("toezichtgroep")
    return F.coalesce(F.when(g.isNotNull() & (F.upper(strip_ws(g)) != UNKNOWN_GROUP), g),
                      filled("toezichtsgroep_agent_name"), filled("toezichter_agent_name"))


def canonical(name: Column, rules: RoutingRules) -> Column:
    """Map a free group name to a configured target or 'Andere'."""
    k = strip_ws(name)
    lk = F.lower(k)
    targets = {t.lower(): t for t in rules.targets}
    aliases = {a.lower(): v for a, v in rules.aliases.items()}
    hit = F.coalesce(_lookup(rules.agent_map, k), _lookup(rules.agent_map, lk), _lookup(aliases, lk),
                     _lookup(targets, lk))
    return F.when(name.isNull() | (k == ""), F.lit(OTHER_GROUP)).otherwise(F.coalesce(hit, F.lit(OTHER_GROUP)))


def excluded(rows: DataFrame, rules: RoutingRules) -> Column:
    """Exclusion flag of report rows; nulls never make it true."""
    g = F.col("toezichtgroep")
    state = F.lower(F.col("toestand")).isin("verwijderd", "overgedragen")
    by_id = F.col("uuid").isin(list(rules.excluded_ids)) if rules.excluded_ids else F.lit(False)
    by_group = g.isin(list(rules.excluded_groups)) if rules.excluded_groups else F.lit(False)
    by_manager = (_lookup(rules.group_manager, g) == F.col("schadebeheerder_agent_name")) if rules.group_manager else F.lit(False)
    unknown_ids = F.col("uuid").isin(list(rules.unknown_ids)) if rules.unknown_ids else F.lit(False)
    by_unknown = (g == UNKNOWN_GROUP) & (
        F.coalesce(F.array_contains(F.split(F.col("actief_bestekken"), r"\|"), rules.unknown_contract), F.lit(False))
        | unknown_ids)
    return F.coalesce(state, F.lit(False)) | F.coalesce(by_id, F.lit(False)) | F.coalesce(by_group, F.lit(False)) \
        | F.coalesce(by_manager, F.lit(False)) | F.coalesce(by_unknown, F.lit(False))


def route(rows: DataFrame, rules: RoutingRules) -> DataFrame:
    """Add resolved_group, canonical_group, excluded and sheet."""
    out = rows.withColumn("resolved_group", resolved_group(rows))
    out = out.withColumn("canonical_group", canonical(F.col("resolved_group"), rules))
    out = out.withColumn("excluded", excluded(out, rules))
    return out.withColumn("sheet", F.when(F.col("excluded"), F.lit(EXCLUDED_SHEET)).otherwise(F.col("canonical_group")))


def inspection_report(assets, edges, party_edges, asset_types, parties, groups, contracts,
                      rules: RoutingRules | None = None, type_short_uri: str = BOARD_TYPE,
                      cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Routed report rows (report columns plus resolved_group and canonical_group)."""
    rows = report_rows(assets, edges, party_edges, asset_types, parties, groups, contracts, type_short_uri, cutoff)
    return route(rows, rules or RoutingRules())


def compliance_pivot(report: DataFrame, rules: RoutingRules | None = None, include_excluded: bool = False) -> DataFrame:
    """Rows per canonical group and category, zero-filled, with row and grand totals.

    Each row is counted under its group and under 'Totaal' in one partial
    aggregation, so the total row needs no second pass over the report.
    """
    rules = rules or RoutingRules()
    rows = report if include_excluded else report.filter(~F.col("excluded"))
    doubled = rows.select(F.explode(F.array(F.col("canonical_group"), F.lit(TOTAL_ROW))).alias("toezichtgroep"),
                          "category")
    counts = doubled.groupBy("toezichtgroep").agg(
        *[F.count_if(F.col("category") == cat).alias(name) for name, cat in PIVOT_COLUMNS])
    order = list(rules.targets) + [OTHER_GROUP, TOTAL_ROW]
    spine = report.sparkSession.createDataFrame([(g, i) for i, g in enumerate(order)], "toezichtgroep string, _i int")
    out = F.broadcast(spine).join(counts, "toezichtgroep", "left")
    names = [name for name, _ in PIVOT_COLUMNS]
    filled = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    out = out.select("toezichtgroep", "_i", *filled)
    total = sum((F.col(n) for n in names), F.lit(0)).cast("long")
    return out.select("toezichtgroep", *names, total.alias("totaal"), "_i").orderBy("_i").drop("_i")


def _long(pivot: DataFrame, value: str) -> DataFrame:
    names = [name for name, _ in PIVOT_COLUMNS] + ["totaal"]
    return pivot.unpivot("toezichtgroep", names, "category", value)


def reconcile_totals(recomputed: DataFrame, published: DataFrame) -> DataFrame:
    """Recomputed minus published count per group row and category."""
    joined = _long(recomputed, "recomputed").join(_long(published, "published"), ["toezichtgroep", "category"], "full")
    return joined.select("toezichtgroep", "category",
                         F.coalesce("recomputed", F.lit(0)).cast("long").alias("recomputed"),
                         F.coalesce("published", F.lit(0)).cast("long").alias("published"),
                         (F.coalesce("recomputed", F.lit(0)) - F.coalesce("published", F.lit(0))).cast("long").alias("diff"))


def drop_reason(cutoff=DEFAULT_CUTOFF) -> Column:
    """First reason a report row is not counted as a current result."""
    datum = iso_date(F.col("datum_laatste_keuring"))
    res = F.col("resultaat_keuring")
    return (F.when(datum.isNull(), F.lit("no_date"))
            .when(datum <= F.lit(as_date(cutoff)), F.lit("date_le_cutoff"))
            .when(res.isNull() | (strip_ws(res) == ""), F.lit("blank_result"))
            .otherwise(F.lit("counted")))


def drop_reasons(report: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Row count per drop reason."""
    return report.groupBy(drop_reason(cutoff).alias("reason")).agg(F.count("*").alias("rows"))


def top_results(report: DataFrame, cutoff=DEFAULT_CUTOFF, k: int = 20) -> DataFrame:
    """The ``k`` most frequent trimmed result texts among counted rows (a top-k report)."""
    counted = report.filter(drop_reason(cutoff) == "counted")
    counts = counted.groupBy(strip_ws(F.col("resultaat_keuring")).alias("value")).agg(F.count("*").alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc("value")).limit(k)


def column_widths(report: DataFrame, low: int = 10, high: int = 80) -> DataFrame:
    """Display width per column: longest text (header included) + 2, clamped."""
    cols = report.columns
    maxima = report.agg(*[F.max(F.length(F.col(c).cast("string"))).alias(c) for c in cols])
    stacked = maxima.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(len(c))).cast("long").alias("max_len"))
        for c in cols])).alias("s"))
    return stacked.select("s.column", "s.max_len",
                          F.least(F.greatest(F.col("s.max_len") + 2, F.lit(low)), F.lit(high)).cast("long").alias("width"))
