"""Enrichment of report sheets with spreadsheet side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetweave.operators.profiling import detect_uuid_column

SCORE_COLUMNS = (("eindscore", "score_locatie"), ("klassen_log_5", "klasse_locatie_tot_5"))
INFRACTION_TEXT = "full_infraction_texts_latest"
INFRACTION_PREFIX = "cat_F"


def _rename_clashes(report: DataFrame, added: list[str]) -> DataFrame:
    for c in added:
        if c in report.columns:
            report = report.withColumnRenamed(c, f"{c}_r")
    return report


def enrich_location_scores(report: DataFrame, scores: DataFrame, key: str = "uuid", sheet_key: str = "uuid") -> DataFrame:
    """Left join the score sheet on exact uuid text; repeated sheet rows fan out."""
    missing = [c for c, _ in SCORE_COLUMNS if c not in scores.columns] + ([sheet_key] if sheet_key not in scores.columns else [])
    if missing:
        raise ValueError(f"score sheet lacks column(s): {', '.join(missing)}")
    side = scores.filter(F.col(sheet_key).isNotNull()).select(
        F.col(sheet_key).cast("string").alias("_sheet_key"),
        *[F.col(src).cast("string").alias(dst) for src, dst in SCORE_COLUMNS])
    report = _rename_clashes(report, [dst for _, dst in SCORE_COLUMNS])
    return report.join(side, report[key] == side["_sheet_key"], "left").drop("_sheet_key")


def enrich_infractions(report: DataFrame, sheet: DataFrame, key: str = "uuid", sheet_key: str = "uuid_ref") -> DataFrame:
    """Left join the infraction sheet: latest infraction text and every cat_F column, as text."""
    cats = [c for c in sheet.columns if c.startswith(INFRACTION_PREFIX)]
    if INFRACTION_TEXT not in sheet.columns or not cats:
        raise ValueError("infraction sheet needs full_infraction_texts_latest and at least one cat_F column")
    if sheet_key not in sheet.columns:
        raise ValueError(f"infraction sheet lacks key column {sheet_key}")
    added = [INFRACTION_TEXT] + cats
    side = sheet.filter(F.col(sheet_key).isNotNull()).select(
        F.col(sheet_key).cast("string").alias("_sheet_key"), *[F.col(c).cast("string").alias(c) for c in added])
    report = _rename_clashes(report, added)
    return report.join(side, report[key] == side["_sheet_key"], "left").drop("_sheet_key")


def key_column(table: DataFrame, name: str) -> str | None:
    """Name of the uuid column of a sheet (one small bounded job)."""
    row = detect_uuid_column(table, name).first()
    return row["column"] if row else None


def enrich_tables(workbook: dict[str, DataFrame], scores: DataFrame, infractions: DataFrame,
                  skip=("Pivot",)) -> dict[str, DataFrame]:
    """Apply both enrichments to every detail sheet, keyed by its detected uuid column."""
    out = {}
    for name, table in workbook.items():
        if name in skip:
            continue
        key = key_column(table, name)
        if key is None:
            out[name] = table
            continue
        enriched = enrich_location_scores(table, scores, key)
        out[name] = enrich_infractions(enriched, infractions, key)
    return out
