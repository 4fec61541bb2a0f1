"""Asset selections: by type, by attribute terms, by date range, by key, by name pattern."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetweave.functions.dates import as_date, iso_date
from assetweave.operators.assets import INSPECTION_TYPE, active, assets_of_types, inspection_fields


@dataclass(frozen=True)
class Term:
    """One attribute test: property, operator, value and an optional negation."""

    property: str
    operator: str
    value: object
    negate: bool = False


def _predicate(term: Term) -> Column:
    c = F.col(term.property)
    op = term.operator.upper()
    v = term.value
    if op == "EQ":
        p = c == F.lit(v)
    elif op == "CONTAINS":
        p = c.contains(F.lit(v))
    elif op == "STARTS_WITH":
        p = c.startswith(F.lit(v))
    elif op == "GT":
        p = c > F.lit(v)
    elif op == "GTE":
        p = c >= F.lit(v)
    elif op == "LT":
        p = c < F.lit(v)
    elif op == "LTE":
        p = c <= F.lit(v)
    elif op == "IN":
        p = c.isin(list(v))
    elif op == "INTERSECTS":
        p = F.arrays_overlap(c, F.array(*[F.lit(x) for x in v]))
    else:
        raise ValueError(f"unknown operator {term.operator!r}")
    return ~p if term.negate else p


def select_terms(df: DataFrame, terms: list[Term], logic: str = "AND") -> DataFrame:
    """Keep rows where the AND / OR combination of the terms is true (SQL three-valued logic)."""
    if not terms:
        return df
    logic = logic.upper()
    if logic not in ("AND", "OR"):
        raise ValueError(f"logic must be AND or OR, not {logic!r}")
    combine = (lambda a, b: a & b) if logic == "AND" else (lambda a, b: a | b)
    return df.filter(reduce(combine, [_predicate(t) for t in terms]))


def check_date_range(start, end) -> tuple:
    """Validate a date range: at least one bound, and start < end when both are set."""
    s = as_date(start) if start is not None else None
    e = as_date(end) if end is not None else None
    if s is None and e is None:
        raise ValueError("a date range needs a start or an end")
    if s is not None and e is not None and not s < e:
        raise ValueError(f"start {s} must be before end {e}")
    return s, e


def inspections_in_range(assets: DataFrame, asset_types: DataFrame, start=None, end=None) -> DataFrame:
    """Inspections with a valid ISO date inside [start, end] (either bound optional)."""
    s, e = check_date_range(start, end)
    insp = inspection_fields(assets_of_types(assets, asset_types, [INSPECTION_TYPE]))
    dated = insp.select(F.col("asset_key").alias("inspection_key"), iso_date(F.col("keuringsdatum")).alias("datum"))
    cond = F.col("datum").isNotNull()
    if s is not None:
        cond = cond & (F.col("datum") >= F.lit(s))
    if e is not None:
        cond = cond & (F.col("datum") <= F.lit(e))
    return dated.filter(cond)


def lookup_assets(assets: DataFrame, uuids: list[str]) -> DataFrame:
    """Current assets whose key is one of ``uuids`` (exact)."""
    return assets.filter(F.col("asset_key").isin(list(dict.fromkeys(uuids)))).select(
        "asset_key", "assettype_key", "naam", "naampad", "is_active")


def delete_like(assets: DataFrame, pattern: str) -> DataFrame:
    """Assets left after removing names matching a case-insensitive LIKE pattern; null names stay."""
    return assets.filter(F.col("naam").isNull() | ~F.col("naam").ilike(pattern))


def active_of_type(assets: DataFrame, asset_types: DataFrame, types: list[str]) -> DataFrame:
    """Active current assets whose type's short URI or URI is in ``types``."""
    return active(assets_of_types(assets, asset_types, types)).select("asset_key", "assettype_key")


def suggest_types(asset_types: DataFrame, requested: str, limit: int = 10) -> DataFrame:
    """Up to ``limit`` type short URIs containing the requested name, when it does not exist."""
    needle = requested.rsplit("#", 1)[-1].lower()
    exists = asset_types.filter(F.col("korteUri") == requested).select(F.lit(1).alias("_k")).limit(1)
    cands = asset_types.filter(F.lower(F.col("korteUri")).contains(needle)).select(
        F.col("korteUri").alias("short_uri"), F.lit(1).alias("_k"))
    return cands.join(F.broadcast(exists), "_k", "left_anti").select("short_uri").distinct().orderBy("short_uri").limit(limit)


def require_types(asset_types: DataFrame, requested: list[str]) -> None:
    """Fail with suggestions when one of ``requested`` is no known type (short URI or URI)."""
    wanted = list(dict.fromkeys(requested))
    held = asset_types.filter(F.col("korteUri").isin(wanted) | F.col("uri").isin(wanted)).select("korteUri", "uri").collect()
    for name in wanted:
        if not any(name in row[:] for row in held):
            similar = ", ".join(row.short_uri for row in suggest_types(asset_types, name).collect())
            raise ValueError(f"unknown asset type {name!r}; did you mean: {similar or 'nothing similar'}")
