"""Multi-step jobs: the full register load and the report writers."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.operators import assets as A
from assetweave.operators import dimensions as D
from assetweave.operators import relations as R
from assetweave.operators.details import detail_order
from assetweave.operators.plan_links import eligible_assets, insert_absent, plan_links
from assetweave.operators.report import REPORT_COLUMNS
from assetweave.operators.tables import upsert
from assetweave.plans.register import Register
from assetweave.sources.pages import graph_records, next_cursor
from assetweave.sources.stored import StoredTable, load_state, save_state

PROGRESS = "_progress.json"


class StepLog:
    """Progress of a run, kept as a small JSON file in the run folder."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.path = os.path.join(run_dir, PROGRESS)

    def load(self) -> dict:
        return load_state(self.spark, self.path)

    def save(self, done: dict) -> None:
        save_state(self.spark, self.path, done)


def _steps(reg: Register, out: str) -> list[tuple[str, Callable[[], DataFrame]]]:
    spark = reg.spark

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(out, name))

    def assets() -> DataFrame:
        return stored("load_assets")

    def edges() -> DataFrame:
        return stored("load_asset_relations")

    def links() -> DataFrame:
        return insert_absent(None, plan_links(reg.table("plan_links"), eligible_assets(assets(), reg.asset_types)))

    return [
        ("load_asset_types", lambda: D.load_asset_types(reg.asset_types)),
        ("load_relation_types", lambda: D.load_relation_types(reg.relation_types)),
        ("load_supervision_groups", lambda: D.load_supervision_groups(reg.groups, reg.as_of)),
        ("load_managers", lambda: D.load_managers(reg.managers, reg.as_of)),
        ("load_contracts", lambda: D.load_contracts(reg.contracts)),
        ("load_parties", lambda: D.load_parties(reg.table("parties"))),
        ("load_assets", lambda: reg.assets),
        ("contract_links", lambda: A.contract_links(assets()).drop("status_uri")),
        ("load_asset_relations", lambda: reg.edges),
        ("load_party_relations", lambda: reg.party_edges),
        ("load_plan_links", links),
        ("derive_typed_edges", lambda: R.derive_typed_edges(edges(), assets())),
        ("migration_edges", lambda: R.migration_edges(edges())),
    ]


def full_load(spark: SparkSession, folder: str, out: str, as_of=None,
              fail_after: str | None = None) -> DataFrame:
    """Run every load step in order, writing each table under ``out``.

    A step counts as finished only after its table is written; the finished
    steps and their row counts are persisted, so a rerun on the same ``out``
    resumes at the first unfinished step.  A failing step stops the run.
    ``fail_after`` stops the run after the named step (used to exercise resumes).
    Returns (step, rows) for every step.
    """
    reg = Register(spark, folder, as_of)
    log = StepLog(spark, out)
    done = log.load()
    for name, build in _steps(reg, out):
        if name not in done:
            path = os.path.join(out, name)
            table = build()
            writer = table.write.mode("overwrite")
            if name == "derive_typed_edges":
                writer = writer.partitionBy("edge_type")
            writer.parquet(path)
            done[name] = spark.read.parquet(path).count()
            log.save(done)
        if name == fail_after:
            raise RuntimeError(f"run stopped after step {name}")
    rows = [(name, int(done[name])) for name, _ in _steps(reg, out)]
    return spark.createDataFrame(rows, "step string, rows bigint")


def write_routed(report: DataFrame, out: str) -> DataFrame:
    """Write one output folder per sheet (``sheet=<name>``), replacing the previous run.

    Returns (sheet, rows) read back from what was written.
    """
    report.select(*REPORT_COLUMNS).write.mode("overwrite").partitionBy("sheet").parquet(out)
    written = report.sparkSession.read.parquet(out)
    return written.groupBy("sheet").agg(F.count("*").alias("rows"))


def write_details(details: DataFrame, out: str) -> DataFrame:
    """Write detail rows in report order; returns row count and distinct boards."""
    details.orderBy(*detail_order()).write.mode("overwrite").parquet(out)
    written = details.sparkSession.read.parquet(out)
    return written.agg(F.count("*").alias("rows"), F.count_distinct("uuid").alias("boards"))


def write_wide_details(long_rows: DataFrame, out: str) -> DataFrame:
    """Pivot long (uuid, inspection_key, label, path, value) rows into one wide table.

    The columns are the sorted union of paths; the distinct path names are
    schema metadata (bounded by document width), gathered once to fix the
    pivot's column list.
    """
    paths = sorted(r.path for r in long_rows.select("path").filter(F.col("path").isNotNull()).distinct().collect())
    wide = (long_rows.groupBy("uuid", "inspection_key", "label").pivot("path", paths)
            .agg(F.first("value", ignorenulls=True)))
    wide.write.mode("overwrite").parquet(out)
    return long_rows.sparkSession.read.parquet(out)


def export_details(details: DataFrame, long_rows: DataFrame, out: str) -> DataFrame:
    """Write the detail report in report order and, beside it, one wide table with a column for each attribute.

    Returns (table, rows, columns) of both as written.
    """
    spark = details.sparkSession
    write_details(details, os.path.join(out, "details"))
    write_wide_details(long_rows, os.path.join(out, "wide"))
    tables = [(name, spark.read.parquet(os.path.join(out, name))) for name in ("details", "wide")]
    return spark.createDataFrame([(name, table.count(), len(table.columns)) for name, table in tables], "table string, rows long, columns int")


def store_positions(positions: DataFrame, out: str) -> DataFrame:
    """Persist feed positions for the next run and return what was stored."""
    positions.write.mode("overwrite").parquet(out)
    return positions.sparkSession.read.parquet(out)


def flatten_frame(df: DataFrame) -> DataFrame:
    """Flat table: nested struct fields become '_'-joined columns, lists and maps JSON text, headers sorted."""
    import re
    from pyspark.sql import types as T

    cols = []

    def walk(dtype, expr, name):
        if isinstance(dtype, T.StructType):
            if not dtype.fields:
                cols.append(F.lit("{}").alias(name))
            for f in dtype.fields:
                walk(f.dataType, expr.getField(f.name), f"{name}_{f.name}" if name else f.name)
        elif isinstance(dtype, (T.ArrayType, T.MapType)):
            cols.append(F.to_json(expr).alias(name))
        else:
            cols.append(expr.alias(name))

    for f in df.schema.fields:
        walk(f.dataType, F.col(f"`{f.name}`"), f.name)
    flat = df.select(*cols)
    renamed = flat.toDF(*[re.sub(r"[^A-Za-z0-9_]", "_", c) for c in flat.columns])
    return renamed.select(*sorted(renamed.columns))


def export_query(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run a parameterised SQL query over the given frames and flatten its result."""
    return flatten_frame(spark.sql(sql, args or {}, **tables))


def write_report(report: DataFrame, pivot: DataFrame, out: str) -> DataFrame:
    """Write the routed sheets (one folder per sheet) and the compliance pivot next to them.

    Returns the row count per written sheet.
    """
    counts = write_routed(report, os.path.join(out, "sheets"))
    pivot.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "pivot"))
    return counts


def quarantine_feed(records: DataFrame, reasons: DataFrame, out: str) -> DataFrame:
    """Split a feed: failing rows with their reason to ``out/quarantine``, passing rows to ``out/accepted``.

    ``reasons`` holds (page_no, position, reason) of failing rows.  Replayed
    copies share their page and position and so share their verdict.
    Returns the row count per reason.
    """
    failing = reasons.select("page_no", "position", "reason").distinct()
    records.join(failing, ["page_no", "position"], "inner").write.mode("overwrite").parquet(
        os.path.join(out, "quarantine"))
    records.join(failing, ["page_no", "position"], "left_anti").write.mode("overwrite").parquet(
        os.path.join(out, "accepted"))
    stored = records.sparkSession.read.parquet(os.path.join(out, "quarantine"))
    return stored.groupBy("reason").agg(F.count("*").alias("rows"))


def refresh_type_flags(fresh: DataFrame, out: str, per_write: int = 500, stop_after: int | None = None) -> DataFrame:
    """Patch the two feature flags of the stored type table below ``out`` and add new types.

    Types are taken in uuid order, ``per_write`` at a time, and the last uuid is
    saved after each write.  A rerun after a stop goes on behind it; one after
    a finished run starts anew.  ``stop_after`` stops after that many writes
    (used to exercise resumes).
    """
    from assetweave.operators.tables import insert_if_absent, update_by_key

    spark = fresh.sparkSession
    table, log, flags = StoredTable(spark, os.path.join(out, "types")), StepLog(spark, out), ["vplan_kenmerk", "aansluitpunt_kenmerk"]
    writes = 0
    while True:
        mark = log.load().get("mark")
        todo = (fresh if mark is None else fresh.filter(F.col("uuid") > mark)).orderBy("uuid").limit(per_write)
        last = todo.agg(F.max("uuid")).first()[0]
        if last is None:
            log.save({})
            return table.read() if table.current() else table.replace(fresh)
        stored = table.read()
        table.replace(insert_if_absent(None if stored is None else update_by_key(stored, todo, "type_key", flags), todo, "type_key"))
        log.save({"mark": last})
        writes += 1
        if writes == stop_after:
            raise RuntimeError(f"run stopped after type {last}")


def load_plan_links_resumable(spark: SparkSession, links: DataFrame, eligible: DataFrame, out: str,
                              chunks: int = 4, stop_after: int | None = None) -> DataFrame:
    """Insert-only plan-link load in key-ordered chunks with a saved progress mark.

    Eligible asset keys are cut into ``chunks`` key ranges (range partitioning,
    no driver-side key list).  After each range is written the next range's
    first key is saved; a rerun cuts the keys from the saved mark on, which may
    have grown meanwhile, into ranges of its own.
    ``stop_after`` stops after that many ranges (used to exercise resumes).
    """
    from assetweave.operators.plan_links import plan_links, resume_after

    log = StepLog(spark, out)
    state = log.load()
    mark = state.get("mark")
    eligible = resume_after(eligible, mark)
    bounds = (eligible.select("asset_key").distinct().repartitionByRange(chunks, "asset_key")
              .groupBy(F.spark_partition_id().alias("part")).agg(F.min("asset_key").alias("lo"))
              .orderBy("lo").collect())
    starts = [r.lo for r in bounds]
    ranges = 0
    for i, lo in enumerate(starts):
        if state.get("finished"):
            break
        hi = starts[i + 1] if i + 1 < len(starts) else None
        todo = resume_after(eligible, lo).select("asset_key")
        if hi is not None:
            todo = todo.filter(F.col("asset_key") < F.lit(hi))
        plan_links(links, todo).write.mode("append").parquet(os.path.join(out, "links"))
        state["mark"] = hi
        state["finished"] = hi is None
        log.save(state)
        ranges += 1
        if stop_after is not None and ranges >= stop_after:
            raise RuntimeError(f"run stopped before key {hi}")
    stored = spark.read.parquet(os.path.join(out, "links"))
    return stored.dropDuplicates(["vplankoppeling_uuid"])


def write_catalog(catalog: DataFrame, out: str) -> DataFrame:
    """Write the structure catalogue as one JSON document per structure."""
    catalog.write.mode("overwrite").json(out)
    return catalog.sparkSession.read.schema(catalog.schema).json(out)


def replace_assets(assets: DataFrame, pattern: str, out: str) -> DataFrame:
    """Replace the asset table at ``out`` by ``assets`` without names that match a case-insensitive LIKE pattern.

    ``assets`` may be the table's own present rows.
    """
    from assetweave.operators.filters import delete_like

    return StoredTable(assets.sparkSession, out).replace(delete_like(assets, pattern))


def update_assets(table: StoredTable, assets: DataFrame, insert: bool = True) -> DataFrame:
    """Bring a stored asset table up to date with the current assets and return its new rows.

    New assets are inserted, and stored ones take the attributes that their
    document holds, nulls included; the rest stays as it is.  ``action`` says
    what became of each row.  Without ``insert`` stored rows are patched only.
    """
    return table.replace(upsert(table.read(), A.asset_batch(assets), "asset_key", supplied="supplied", action="action", insert=insert))


def load_graph_pages(pages: DataFrame, out: str, per_write: int = 1000, stop_before_save: bool = False) -> DataFrame:
    """Write the records of landed cursor pages (``page_no``, ``value``) and return all records written so far.

    Pages are taken in order, ``per_write`` at a time.  The last page's cursor is
    saved once the records are written.  After a stop in between, the same
    pages are written again to the same folder, so nothing is lost or doubled.
    ``stop_before_save`` stops the run there (used to exercise resumes).
    """
    spark = pages.sparkSession
    log = StepLog(spark, out)
    while True:
        done = log.load()
        todo = pages.filter(F.col("page_no") > done["page_no"]) if done else pages
        last = todo.select("page_no").orderBy("page_no").limit(per_write).agg(F.max("page_no")).first()[0]
        if last is None:
            break
        folder = os.path.join(out, "records", f"after={done.get('page_no', 'start')}")
        graph_records(todo.filter(F.col("page_no") <= last)).write.mode("overwrite").parquet(folder)
        if stop_before_save:
            raise RuntimeError(f"run stopped before the cursor of page {last} was saved")
        cursor = next_cursor(todo.filter(F.col("page_no") == last)).first()[0]
        log.save({"page_no": last, "next_cursor": cursor})
    return spark.read.parquet(os.path.join(out, "records")).drop("after")


def write_typed_edges(edges: DataFrame, out: str) -> DataFrame:
    """Write one edge set per type (``edge_type=<name>`` folders), replacing the previous sets."""
    edges.write.mode("overwrite").partitionBy("edge_type").parquet(out)
    return edges.sparkSession.read.parquet(out)
