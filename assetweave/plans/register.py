"""The register of one landed folder: base tables and the frames derived from them.

Frames are built lazily and memoised per instance, so one query plan reuses
the same logical sub-plans (Spark then reuses their shuffle exchanges).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from assetweave.operators import assets as A
from assetweave.operators import dimensions as D
from assetweave.operators import relations as R
from assetweave.session import apply_job_settings, scratch_path, ship_package
from assetweave.sources.tables import read_table

# Session setting that turns the per-register checkpoint of merged assets off.
MATERIALIZE_CONF = "assetweave.materialize.assets"


_STORED: dict = {}
_SCANS: dict = {}


def source_fingerprint(spark: SparkSession, folder: str, tables) -> tuple:
    """Sizes and modification times of the files behind ``tables`` (metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


class Register:
    """Lazy access to the tables and derived vertex / edge frames of a folder."""

    def __init__(self, spark: SparkSession, folder: str, as_of=None, materialize: bool | None = None):
        ship_package(spark)
        apply_job_settings(spark)
        self.spark = spark
        self.folder = folder
        self.as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
        if materialize is None:
            materialize = spark.conf.get(MATERIALIZE_CONF, "true").lower() == "true"
        self.materialize = materialize

    def table(self, name: str) -> DataFrame:
        """A landed table; the scan is reused within a session while its files are unchanged."""
        key = (self.spark.sparkContext.applicationId, self.folder, name,
               source_fingerprint(self.spark, self.folder, (name,)))
        df = _SCANS.get(key)
        if df is None:
            df = read_table(self.spark, self.folder, name)
            _SCANS[key] = df
        return df

    @cached_property
    def asset_types(self) -> DataFrame:
        return self.table("asset_types")

    @cached_property
    def relation_types(self) -> DataFrame:
        return self.table("relation_types")

    @cached_property
    def managers(self) -> DataFrame:
        return self.table("managers")

    @cached_property
    def groups(self) -> DataFrame:
        return self.table("supervision_groups")

    @cached_property
    def contracts(self) -> DataFrame:
        return self.table("contracts")

    @cached_property
    def asset_records(self) -> DataFrame:
        return self.table("asset_records")

    def _stored(self, name: str, build, sources) -> DataFrame:
        """``build()`` written once per session and source snapshot, then read back.

        Like a register loaded once and queried by every report: the first use
        in a session writes the frame as a Parquet table below the shared
        checkpoint folder, later registers of the same session read it (with
        column pruning).  The fingerprint (sizes and modification times of the
        source files) makes a changed source load afresh.
        """
        if not self.materialize:
            return build()
        key = (self.spark.sparkContext.applicationId, self.folder, name,
               source_fingerprint(self.spark, self.folder, sources))
        stored = _STORED.get(key)
        if stored is None:
            path = scratch_path(self.spark, f"{name}-{uuid.uuid4().hex[:12]}")
            build().write.parquet(path)
            stored = self.spark.read.parquet(path)
            _STORED[key] = stored
        return stored

    @cached_property
    def assets(self) -> DataFrame:
        """Merged current assets (stored once per session and source snapshot)."""
        return self._stored("assets", lambda: A.load_assets(self.asset_records, self.asset_types, self.managers),
                            ("asset_records", "asset_types", "managers"))

    @cached_property
    def edges(self) -> DataFrame:
        """Current asset relations (stored once per session and source snapshot)."""
        return self._stored("asset_relations",
                            lambda: R.load_asset_relations(self.table("relation_records"), self.relation_types),
                            ("relation_records", "relation_types"))

    @cached_property
    def party_edges(self) -> DataFrame:
        """Current party relations (stored once per session and source snapshot)."""
        return self._stored("party_relations", lambda: R.load_party_relations(self.table("party_relation_records")),
                            ("party_relation_records",))

    @cached_property
    def parties(self) -> DataFrame:
        return D.load_parties(self.table("parties"))
