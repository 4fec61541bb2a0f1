"""Session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (feeds carry UTC instants),
# adaptive execution for runtime skew handling and partition coalescing,
# last-wins map keys because normalised documents may fold two keys into one,
# and short Arrow batches because a Python worker holds a batch of parsed
# documents several times over.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "assetweave", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    ship_package(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings on an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.mapKeyDedupPolicy", "spark.sql.execution.arrow.maxRecordsPerBatch"):
        spark.conf.set(key, BASE_CONF[key])


_LOCAL_CHECKPOINT_DIRS: dict = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder of the cluster.

    The cluster names it in ``spark.checkpoint.dir`` (or on the Spark context).
    Only a session in local mode may go without: a fresh folder is then made
    for this application and registered on the context.  On a cluster each
    executor would write to its own disk, so a missing folder is an error.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = _LOCAL_CHECKPOINT_DIRS.get(sc.applicationId)
        if current is None:
            current = tempfile.mkdtemp(prefix="assetweave-ckpt-")
            _LOCAL_CHECKPOINT_DIRS[sc.applicationId] = current
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers of ``spark``.

    On a cluster the package is normally installed on every node or passed
    with ``--py-files``; this helper does the same for a session created
    elsewhere by zipping the package once per Spark context and adding it
    with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="assetweave-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "assetweave"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
