"""Tables and small state files that jobs keep between runs.

Paths may be in any store that Spark writes to.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from assetweave.session import scratch_path


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and the file system that it lies in."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def load_state(spark: SparkSession, path: str) -> dict:
    """What ``save_state`` wrote last, or an empty dict."""
    for name in (path, f"{path}.tmp"):  # a stop may have come before the new file got its name
        p, fs = hadoop_path(spark, name)
        if fs.exists(p):
            stream = fs.open(p)
            try:
                jvm = spark.sparkContext._jvm
                return json.loads(jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or "{}")
            finally:
                stream.close()
    return {}


def save_state(spark: SparkSession, path: str, state: dict) -> None:
    """Replace the state file; a stop at any point leaves the old or the new state."""
    target, fs = hadoop_path(spark, path)
    new, _ = hadoop_path(spark, f"{path}.tmp")
    stream = fs.create(new, True)
    try:
        stream.write(bytearray(json.dumps(state).encode("utf-8")))
    finally:
        stream.close()
    fs.delete(target, False)
    fs.rename(new, target)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared intermediate folder and read back, so that later steps don't run it again."""
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StoredTable:
    """A table that can be replaced while it is being read.

    It is a folder of numbered snapshots.  The current one is the last that
    Spark has finished writing, so a reader sees the old or the new rows and
    never a mixture, and a failed write changes nothing.  Frames read earlier
    keep working on their own snapshot.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._made: list[int] = []

    def _snapshot(self, number: int) -> str:
        return os.path.join(self.path, f"snapshot-{number:08d}")

    def _numbers(self) -> list[int]:
        folder, fs = hadoop_path(self.spark, self.path)
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(int(name.removeprefix("snapshot-")) for name in names if name.startswith("snapshot-"))

    def current(self) -> int | None:
        """Number of the current snapshot (None before the first write)."""
        return next((n for n in reversed(self._numbers()) if exists(self.spark, os.path.join(self._snapshot(n), "_SUCCESS"))), None)

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first write."""
        number = self.current()
        return None if number is None else self.spark.read.parquet(self._snapshot(number))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may come from this table, as its new content and return it as read back."""
        number = max(self._numbers(), default=0) + 1
        rows.write.parquet(self._snapshot(number))
        self._made.append(number)
        return self.spark.read.parquet(self._snapshot(number))

    def remove_superseded(self) -> None:
        """Remove the older snapshots that this object wrote; frames read from them stop working."""
        current = self.current()
        for number in [n for n in self._made if n != current]:
            folder, fs = hadoop_path(self.spark, self._snapshot(number))
            fs.delete(folder, True)
            self._made.remove(number)
