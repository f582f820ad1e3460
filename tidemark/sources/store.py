"""A folder of named tables, each replaced by writing a new snapshot and switching to it.

Spark's built-in Parquet tables have no transactions, so a table that a job both
reads and rewrites (a dimension whose history is applied, say) must never be
overwritten in place.  Each write goes to a new snapshot folder named by its write
time; once Spark has committed it, a one-row marker folder ``commit-<snapshot>`` is
written beside it.  The current snapshot is the newest one with a marker, so a
half-written snapshot is never visible and the snapshot being read is never
touched.  Finding it only lists files on the driver; no Spark job runs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    """Named snapshot tables under one root folder (local, HDFS or object storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, str] = {}  # snapshots this process wrote or already found

    def current_snapshot(self, name: str) -> str | None:
        """Path of the table's newest committed snapshot, or None when there is none."""
        if name in self._known:
            return self._known[name]
        try:
            markers = self.spark.read.text(f"{self.root}/{name}/commit-snap-*").inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # no marker matches yet
        snapshots = {m.rstrip("/").rsplit("/", 2)[-2].removeprefix("commit-") for m in markers}
        if not snapshots:
            return None
        self._known[name] = f"{self.root}/{name}/{max(snapshots)}"
        return self._known[name]

    def exists(self, name: str) -> bool:
        return self.current_snapshot(name) is not None

    def read(self, name: str) -> DataFrame:
        snapshot = self.current_snapshot(name)
        if snapshot is None:
            raise FileNotFoundError(f"table {name!r} has no snapshot under {self.root}")
        return self.spark.read.parquet(snapshot)

    def write(self, df: DataFrame, name: str,
              partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the table's next snapshot, which becomes current on commit."""
        snapshot = f"{self.root}/{name}/snap-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(snapshot)
        marker = f"{self.root}/{name}/commit-{snapshot.rsplit('/', 1)[-1]}"
        self.spark.range(1).coalesce(1).select(F.lit(snapshot).alias("value")).write.text(marker)
        self._known[name] = snapshot
        return self.spark.read.parquet(snapshot)

    def append(self, df: DataFrame, name: str,
               partition_by: Sequence[str] = ()) -> DataFrame:
        """Add rows to the current snapshot (new files only; nothing is rewritten)."""
        snapshot = self.current_snapshot(name)
        if snapshot is None:
            return self.write(df, name, partition_by)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(snapshot)
        return self.spark.read.parquet(snapshot)


def materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, cutting its lineage.

    Used where a result is needed by more than one later pass and must not be
    recomputed differently (for example numbering that depends on partitioning).
    ``folder`` must be on storage every executor sees.
    """
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
