"""Session construction and the shared folder that jobs write their tables to."""

from __future__ import annotations

import functools
import hashlib
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC timestamps, adaptive execution with skew
#: handling, and non-ANSI-failing casts are handled per expression (``try_cast``).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # streaming aggregation state on local disk in RocksDB rather than on the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables, checkpoints and stream state.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or the one set on
    the SparkContext).  A local session without one uses the SQL warehouse folder; on a
    cluster that folder may be local to the driver, so the shared one has to be named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used folder under the shared root for one job run."""
    return f"{shared_root(spark)}/tidemark/{label}/run-{uuid.uuid4().hex[:12]}"


@functools.cache
def code_digest() -> str:
    """A digest of this library's source, so tables built by other code are not reused."""
    h = hashlib.sha1()
    for path in sorted(Path(__file__).parent.rglob("*")):
        if path.suffix in (".py", ".sql"):
            h.update(path.relative_to(Path(__file__).parent).as_posix().encode())
            h.update(path.read_bytes())
    return h.hexdigest()[:12]


def stable_dir(spark: SparkSession, label: str, *parts: str) -> str:
    """A folder whose name depends only on its label, its parts and the library code.

    Reruns over the same input (and the same code) find it again and can reuse or
    replace what it holds.
    """
    digest = hashlib.sha1("\x00".join((code_digest(), *parts)).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/tidemark/{label}/{digest}"
