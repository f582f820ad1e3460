"""Stream sources, sinks and the helper that runs a query over all available input."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.sources.csv import READ_OPTIONS, WRITE_OPTIONS

#: Files are loaded however old they are; by default a stream skips, without a word, those
#: dated more than a week before the newest one that it has seen.
ANY_AGE = {"maxFileAge": "36500d"}


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a landing folder (or glob); each new file is read once.

    ``max_files_per_trigger`` bounds a micro-batch so a large backlog is worked off
    in steps instead of one huge batch.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_new_files(spark: SparkSession, folder: str, schema: T.StructType,
                     suffix: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Each new file directly in ``folder`` whose name matches ``suffix``, read by position.

    Other files and subfolders are ignored.  Files already present when the query
    first starts are part of its first batches (the backlog is loaded).
    """
    reader = spark.readStream.options(**READ_OPTIONS, **ANY_AGE).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(f"{folder.rstrip('/')}/{suffix}")


def csv_sink(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append each micro-batch as headerless CSV part files (exactly once per batch)."""
    return (df.writeStream.outputMode("append").format("csv").options(**WRITE_OPTIONS)
            .option("path", path).option("checkpointLocation", checkpoint))


def parquet_sink(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append each non-empty micro-batch to a Parquet table folder, exactly once.

    The file sink records committed batches in its own log, so a batch replayed
    after a failure is not written twice and readers only see committed files.
    """
    return (df.writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint))


def snapshot_sink(result: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Complete-mode sink: each trigger writes the whole aggregate as ``epoch=<id>``.

    A replayed trigger overwrites only its own epoch folder, so the sink is
    idempotent; the newest epoch is the current result.
    """
    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch:012d}")

    return (result.writeStream.outputMode("complete").foreachBatch(write_epoch)
            .option("checkpointLocation", checkpoint))


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    snaps = spark.read.parquet(out)
    last = snaps.agg(F.max("epoch")).first()[0]
    return snaps.where(F.col("epoch") == last).drop("epoch")


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Run a query until everything its source holds now is processed, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Run a block with other session settings, then restore them."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def state_partitions(spark: SparkSession, n: int | None):
    """Run stateful queries with ``n`` shuffle (state) partitions, then restore the setting.

    A streaming aggregation keeps one state store per shuffle partition and fixes
    the number at its first run; adaptive coalescing does not apply to it.  Callers
    wait for their queries to finish inside the block.
    """
    return settings(spark, {} if n is None else {"spark.sql.shuffle.partitions": str(n)})
