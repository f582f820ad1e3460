"""Page-event streams: raw feed lines to a flat warehouse table, a CSV archive and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.events import FLAT_EVENT_COLUMNS, FLAT_EVENT_SCHEMA, flatten_page_events
from tidemark.session import new_run_dir
from tidemark.sources.csv import csv_scan_positional
from tidemark.sources.parquet import table_path
from tidemark.streaming.core import (csv_sink, latest_snapshot, parquet_sink, run_available, settings, snapshot_sink,
                                     state_partitions, stream_new_files, stream_table)

#: Raw feed lines as they land: one row per received line.
FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("data", T.StringType()),
])

#: Events are merged into sessions before they are shuffled, so that a very busy editor is not sent whole to one task.
MERGE_FIRST = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path`` (a file or a folder).

    The file stream source takes a folder or a glob; this lets one table file be
    streamed as well as a landing folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def flat_event_stream(spark: SparkSession, landing: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed feed lines as flat page-event records."""
    lines = stream_table(spark, landing, FEED_LINE_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    return flatten_page_events(lines, keep=()).select(*FLAT_EVENT_COLUMNS)


def ingest_page_events(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every new landed line's flat record to the warehouse table, exactly once.

    Redelivered copies stay separate rows (they are separate lines).  Restarting
    from ``checkpoint`` resumes after the last committed micro-batch.
    """
    stream = flat_event_stream(spark, landing, max_files_per_trigger)
    run_available(parquet_sink(stream, table, checkpoint))
    return spark.read.parquet(table)


def deduplicate_page_events(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, partitions: int | None = None) -> DataFrame:
    """Append every event to the warehouse table once, however often and late the feed repeats it.

    Of an event's copies the earliest by arrival batch and line is taken.  Events without an id
    cannot be told from copies and are all kept.  The ids seen are kept as stream state without
    a time limit; within a trigger, copies are combined before they are shuffled.  A trigger
    that runs again after a failure replaces what it wrote.  ``partitions`` sets the number of
    state partitions on the first run (default: the session's shuffle partitions).
    """
    lines = stream_table(spark, landing, FEED_LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    events = flatten_page_events(lines, keep=("batch_no", "line_id"), event_id=True)
    unnamed = F.when(F.col("event_id").isNull(), F.struct("batch_no", "line_id"))
    first = F.struct("batch_no", "line_id", *FLAT_EVENT_COLUMNS)
    # The trigger's time is the same for all its rows, also when it runs again.
    seen = (events.withColumn("trigger_time", F.current_timestamp()).groupBy("event_id", unnamed.alias("unnamed"))
            .agg(F.min(first).alias("first"), F.min("trigger_time").alias("since"), F.max("trigger_time").alias("until")))
    new = seen.where(F.col("since") == F.col("until")).select("event_id", "first.*").drop("batch_no")

    def append(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/epoch={epoch:012d}")

    with state_partitions(spark, partitions):
        run_available(new.writeStream.outputMode("update").foreachBatch(append)
                      .option("checkpointLocation", checkpoint))
    return spark.read.schema(new.schema).parquet(table).select(*new.columns)


def session_activity(events: DataFrame) -> DataFrame:
    """Sessions of each editor: runs of events that come less than 30 minutes after one another.

    Events without an editor or a time are left out.  Works on tables and streams.
    """
    # Spark joins events that lie exactly the gap apart, so the gap is a microsecond short of 30 minutes.
    session = F.session_window("timestamp", "29 minutes 59 seconds 999 milliseconds 999 microseconds")
    found = events.where(F.col("user_text").isNotNull() & F.col("timestamp").isNotNull()).groupBy("user_text", session).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("stream") == "page-create").alias("pages_created"),
        F.count_if(F.col("stream") == "page-delete").alias("pages_deleted"),
        F.size(F.collect_set("domain")).cast("bigint").alias("domains"))
    return found.drop("session_window")


def editor_sessions(spark: SparkSession, landing: str, run: str, max_files_per_trigger: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Keep editors' sessions up to date with the page events that have landed, each event counted once.

    All sessions stay in the stream's state, so an event extends or joins sessions however late
    it comes.  The events' table is complete before its stream goes on, which makes a stopped
    run safe to repeat.  ``run`` holds the tables and checkpoints; returns the current sessions.
    """
    deduplicate_page_events(spark, landing, f"{run}/events", f"{run}/checkpoint-events", max_files_per_trigger, partitions)
    sessions = session_activity(stream_table(spark, f"{run}/events", FLAT_EVENT_SCHEMA))
    with state_partitions(spark, partitions), settings(spark, MERGE_FIRST):
        run_available(snapshot_sink(sessions, f"{run}/sessions", f"{run}/checkpoint-sessions"))
    return latest_snapshot(spark, f"{run}/sessions")


def archive_page_events(spark: SparkSession, landing: str, archive: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Append flat records as headerless CSV part files, one set per micro-batch."""
    stream = flat_event_stream(spark, landing, max_files_per_trigger)
    run_available(csv_sink(stream, archive, checkpoint))


def read_event_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the CSV archive back by position with the eight-column schema."""
    return csv_scan_positional(spark, f"{archive.rstrip('/')}/*.csv", FLAT_EVENT_SCHEMA)


def load_csv_folder(spark: SparkSession, folder: str, table: str, checkpoint: str,
                    schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load each ``.csv`` file directly in ``folder`` into a Parquet table, once.

    Files present before the first run are loaded too; other files and subfolders
    are ignored.  A batch that fails is retried from the checkpoint on the next run.
    """
    files = stream_new_files(spark, folder, schema, max_files_per_trigger=max_files_per_trigger)
    run_available(parquet_sink(files, table, checkpoint))
    return spark.read.parquet(table)


def page_event_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the page-event feed table into a new warehouse table and return its rows."""
    run = new_run_dir(spark, "page_event_ingest")
    return ingest_page_events(spark, exact_glob(table_path(source_dir, "page_event_lines")),
                              f"{run}/table", f"{run}/checkpoint")


def page_event_csv_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed table's flat records into a CSV archive and read it back."""
    run = new_run_dir(spark, "page_event_archive")
    archive_page_events(spark, exact_glob(table_path(source_dir, "page_event_lines")),
                        f"{run}/archive", f"{run}/checkpoint")
    return read_event_archive(spark, f"{run}/archive")
