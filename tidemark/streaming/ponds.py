"""Pond sensor streams: typed archive, windowed averages and the two run side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.readings import (POND_READING_COLUMNS, POND_READING_SCHEMA,
                                         WATER_MEASURES, flatten_window, grouped_avg,
                                         oxygen_alarms, parse_delimited, parse_pond_lines, time_window)
from tidemark.operators.watermark import latest_per_batch, on_time_rows, watermarks
from tidemark.session import new_run_dir
from tidemark.sources.csv import csv_scan_positional
from tidemark.sources.parquet import table_path
from tidemark.streaming.core import (ANY_AGE, csv_sink, latest_snapshot, parquet_sink, run_available, snapshot_sink,
                                     state_partitions, stream_table)
from tidemark.streaming.page_events import exact_glob, load_csv_folder

#: Raw device lines as they land.
DEVICE_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
AVERAGE_COLUMNS = ["start", "end", "pond_id", *[f"avg_{m}" for m in WATER_MEASURES]]


def stream_device_files(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed readings, with their ``file_name``, from device ``.csv`` files directly in ``folder``.

    Every file starts with a header line, which is left out whatever it says; all other lines
    count, empty ones included.  Lines end with a line feed and hold no quoted fields.  A
    device's file covers at most a day, so each is read as one text.
    """
    reader = spark.readStream.options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(f"{folder.rstrip('/')}/*.csv", wholetext=True)
    # Spark gives names as in a URL, but a plus sign stands for itself
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name")
    lines = F.split(F.regexp_replace("value", "\\n\\z", ""), "\n", -1)
    rows = files.select(name, F.explode(F.filter(lines, lambda line, i: i > 0)).alias("line"))
    return parse_delimited(rows, "line", POND_READING_SCHEMA, keep=("file_name",))


def load_device_files(spark: SparkSession, folder: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Load each new device file into a Parquet table once, however old it is; returns the table."""
    readings = stream_device_files(spark, folder, max_files_per_trigger)
    run_available(parquet_sink(readings, table, checkpoint))
    return spark.read.schema(readings.schema).parquet(table)


def reading_stream(spark: SparkSession, landing: str,
                   max_files_per_trigger: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings from landed device lines; each file's header line is skipped."""
    lines = stream_table(spark, landing, DEVICE_LINE_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    return parse_pond_lines(lines, keep=keep)


def event_watermark(df: DataFrame, col: str = "created_at", delay: str = "15 seconds") -> DataFrame:
    """Declare ``col`` the event time with ``delay`` of allowed lateness.

    A local-time (``timestamp_ntz``) column is read as UTC first, since a
    watermark needs an instant.
    """
    if df.schema[col].dataType.typeName() == "timestamp_ntz":
        df = df.withColumn(col, F.to_utc_timestamp(F.col(col).cast("timestamp"), "UTC"))
    return df.withWatermark(col, delay)


def stream_window_avg(readings: DataFrame, delay: str = "15 seconds",
                      size: str = "30 seconds") -> DataFrame:
    """Per-pond averages of the water measures over epoch-aligned tumbling windows.

    The watermark bounds the state in append mode; in complete mode every window is
    kept and late readings still count.
    """
    timed = event_watermark(readings.where(F.col("created_at").isNotNull()), "created_at", delay)
    out = grouped_avg(timed, [time_window("created_at", size).alias("window"), "pond_id"],
                      WATER_MEASURES)
    return flatten_window(out).select(*AVERAGE_COLUMNS)


def archive_sink(readings: DataFrame, archive: str, checkpoint: str):
    return csv_sink(readings.select(*POND_READING_COLUMNS), archive, checkpoint)


def archive_readings(spark: SparkSession, landing: str, archive: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive typed readings as headerless CSV and return the archive read back."""
    run_available(archive_sink(reading_stream(spark, landing, max_files_per_trigger),
                               archive, checkpoint))
    return read_reading_archive(spark, archive)


def read_reading_archive(spark: SparkSession, archive: str) -> DataFrame:
    return csv_scan_positional(spark, f"{archive.rstrip('/')}/*.csv", POND_READING_SCHEMA)


def window_averages_complete(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             partitions: int | None = None) -> DataFrame:
    """Run the complete-mode averages over all landed lines; return the latest snapshot.

    ``partitions`` sets the number of state partitions on the first run (default:
    the session's shuffle partitions).
    """
    averages = stream_window_avg(reading_stream(spark, landing, max_files_per_trigger))
    with state_partitions(spark, partitions):
        run_available(snapshot_sink(averages, out, checkpoint))
    return latest_snapshot(spark, out)


def keep_on_time(spark: SparkSession, landing: str, state: str, delay: str = "15 seconds",
                 max_files_per_trigger: int | None = None) -> str:
    """Sort out late readings as they arrive; returns the folder that collects those on time.

    A reading is late when it lies behind the latest event time of all arrival batches before
    its own, less ``delay``.  That time is kept with the stream, as one row per arrival batch
    under ``state``, so it does not matter how many arrival batches a trigger takes or where a
    run stops: a trigger that runs again replaces what it wrote.
    """
    kept = f"{state}/on-time"

    def judge(readings: DataFrame, epoch: int) -> None:
        session, own = readings.sparkSession, f"epoch={epoch:012d}"
        latest_per_batch(readings, "batch_no", "created_at").write.mode("overwrite").parquet(f"{state}/latest/{own}")
        known = session.read.parquet(f"{state}/latest")
        before = known.where(F.col("epoch") < epoch).agg(F.max("latest")).first()[0]
        marks = watermarks(known.where(F.col("epoch") == epoch), "batch_no", delay, before)
        on_time_rows(readings, marks, "batch_no", "created_at").drop("batch_no") \
            .write.mode("overwrite").parquet(f"{kept}/{own}")

    readings = reading_stream(spark, landing, max_files_per_trigger, keep=("batch_no",)) \
        .select("batch_no", "created_at", "pond_id", *WATER_MEASURES)
    run_available(readings.writeStream.foreachBatch(judge).option("checkpointLocation", f"{state}/arrivals"))
    return kept


def window_averages_append(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           partitions: int | None = None) -> DataFrame:
    """Run the append-mode averages: each window is written once, after the watermark.

    Readings that are late by the watermark of their own arrival batch are dropped first
    (``keep_on_time``); the others are never behind Spark's watermark, which moves only
    between triggers.
    """
    kept = keep_on_time(spark, landing, checkpoint, max_files_per_trigger=max_files_per_trigger)
    schema = T.StructType([f for f in POND_READING_SCHEMA if f.name in ("created_at", "pond_id", *WATER_MEASURES)])
    averages = stream_window_avg(stream_table(spark, kept, schema))
    with state_partitions(spark, partitions):
        run_available(parquet_sink(averages, out, f"{checkpoint}/windows"))
    return spark.read.schema(averages.schema).parquet(out)


def fan_out(spark: SparkSession, landing: str, run: str,
            max_files_per_trigger: int | None = None,
            partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """One parsed stream feeding the raw archive and the complete-mode averages.

    Each branch is its own query with its own checkpoint, so either can be
    restarted alone.  Returns (archive read back, latest averages).
    """
    readings = reading_stream(spark, landing, max_files_per_trigger)
    with state_partitions(spark, partitions):
        q1 = archive_sink(readings, f"{run}/archive", f"{run}/checkpoint-archive") \
            .trigger(availableNow=True).start()
        q2 = snapshot_sink(stream_window_avg(readings), f"{run}/averages",
                                    f"{run}/checkpoint-averages").trigger(availableNow=True).start()
        for q in (q1, q2):
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return read_reading_archive(spark, f"{run}/archive"), latest_snapshot(spark, f"{run}/averages")


def stream_oxygen_alarms(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, partitions: int | None = None) -> DataFrame:
    """Keep the oxygen alarms of all ponds up to date with the readings that have landed.

    Each trigger writes the windows' averages and, from them, every alarm so far, open ones
    included.  A late reading changes its window's average, and so the alarms of the next
    trigger.  A trigger that runs again replaces what it wrote.  Returns the current alarms.
    """
    def write_epoch(batch: DataFrame, epoch: int) -> None:
        own = f"epoch={epoch:012d}"
        batch.write.mode("overwrite").parquet(f"{out}/averages/{own}")
        levels = batch.sparkSession.read.schema(batch.schema).parquet(f"{out}/averages/{own}")
        oxygen_alarms(levels).write.mode("overwrite").parquet(f"{out}/alarms/{own}")

    averages = stream_window_avg(reading_stream(spark, landing, max_files_per_trigger))
    with state_partitions(spark, partitions):
        run_available(averages.writeStream.outputMode("complete").foreachBatch(write_epoch)
                      .option("checkpointLocation", checkpoint))
    # The newest trigger may have no alarm left, so its number is taken from the averages.
    newest = spark.read.parquet(f"{out}/averages").agg(F.max("epoch")).first()[0]
    return spark.read.parquet(f"{out}/alarms").where(F.col("epoch") == F.lit(newest)).drop("epoch")


def core_count(spark: SparkSession) -> int:
    """One state partition per core the session runs on."""
    return spark.sparkContext.defaultParallelism


def _landing(source_dir: str) -> str:
    return exact_glob(table_path(source_dir, "pond_lines"))


def pond_reading_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the device-line table into a CSV archive of typed readings; read it back."""
    run = new_run_dir(spark, "pond_archive")
    return archive_readings(spark, _landing(source_dir), f"{run}/archive", f"{run}/checkpoint")


def pond_window_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the device-line table through the complete-mode 30-second averages."""
    run = new_run_dir(spark, "pond_averages")
    return window_averages_complete(spark, _landing(source_dir), f"{run}/averages",
                                    f"{run}/checkpoint", partitions=core_count(spark))


def pond_window_averages_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the device-line table through the append-mode averages with a 15-second watermark."""
    run = new_run_dir(spark, "pond_final_averages")
    return window_averages_append(spark, _landing(source_dir), f"{run}/averages", f"{run}/checkpoint",
                                  partitions=core_count(spark))


def pond_stream_fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run archive and averages from one parsed stream; return the averages."""
    _, averages = fan_out(spark, _landing(source_dir), new_run_dir(spark, "pond_fan_out"),
                          partitions=core_count(spark))
    return averages


def load_reading_archive(spark: SparkSession, folder: str, table: str,
                         checkpoint: str) -> DataFrame:
    """Load each new archived reading CSV file into a Parquet table once, by position."""
    return load_csv_folder(spark, folder, table, checkpoint, POND_READING_SCHEMA)
