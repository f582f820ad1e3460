"""Batch jobs over raw pond sensor lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import readings as rd
from tidemark.operators import watermark as wm
from tidemark.sources.parquet import read_table

#: Watermark delay and window size of the pond pipeline.
DELAY = "15 seconds"
WINDOW = "30 seconds"


def pond_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "pond_lines",
                      ["line_id", "file_name", "line_no", "batch_no", "line"])


def parse_pond_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed readings: line id plus the twelve positional fields."""
    return rd.parse_pond_lines(pond_lines(spark, source_dir))


def _readings_with_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.parse_pond_lines(pond_lines(spark, source_dir), keep=("line_id", "batch_no"))


def pond_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading counts, water averages and temperature range per pond and UTC day."""
    r = parse_pond_line(spark, source_dir).where(
        F.col("pond_id").isNotNull() & F.col("created_at").isNotNull())
    return (r.groupBy("pond_id", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("temp_c").alias("avg_temp_c"), F.avg("ph").alias("avg_ph"),
                 F.avg("dissolved_oxygen_g_ml").alias("avg_dissolved_oxygen_g_ml"),
                 F.avg("ammonia_g_ml").alias("avg_ammonia_g_ml"),
                 F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c")))


def pond_sliding_window_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature averages per pond over 30-second windows sliding every 10 seconds."""
    r = parse_pond_line(spark, source_dir).where(F.col("created_at").isNotNull())
    out = (r.groupBy(rd.time_window("created_at", WINDOW, "10 seconds").alias("window"), "pond_id")
           .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp_c").alias("avg_temp_c")))
    return rd.flatten_window(out)


def pond_late_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings that arrived behind the watermark, with how far behind (seconds)."""
    late = wm.late_rows(_readings_with_batch(spark, source_dir), "batch_no", "created_at", DELAY)
    lag = (F.unix_micros("watermark") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return late.select("line_id", "pond_id", "created_at", "batch_no",
                       lag.cast("double").alias("lag_seconds"))


def pond_reading_pages(spark: SparkSession, source_dir: str, offset: int = 10,
                       limit: int = 5) -> DataFrame:
    """One replay page of each device file: data lines offset+1 .. offset+limit."""
    lines = pond_lines(spark, source_dir).where(F.col("line_no") != 0)
    return rd.page_per_key(lines.select("file_name", "line_no", "line"), "file_name", "line_no",
                           offset, limit)


def pond_missing_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of entry numbers that never arrived in readable form, per pond, to request them again."""
    return rd.sequence_gaps(parse_pond_line(spark, source_dir), "pond_id", "entry_id", "created_at")
