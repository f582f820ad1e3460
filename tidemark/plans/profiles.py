"""Profiling jobs over source tables and folders of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import profiling as pr
from tidemark.sources.csv import csv_files, csv_scan_inferred
from tidemark.sources.parquet import read_table


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every passenger column."""
    return pr.profile_columns(read_table(spark, source_dir, "passenger"))


def value_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value shares of the ticket category and sale date columns."""
    return pr.value_shares(read_table(spark, source_dir, "ticket"),
                           ["ticket_category", "created_at"])


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct counts of every ticket column."""
    return pr.distinct_counts(read_table(spark, source_dir, "ticket"))


def value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest and largest value of every ticket column."""
    return pr.value_ranges(read_table(spark, source_dir, "ticket"))


def frequency_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-cardinality passenger columns' values, most frequent first."""
    low, _ = pr.low_cardinality_counts(read_table(spark, source_dir, "passenger"))
    return pr.frequency_order(low).select("column_name", "value", "count",
                                          F.col("rank").cast("int"))


def approx_distinct_counts(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct counts of every column of the two raw stream tables.

    HyperLogLog++ with a 2% relative standard deviation: a few kilobytes of sketch
    per column and partition, merged map-side, keeps estimates well inside a 15%
    bound where 5% sketches come close to it.
    """
    out = None
    for name in ("pond_lines", "page_event_lines"):
        part = pr.approx_distinct_counts(read_table(spark, source_dir, name), rsd).select(
            F.lit(name).alias("table_name"), "column_name", "approx_distinct")
        out = part if out is None else out.unionByName(part)
    return out


def profile_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``.csv`` file of ``folder`` as its own table and profile all its columns.

    Files are listed through Spark (not the local file system), then each file is
    one distributed profile; the loop runs over files, never over rows.
    """
    out = None
    for path in csv_files(spark, folder):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        part = pr.profile_columns(csv_scan_inferred(spark, path)).select(
            F.lit(name).alias("file_name"), "*")
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise FileNotFoundError(f"no .csv files in {folder}")
    return out
