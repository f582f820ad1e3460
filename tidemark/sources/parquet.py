"""Reading source tables by column name, optionally with their stored row order."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Name of the column holding a row's stored position as one long:
#: file ordinal (files in path order) * 2^40 + row index inside the file.
POSITION = "_stored_pos"
_ROW_BITS = 40


def table_path(source_dir: str, name: str) -> str:
    """Location of one source table inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               columns: Sequence[str] | None = None,
               with_position: bool = False) -> DataFrame:
    """Read a Parquet table, selecting columns by name (never by position).

    With ``with_position`` the stored order of each row is kept as one long built
    from the file's rank among the table's files (in path order) and the row's index
    inside that file, read from the Parquet file metadata.  It does not depend on how
    Spark splits the files into tasks, so rules such as "the first stored row wins"
    give the same answer on any cluster, and it shuffles as a fixed-width value.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    cols: list[Column | str] = list(columns) if columns is not None else list(df.columns)
    if not with_position:
        return df.select(*cols)
    files = sorted(_normal_path(f) for f in df.inputFiles())
    # an Arrow table has a known size, by which Spark decides whether to broadcast it
    ranks = spark.createDataFrame(pa.table({"_file": pa.array(files, pa.string()),
                                            "_ordinal": pa.array(range(len(files)), pa.int64())}))
    numbered = df.select(*cols, _normal_path_col(F.col("_metadata.file_path")).alias("_file"),
                         F.col("_metadata.row_index").alias("_row")).join(ranks, "_file", "left")
    ordinal = F.coalesce("_ordinal", F.raise_error(F.concat(F.lit("file not in listing: "), "_file")))
    return numbered.select(*df.select(*cols).columns,
                           (F.shiftleft(ordinal.cast("long"), _ROW_BITS) + F.col("_row")).alias(POSITION))


def _normal_path(path: str) -> str:
    """One spelling of a file URI (``file:///x`` and ``file:/x`` are the same file)."""
    return "file:/" + path[len("file:///"):] if path.startswith("file:///") else path


def _normal_path_col(path: Column) -> Column:
    return F.when(path.startswith("file:///"),
                  F.concat(F.lit("file:/"), path.substr(F.lit(9), F.length(path)))
                  ).otherwise(path)


def input_fingerprint(spark: SparkSession, source_dir: str, tables: Sequence[str]) -> tuple[str, ...]:
    """Path, size and modification time of each data file behind the given source tables.

    They identify the input that a derived table was built from, also where a file is
    rewritten in place.  Only the files' metadata is read.
    """
    files = [file for name in tables for file in spark.read.parquet(table_path(source_dir, name)).inputFiles()]
    listing = spark.read.format("binaryFile").load(files).select("path", "length", F.unix_micros("modificationTime"))
    return tuple(sorted(" ".join(map(str, row)) for row in listing.collect()))
