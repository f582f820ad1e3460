"""Copying tables from one database to another through Spark's JDBC source and sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int = 1,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table; with a numeric ``partition_column`` the read is split into
    ``num_partitions`` range queries that run in parallel on the executors."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions, properties=props)


def jdbc_transfer(spark: SparkSession, source_url: str, target_url: str,
                  tables: Sequence[str], partition_by: dict[str, tuple[str, int, int]] | None = None,
                  num_partitions: int = 8, properties: dict[str, str] | None = None,
                  mode: str = "append") -> None:
    """Extract ``tables`` from one database and load them into another.

    ``partition_by`` maps a table to (column, lower, upper) for a parallel range
    read; other tables are read in one query.  Rows are written by the executors
    in batches (``batchsize`` in ``properties``), never through the driver.
    """
    for table in tables:
        column, lower, upper = (partition_by or {}).get(table, (None, None, None))
        df = read_jdbc_table(spark, source_url, table, column, lower, upper,
                             num_partitions if column else 1, properties)
        df.write.mode(mode).jdbc(target_url, table, properties=dict(properties or {}))
