"""Calendar operators: date parts and a generated day dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_parts(df: DataFrame, col: str, prefix: str = "sales") -> DataFrame:
    """Add ``<prefix>_year``, ``_month`` (1-12), ``_day`` (of month) and ``_quarter``."""
    d = F.col(col)
    return df.withColumns({
        f"{prefix}_year": F.year(d),
        f"{prefix}_month": F.month(d),
        f"{prefix}_day": F.dayofmonth(d),
        f"{prefix}_quarter": F.quarter(d),
    })


def date_dimension(spark: SparkSession, start: dt.date | Column, end: dt.date | Column,
                   prefix: str = "sales", day_one: dt.date | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, every day present.

    The key of a day is the number of days since ``day_one`` (default: ``start``) plus 1,
    zero or less before it, so a calendar extended either way keeps the keys it has.  The
    row count is the number of days in the span, which is small and known before it is built.
    """
    s = F.lit(start) if not isinstance(start, Column) else start
    e = F.lit(end) if not isinstance(end, Column) else end
    first = s if day_one is None else F.lit(day_one)
    days = spark.range(1).select(F.explode(F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).alias(f"{prefix}_date"))
    days = days.withColumn("date_dim_id", (F.datediff(F.col(f"{prefix}_date"), first) + 1).cast("int"))
    return date_parts(days, f"{prefix}_date", prefix).select(
        "date_dim_id", f"{prefix}_date", f"{prefix}_day", f"{prefix}_month",
        f"{prefix}_quarter", f"{prefix}_year")
