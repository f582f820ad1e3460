"""Column profiling: value shares, distinct counts, value ranges and frequency order.

Every column is profiled from one scan: the table is unpivoted to (column, value as
text) pairs and counted per pair, an aggregate Spark combines map-side.  Smallest
and largest values come from a second, single-row aggregate in each column's own
type, so numbers and dates compare as numbers and dates.  Per-column totals have
one row per column and are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import percent_text

#: Columns with at most this many distinct values are profiled by value shares.
MAX_DISTINCT = 20


def _text(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(value, "yyyy-MM-dd")
    text = value.cast("string")
    if isinstance(dtype, T.FractionalType) and not isinstance(dtype, T.DecimalType):
        plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
        return F.when(text.contains("E") & (plain.try_cast(dtype) == value), plain).otherwise(text)
    return text


def as_text(df: DataFrame, col: str) -> Column:
    """A value's text form: dates as yyyy-MM-dd, numbers without an exponent where their digits fit."""
    return _text(F.col(col), df.schema[col].dataType)


def value_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, count) over non-null values, every column in one pass."""
    cols = list(cols or df.columns)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value")) for c in cols
    ])).alias("_p")).select("_p.column_name", "_p.value")
    return pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()


def _column_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"),
                                             F.sum("count").alias("non_null"))


def value_shares(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Each value's count and share of its column's non-null rows (two-decimal percent)."""
    counts = value_counts(df, cols)
    totals = _column_totals(counts)
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", "count",
                    percent_text(F.col("count") / F.col("non_null")).alias("share")))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column (all-null columns give 0)."""
    cols = list(cols or df.columns)
    counted = _column_totals(value_counts(df, cols)).select("column_name", "n_distinct")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(F.broadcast(counted), "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint")
                    .alias("n_distinct")))


def value_ranges(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Smallest and largest non-null value per column, compared in its own type."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(f"_r{i}")
                   for i, c in enumerate(cols)])
    text = []
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType
        lo, hi = F.col(f"_r{i}.lo"), F.col(f"_r{i}.hi")
        text.append(F.struct(F.lit(c).alias("column_name"), _text(lo, dtype).alias("min_value"),
                             _text(hi, dtype).alias("max_value")))
    return agg.select(F.explode(F.array(*text)).alias("_r")).select("_r.*")


def frequency_order(counts: DataFrame) -> DataFrame:
    """Rank values per column by count descending, ties by value text ascending.

    Call on low-cardinality columns only: each column's values are ranked in one
    window partition.
    """
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w))


def low_cardinality_counts(df: DataFrame, max_distinct: int = MAX_DISTINCT,
                           cols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Value counts of the columns with at most ``max_distinct`` values, and all totals."""
    counts = value_counts(df, cols)
    totals = _column_totals(counts)
    low = totals.where(F.col("n_distinct") <= max_distinct)
    return counts.join(F.broadcast(low), "column_name"), totals


def profile_columns(df: DataFrame, max_distinct: int = MAX_DISTINCT,
                    cols: Sequence[str] | None = None) -> DataFrame:
    """Profile each column: value shares when it has at most ``max_distinct`` values,
    else one row with the distinct count and the smallest and largest value.

    Columns: column_name, kind ('share' or 'range'), n_distinct, value, share, rank,
    min_value, max_value.  An all-null column gives a range row with 0 and nulls.
    """
    cols = list(cols or df.columns)
    low, totals = low_cardinality_counts(df, max_distinct, cols)
    shares = frequency_order(low).select(
        "column_name", F.lit("share").alias("kind"), F.col("n_distinct").cast("bigint"),
        "value", percent_text(F.col("count") / F.col("non_null")).alias("share"),
        F.col("rank").cast("int"), F.lit(None).cast("string").alias("min_value"),
        F.lit(None).cast("string").alias("max_value"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    all_totals = names.join(F.broadcast(totals), "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
    high = all_totals.where((F.col("n_distinct") > max_distinct) | (F.col("n_distinct") == 0))
    ranges = high.join(F.broadcast(value_ranges(df, cols)), "column_name").select(
        "column_name", F.lit("range").alias("kind"), "n_distinct",
        F.lit(None).cast("string").alias("value"), F.lit(None).cast("string").alias("share"),
        F.lit(None).cast("int").alias("rank"), "min_value", "max_value")
    return shares.unionByName(ranges)


def approx_distinct_counts(df: DataFrame, rsd: float = 0.05,
                           cols: Sequence[str] | None = None) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column, in one aggregate."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(cols)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(cols)])).alias("_r")).select("_r.*")
