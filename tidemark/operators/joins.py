"""Joins the star schema needs: denormalising, current and as-of version lookups, bridges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def denormalize(df: DataFrame, parent: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Copy ``cols`` of the parent row matching ``on`` onto each row (inner join).

    Rows whose key is null or unknown are left out; the parent key must be unique.
    """
    return df.join(parent.select(on, *cols), on=on, how="inner")


def valid_on(date_from: Column, date_to: Column, day: Column) -> Column:
    """A version is valid on ``day`` when date_from <= day < date_to; null bounds are open."""
    return ((date_from.isNull() | (date_from <= day)) & (date_to.isNull() | (day < date_to)))


def lookup_current(df: DataFrame, dim: DataFrame, key: str, cols: Sequence[str],
                   date_to: str = "date_to") -> DataFrame:
    """Pair each row with the open version (``date_to`` null) of its key, if any.

    The dimension is first cut to the keys present in ``df`` (a semi-join that
    adaptive execution broadcasts when ``df``'s keys are few), so a small batch does
    not shuffle a large dimension.
    """
    current = (dim.where(F.col(date_to).isNull()).join(df.select(key).distinct(), key, "left_semi")
               .select(key, *cols))
    return df.join(current, on=key, how="left")


def lookup_as_of(df: DataFrame, dim: DataFrame, key: str, at: str, cols: Sequence[str],
                 date_from: str = "date_from", date_to: str = "date_to") -> DataFrame:
    """Pair each row with the version of its key valid on the date in column ``at``.

    An equi-join on the key with the validity range as a residual condition.
    Versions of one key never overlap, so each row matches at most one; the number
    of versions per key is bounded by the number of distinct change dates.
    """
    d = dim.select(F.col(key).alias("_k"), F.col(date_from).alias("_from"),
                   F.col(date_to).alias("_to"), *cols)
    cond = (F.col(key) == F.col("_k")) & valid_on(F.col("_from"), F.col("_to"), F.col(at))
    return df.join(d, cond, "left").drop("_k", "_from", "_to")


def bridge_join(left: DataFrame, bridge: DataFrame, right: DataFrame,
                left_key: str, right_key: str,
                left_cols: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    """Resolve a many-to-many link table: one row per distinct known (left, right) pair."""
    pairs = bridge.select(left_key, right_key).where(
        F.col(left_key).isNotNull() & F.col(right_key).isNotNull()).distinct()
    return (pairs.join(left.select(left_key, *left_cols), left_key)
            .join(right.select(right_key, *right_cols), right_key)
            .select(left_key, *left_cols, right_key, *right_cols))


def total_before(points: DataFrame, amounts: DataFrame, key: str, at: str, day: str, amount: str,
                 name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the key's days before the date in column ``at``, 0 when none.

    ``amounts`` holds one row per key and day.  Points and days of a key are walked together in
    date order with a running sum, so no point is paired with all earlier days.
    """
    days = amounts.join(points.select(key).distinct(), key, "left_semi").select(
        key, F.col(day).alias("_day"), F.lit(1).alias("_order"), F.col(amount).alias("_amount"))
    walked = points.select(key, F.col(at).alias("_day"), F.lit(0).alias("_order"), F.struct("*").alias("_point")) \
        .unionByName(days, allowMissingColumns=True)
    so_far = F.sum("_amount").over(Window.partitionBy(key).orderBy("_day", "_order")
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return walked.withColumn("_total", F.coalesce(so_far, F.lit(0))).where(F.col("_point").isNotNull()).select(
        "_point.*", F.col("_total").alias(name))


def overlapping_pairs(spans: DataFrame, keys: Sequence[str], item: str, start: str, end: str, block: int = 16) -> DataFrame:
    """Pairs of a key's items whose spans of days [start, end) overlap, each pair once.

    ``spans`` has one row per key and item, none with an empty span.  Time is cut into blocks of
    ``block`` days: the earlier span is listed under every block it touches and the later one
    only under the block it starts in, so only items close in time are compared.  Returns the
    keys, ``first`` (earlier start, then smaller item), ``second``, ``overlap_from``, ``overlap_to``.
    """
    number = F.unix_date(start)
    first = spans.select(*keys, F.struct(F.col(start).alias("start"), F.col(item).alias("item")).alias("a"),
                         F.col(end).alias("a_end"),
                         F.explode(F.sequence(F.floor(number / block), F.floor((F.unix_date(end) - 1) / block))).alias("block"))
    second = spans.select(*keys, F.struct(F.col(start).alias("start"), F.col(item).alias("item")).alias("b"),
                          F.col(end).alias("b_end"), F.floor(number / block).alias("block"))
    pairs = first.join(second, [*keys, "block"]).where((F.col("a") < F.col("b")) & (F.col("b.start") < F.col("a_end")))
    return pairs.select(*keys, F.col("a.item").alias("first"), F.col("b.item").alias("second"),
                        F.col("b.start").alias("overlap_from"), F.least("a_end", "b_end").alias("overlap_to"))
