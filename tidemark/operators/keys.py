"""Surrogate keys: consecutive integers in a chosen order, without a single-task sort.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted by the order columns (a distributed sort), each row
records its partition and its index inside it, and the result is written once so
the numbering cannot change between passes.  A small per-partition count table
(one row per partition) gives each partition its starting offset, which is joined
back by broadcast.  The keys are the ranks in the order, so they do not depend on
how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sources.store import materialize

_PART, _INDEX, _OFFSET = "_sk_part", "_sk_index", "_sk_offset"
_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in 33 bits


def surrogate_keys(df: DataFrame, name: str, order_by: Sequence[str | Column],
                   after: int | Column = 0, spark: SparkSession | None = None) -> DataFrame:
    """Add column ``name`` = ``after`` + rank of the row in ``order_by`` (1, 2, ...).

    ``order_by`` must be unique per row for the keys to be reproducible; ties are
    numbered in an arbitrary but consistent order.  ``after`` may be a literal or a
    one-value column expression such as a stored maximum key.
    """
    spark = spark or df.sparkSession
    ordered = (df.orderBy(*order_by)
               .withColumn(_INDEX, F.monotonically_increasing_id())
               .withColumn(_PART, F.shiftright(F.col(_INDEX), 33))
               .withColumn(_INDEX, F.col(_INDEX).bitwiseAND(F.lit(_LOW_BITS))))
    staged = materialize(spark, ordered, new_run_dir(spark, "keys"))
    counts = staged.groupBy(_PART).count()
    offsets = counts.select(
        _PART,
        (F.sum("count").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias(_OFFSET))
    base = after if isinstance(after, Column) else F.lit(after)
    keyed = (staged.join(F.broadcast(offsets), _PART)
             .withColumn(name, (base + F.coalesce(F.col(_OFFSET), F.lit(0))
                                + F.col(_INDEX) + 1).cast("bigint")))
    return keyed.drop(_PART, _INDEX, _OFFSET)
