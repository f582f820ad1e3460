"""Event-time watermarks of a feed that arrives in numbered batches.

During batch b the watermark is ``max(event time over batches before b) - delay``
(none before the first batch).  A reading whose event time is below the watermark in
force is late, and a bounded-state aggregation drops it.  The watermarks of all batches
form a small table, one row per batch, which batch jobs and streams join to their rows;
Spark broadcasts it while it is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _seconds(delay: str) -> int:
    value, unit = delay.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(value) * scale[unit]


def latest_per_batch(df: DataFrame, batch_col: str, time_col: str) -> DataFrame:
    """One row per arrival batch with its latest event time."""
    return df.groupBy(batch_col).agg(F.max(time_col).alias("latest"))


def watermarks(latest: DataFrame, batch_col: str, delay: str = "15 seconds",
               before: dt.datetime | None = None, block: int = 1024) -> DataFrame:
    """The watermark in force during each batch of ``latest``, given the latest time ``before`` all of them.

    The running maximum is taken within blocks of batches and over the blocks' own maxima, so
    that no task handles more than a fraction of the batches.
    """
    blocks = latest.withColumn("_block", F.floor(F.col(batch_col) / block))
    earlier = blocks.groupBy("_block").agg(F.max("latest").alias("_top")).select("_block", F.max("_top").over(
        Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.max("latest").over(Window.partitionBy("_block").orderBy(batch_col)
                                  .rowsBetween(Window.unboundedPreceding, -1))
    last = F.greatest(within, F.col("_before"), F.lit(before).cast("timestamp"))
    return blocks.join(earlier, "_block").select(
        batch_col, (last - F.make_interval(secs=F.lit(_seconds(delay)))).alias("watermark"))


def watermark_per_batch(df: DataFrame, batch_col: str, time_col: str,
                        delay: str = "15 seconds") -> DataFrame:
    """One row per arrival batch with the watermark in force while it was processed."""
    return watermarks(latest_per_batch(df, batch_col, time_col), batch_col, delay)


def on_time_rows(df: DataFrame, watermarks: DataFrame, batch_col: str, time_col: str) -> DataFrame:
    """Rows that are not behind the watermark of their batch; ``df`` may be a stream."""
    marked = df.join(watermarks, batch_col, "left")
    kept = F.col("watermark").isNull() | (F.col(time_col) >= F.col("watermark"))
    return marked.where(F.col(time_col).isNotNull() & kept).drop("watermark")


def late_rows(df: DataFrame, batch_col: str, time_col: str,
              delay: str = "15 seconds") -> DataFrame:
    """Rows whose event time is below the watermark in force during their batch."""
    timed = df.where(F.col(time_col).isNotNull())
    marked = timed.join(watermark_per_batch(timed, batch_col, time_col, delay), batch_col)
    return marked.where(F.col(time_col) < F.col("watermark"))
