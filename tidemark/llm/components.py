"""Connected components of a graph given by its links, as a few rounds of joins.

Each round connects every node's larger neighbours, then its smaller ones, to the smallest
neighbour it knows, so that components turn into stars around their smallest node in a number of rounds
that grows with the logarithm of their size.  No component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sources.store import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Add to each link (a, b) the smallest neighbour of a as ``low``."""
    lows = links.groupBy("a").agg(F.min("b").alias("low")).select(F.bitwise_not("a").alias("key"), "low")
    # Joined on another expression than grouped by: both sides are then shuffled for the
    # join itself, which lets adaptive execution split the rows of a node with many links.
    return links.withColumn("key", F.bitwise_not("a")).join(lows, "key").drop("key")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``component``) for every ``node`` named in ``links`` (a, b).

    Both columns are longs.  Repeated links, links to itself and either direction are fine;
    rows with a null are ignored.  An empty input gives an empty result.
    """
    spark = links.sparkSession
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(spark, links, new_run_dir(spark, "components")), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_nearest(both).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        smaller = _nearest(larger).select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = materialize(spark, smaller.select("x.*").where("a != b").distinct(), new_run_dir(spark, "components"))
    ends = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(ends)
