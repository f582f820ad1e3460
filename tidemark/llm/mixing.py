"""Mix document sources towards target weights by repeating or thinning their documents.

Tokens are summed per source, each source gets a share of all tokens by its weight, and the
ratio of share to size is the source's repetition rate.  A document is taken as many times
as the whole part of the rate, and once more with a probability equal to the fraction,
drawn from a hash of its id and text, so that reruns take the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import free_name
from tidemark.operators.keys import surrogate_keys
from tidemark.session import new_run_dir
from tidemark.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_rate: float) -> DataFrame:
    """Share the total of ``sizes`` (source, size) among the sources by weight.

    Sources take the weights in turn, in code point order with null last.  No target
    exceeds ``max_rate`` times its source's size; what is above goes to the others by weight,
    until none is above.  Only sums travel to the driver.  Returns source, source_size, target.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = surrogate_keys(totals, "rank", [F.col("source").asc_nulls_last()], after=-1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = materialize(spark, ranked.select("source", "source_size", weight.cast("double").alias("weight")),
                         new_run_dir(spark, "mixing"))
    limit, level, capped = F.col("source_size") * float(max_rate), 0.0, -1
    while True:
        above = F.col("weight") * level > limit
        row = ranked.agg(F.sum("source_size"), F.sum(F.when(above, limit)),
                         F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if row[3] == capped or not row[2]:
            break
        capped, level = row[3], (float(row[0] or 0) - float(row[1] or 0)) / row[2]
    return ranked.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_rate: float = 3.0,
                key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add to each document its ``size``, ``source_size``, ``target`` and how many ``copies`` to take.

    A null text has size 0, a null source is a source of its own, and sources without words
    have target 0 and no copies.  Rows equal in key and text draw alike.  Columns already named
    like the added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("size", word_count("text"))
    targets = source_targets(docs.select("source", "size"), weights, max_rate)
    name = free_name(docs, "mixed_source")
    targets = targets.withColumnRenamed("source", name)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col("text")), 11) / float(1 << 53)
    return (docs.join(targets, F.col("source").eqNullSafe(F.col(name)), "left").drop(name)
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")))


def take_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy of each mixed document."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return mixed.withColumn("copies", copies).drop("copies")


def mixture(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mix_sources(docs.select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
