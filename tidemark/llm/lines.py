"""Remove lines that repeat in the same company: overlapping windows of three lines.

A single line such as a heading may rightly occur in many documents; three consecutive
lines that occur again are copied text.  The windows of all documents are hashed, the first
occurrence of each stays, and the lines that later occurrences cover are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import free_name


def _window_hashes(lines: Column, window: int) -> Column:
    """Position and 96-bit hash of every run of ``window`` lines that are not all blank."""

    def one(i: Column) -> Column:
        run = [F.get(lines, i + k) for k in range(window)]
        return F.struct(i.alias("at"), F.xxhash64(*run).alias("h1"), F.hash(*run).alias("h2"),
                        (F.trim(F.concat(*run)) != "").alias("solid"))

    starts = F.when(F.size(lines) >= window, F.sequence(F.lit(0), F.size(lines) - window))
    return F.transform(starts, one)


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", window: int = 3) -> DataFrame:
    """Remove from ``text`` the lines covered by a later occurrence of a run of ``window`` lines.

    Adds ``n_lines`` and ``n_removed``.  The first occurrence is the one with the smallest key
    and, within a document, the highest up; null keys come first.  Rows equal in key and text
    are one document and keep the same lines.  Runs of blank lines never count, null texts
    stay null, and texts shorter than a window stay whole.  Columns already named like the
    added ones are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    own, split, kept_lines = (free_name(docs, name) for name in ("own_hash", "split_lines", "kept_lines"))
    docs = docs.withColumn(own, F.xxhash64(key, "text"))
    # Split behind a one-row generator: inlined, the split would run again for every line used.
    docs = docs.withColumn(split, F.explode(F.array(F.split("text", "\n"))))
    lines = F.col(split)
    found = (docs.select(F.col(key).alias("key"), F.col(own).alias("doc"), F.explode(_window_hashes(lines, window)).alias("w"))
             .where("w.solid").select("key", "doc", "w.at", "w.h1", "w.h2"))
    place = F.struct("key", "doc", "at")
    repeated = (found.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first != last").select(F.bitwise_not("h1").alias("run"), "h2", "first"))
    # Joined on another expression than grouped by: both sides are then shuffled for the join
    # itself, which lets adaptive execution split the occurrences of a very common run.
    later = found.withColumn("run", F.bitwise_not("h1")).join(repeated, ["run", "h2"]).where(place != F.col("first"))
    starts = free_name(docs, "run_starts")
    covered = later.groupBy(F.col("doc").alias(own)).agg(F.collect_set("at").alias(starts))
    positions = F.flatten(F.transform(starts, lambda i: F.sequence(i, i + window - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    text = F.array_join(F.transform(kept_lines, lambda i: F.get(lines, i)), "\n")
    hit = F.col(starts).isNotNull()
    return (docs.join(covered, own, "left")
            .withColumn(kept_lines, F.explode(F.array(kept)))
            .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)).cast("long"))
            .withColumn("n_removed", F.when(hit, F.size(lines) - F.size(kept_lines)).otherwise(0).cast("long"))
            .withColumn("text", F.when(hit, text).otherwise(F.col("text")))
            .drop(own, starts, split, kept_lines))


def repeated_lines_removed(docs: DataFrame) -> DataFrame:
    """Each document without the lines that repeat a run of lines seen before."""
    return remove_repeated_lines(docs.select("doc_id", "text"))
