"""Labelled documents to learn from, in a sample of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 6000
SAMPLE_BYTES = 8 << 20  # of text for either class


def fold(folds: int) -> Column:
    """The fold of a document: its id as text, hashed, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    rows: int = SAMPLE_ROWS, size: int = SAMPLE_BYTES) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels to learn from, outside the held-out fold.

    Takes up to ``rows`` labels, half of either class, in an order given by a hash of the id.
    Should their texts exceed ``size`` bytes for a class, its longest ones are left out; at
    least one stays.  The two bounds keep what reaches the driver small however large the
    tables are.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
              .where((fold(folds) != held_out) & F.col("doc_id").isNotNull()))
    halves = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
              for value in (0, 1)]
    sample = F.broadcast(halves[0].unionByName(halves[1]))
    shortest = Window.partitionBy("label").orderBy("bytes", "doc_id", F.xxhash64("text"))
    found = (docs.select("doc_id", "text").join(sample, "doc_id").withColumn("bytes", F.octet_length("text"))
             .where("bytes > 0").withColumn("total", F.sum("bytes").over(shortest.rowsBetween(Window.unboundedPreceding, 0)))
             .where((F.col("total") <= size) | (F.col("total") == F.col("bytes"))).select("doc_id", "text", "label").toArrow())
    found = found.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    if not found.num_rows:
        return pa.array([], pa.string()), np.zeros(0, int)
    return found["text"].chunk(0), found["label"].to_numpy()


def accepted(docs: DataFrame, margins, text: str = "text") -> DataFrame:
    """The rows whose text has log-odds of 0 or more, with all their columns; each row is judged on its own."""

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(margins(batch[text]) >= 0))

    return docs.mapInArrow(keep, docs.schema)


def scored(docs: DataFrame, margins, folds: int, held_out: int) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    ``margins(texts)`` gives a log-odds per text of an Arrow column.
    """

    def score(batches):
        for batch in batches:
            scores = 1 / (1 + np.exp(-np.clip(margins(batch["text"]), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores.astype(float))],
                                             names=["doc_id", "score"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, score double"
    return docs.select("doc_id", "text").mapInArrow(score, schema).select(
        "doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
