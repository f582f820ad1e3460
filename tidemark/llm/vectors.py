"""Vectors packed into blocks for matrix work, and the best of what the blocks found."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def usable_vectors(table: DataFrame, key: str, vector: str, nonzero: bool = False) -> DataFrame:
    """``vec_id`` and ``vector`` as doubles, without null ids, null, empty or non-finite vectors."""
    values = F.col(vector).cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = table.select(F.col(key).cast("long").alias("vec_id"), values.alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~bad)
    return kept.where(F.exists("vector", lambda x: x != 0)) if nonzero else kept


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix; unequal lengths are an error."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(rows: DataFrame, *group: str, ids: str, values: str, limit: int = BLOCK_ROWS) -> DataFrame:
    """Pack rows of (``*group``, vec_id, vector) into rows of up to ``limit`` vectors of one group.

    Works on each partition as it comes, sorted by group; a large group makes many blocks.
    """
    names = [*group, "vec_id", "vector"]
    if group:
        rows = rows.sortWithinPartitions(*group)
    schema = ", ".join([*(f"{g} int" for g in group), f"{ids} binary", f"{values} binary"])

    def pack(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([np.zeros(batch.num_rows, int), *(batch[g].to_numpy() for g in group)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                for at in range(start, end, limit):
                    part = batch.slice(at, min(limit, end - at))
                    found = [part["vec_id"].to_numpy().astype("<i8").tobytes(),
                             matrix(part["vector"]).astype("<f8").tobytes()]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array([int(k)], pa.int32()) for k in keys[1:, start]),
                         *(pa.array([f], pa.binary()) for f in found)], names=[*group, ids, values])

    return rows.select(*names).mapInArrow(pack, schema)


def opened(batch: pa.RecordBatch, row: int, ids: str, values: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of one packed row."""
    keys = np.frombuffer(batch[ids][row].as_py(), "<i8")
    return keys, np.frombuffer(batch[values][row].as_py(), "<f8").reshape(len(keys), -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= kth)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def merged(found: DataFrame, k: int) -> DataFrame:
    """Rank (``query_id``, ``vec_id``, ``score``) rows of all blocks and keep the ``k`` best per query."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
