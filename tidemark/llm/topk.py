"""Exact top-k search by inner product of integer vectors with MaxScore.

Each dimension is a term and a vector's component its weight in that term's postings.  The
vectors are dealt into shards.  Within a shard a term can add at most the query's component
times the largest (or smallest) weight.  Terms whose bounds together cannot lift a vector
over the score of the k-th best so far are non-essential: only the postings of the others are
traversed, and the non-essential terms are probed for the vectors that stay competitive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import BLOCK_ROWS, best, merged, opened, packed, usable_vectors

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _max_score(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
               k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index of each query with positions and scores of its ``k`` best vectors of a shard.

    A term's contributions are counted from its smallest one, so that none is negative.
    """
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    least = np.minimum(queries * low, queries * high)
    bounds = np.maximum(queries * low, queries * high) - least
    order = np.argsort(bounds, axis=1)  # weakest terms first
    reach = np.cumsum(np.take_along_axis(bounds, order, axis=1), axis=1)
    # The first vectors, scored in full, set the score to beat.
    head = np.where(ids[:32 * k] == own[:, None], -np.inf, queries @ vectors[:32 * k].T)
    beat = np.sort(head, axis=1)[:, -k] if head.shape[1] >= k else np.full(len(queries), -np.inf)
    spare = np.count_nonzero(reach + least.sum(axis=1)[:, None] < beat[:, None], axis=1)
    # Traverse the essential postings of all queries together: other components count as least.
    weak = np.zeros(queries.shape, bool)
    np.put_along_axis(weak, order, np.arange(queries.shape[1]) < spare[:, None], axis=1)
    partial = np.where(weak, 0, queries) @ vectors.T + np.where(weak, least, 0).sum(axis=1)[:, None]
    gain = np.where(weak, bounds, 0).sum(axis=1)
    for i, scores in enumerate(partial):
        alive = np.flatnonzero(scores + gain[i] >= beat[i])
        alive = alive[ids[alive] != own[i]]
        scores, left = scores[alive], gain[i]
        strongest = order[i, :spare[i]][::-1]
        for at in range(0, spare[i], 8):  # probe the others while competitive
            terms = strongest[at:at + 8]
            scores = scores + vectors[np.ix_(alive, terms)] @ queries[i, terms] - least[i, terms].sum()
            left -= bounds[i, terms].sum()
            stays = scores + left >= beat[i]
            alive, scores = alive[stays], scores[stays]
        top = best(scores, ids[alive], k)
        yield i, alive[top], scores[top]


def _search(k: int):
    def search(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors = opened(batch, row, "ids", "vectors")
                query_ids, queries = opened(batch, row, "query_ids", "queries")
                for at in range(0, len(queries), 256):
                    own = query_ids[at:at + 256]
                    found = list(_max_score(queries[at:at + 256], own, ids, vectors, k))
                    sizes = [len(f) for _, f, _ in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(own, sizes)), pa.array(ids[np.concatenate([f for _, f, _ in found])]),
                         pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64))], schema=_FOUND)

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    Both inputs have ``vec_id`` and ``vector`` with whole numbers whose products stay below
    2**53, so that sums are exact.  A query is not its own answer; rows that repeat an id
    are candidates of their own.  Fewer than ``k`` candidates are all returned, and empty
    tables give an empty result.  Returns query_id, rank, vec_id, score.
    """
    shards = max(1, -(-vectors.count() // BLOCK_ROWS))
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    stored = packed(dealt.repartition(parts, "shard"), "shard", ids="ids", values="vectors")
    # Every block of queries visits every shard: a copy per shard of packed rows, not of pairs.
    asked = (packed(queries.repartition(max(1, shards // 8)), ids="query_ids", values="queries")
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = (stored.join(asked, "shard").repartition(parts)
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    return merged(found, k)


def in_steps(vector: Column, steps: int = 64) -> Column:
    """Each component as a whole number of steps of 1/``steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x * float(steps)).cast("double"))


def top_matches(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """Exact best matches of every ``every``-th embedding by id, on components in steps of 1/64."""
    vectors = usable_vectors(embeddings, "vec_id", "embedding").withColumn("vector", in_steps(F.col("vector")))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
