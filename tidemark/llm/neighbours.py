"""Approximate nearest neighbours through balanced posting lists.

Centroids are fitted on a bounded sample and linked into a graph that is small enough to keep
in memory.  Every vector joins the list of its nearest centroid, and vectors near a boundary
also those of other close centroids.  A query walks the graph to its nearest centroids,
drops those that are much further than the first, and searches the remaining lists exactly.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import best, matrix, merged, opened, packed, usable_vectors

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


@dataclasses.dataclass(frozen=True)
class Lists:
    """How vectors are dealt to lists and how many lists a query reads.

    ``sample`` bounds the rows that centroids are fitted on, ``centroids`` their number, which
    also bounds the graph in memory; small tables get fewer, so that a list holds ``list_rows``
    or more.  A vector joins up to ``replicas`` lists whose distance is
    within ``replica_ratio`` of the nearest; a query reads up to ``probes`` lists within
    ``probe_ratio`` of its nearest, and at least ``least_probes``.
    """

    sample: int = 8192
    centroids: int = 64
    replicas: int = 2
    replica_ratio: float = 1.05
    probes: int = 36
    probe_ratio: float = 1.5
    least_probes: int = 8
    list_rows: int = 80
    neighbours: int = 16
    rounds: int = 8


def balanced_centroids(points: np.ndarray, settings: Lists) -> np.ndarray:
    """K-means in which crowded centroids look further away, so that lists stay even."""
    rng = np.random.default_rng(11)
    points = np.unique(points, axis=0)  # copies must not draw several centroids
    size = max(1, min(settings.centroids, len(points) // settings.list_rows))
    centroids = points[rng.choice(len(points), size, replace=False)]
    load, length = np.ones(size), np.linalg.norm(points, axis=1).mean()
    for _ in range(settings.rounds):
        distances = _distances(points, centroids)
        owner = np.argmin(distances + 0.1 * distances.mean() * load, axis=1)
        counts = np.bincount(owner, minlength=size)
        load = counts / max(1.0, counts.mean())
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, points)
        centroids = np.where(counts[:, None] > 0, sums, centroids)
        # At their points' usual length; an average is shorter and, near the middle, close to everything.
        centroids *= length / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1) - 2 * points @ centroids.T
    return np.sqrt(np.maximum(squares, 0))


def centroid_graph(centroids: np.ndarray, neighbours: int) -> np.ndarray:
    """Which centroids are linked: each to its nearest others, and to the next, so that all are reachable."""
    order = np.argsort(_distances(centroids, centroids), axis=1, kind="stable")[:, 1:neighbours + 1]
    graph = np.zeros((len(centroids), len(centroids)), np.float32)
    np.put_along_axis(graph, order, 1, axis=1)
    graph[np.arange(len(graph)), np.arange(1, len(graph) + 1) % len(graph)] = 1
    return graph


def nearest_lists(points: np.ndarray, centroids: np.ndarray, graph: np.ndarray, usual: float, count: int,
                  ratio: float, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Point and list indices of the ``least`` to ``count`` nearest lists per point, within ``ratio`` of the nearest.

    All points walk the graph at once, from a few entries: each opens the closest centroids it has
    seen and looks at their neighbours, until the closest are all open.  Points closer to a
    centroid than the ``usual`` distance are taken to be that far away, since a centroid that
    sits on a point would otherwise rule out all others.
    """
    shape = len(points), len(centroids)
    count = min(count, shape[1])
    beam = min(max(count, 8), shape[1])
    distances, open_ = np.full(shape, np.inf), np.zeros(shape, bool)
    seen = np.zeros(shape, bool)
    seen[:, ::max(1, shape[1] // 8)] = True
    while seen.any():
        point, centroid = np.nonzero(seen)
        distances[point, centroid] = np.sqrt(((points[point] - centroids[centroid]) ** 2).sum(axis=1))
        furthest = np.partition(distances, beam - 1, axis=1)[:, beam - 1:beam]
        fresh = (distances <= furthest) & np.isfinite(distances) & ~open_
        open_ |= fresh
        seen = (fresh.astype(np.float32) @ graph > 0) & np.isinf(distances)
    furthest = np.partition(distances, count - 1, axis=1)[:, count - 1]
    near = np.partition(distances, min(least, count) - 1, axis=1)[:, min(least, count) - 1]
    reach = np.minimum(furthest, np.maximum(near, ratio * np.maximum(usual, distances.min(axis=1))))
    return np.nonzero((distances <= reach[:, None]) & np.isfinite(distances))


def _deal(centroids: np.ndarray, graph: np.ndarray, usual: float, count: int, ratio: float, least: int = 1):
    """Give every row a copy per list that it belongs to."""

    def deal(batches) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                row, found = nearest_lists(matrix(batch["vector"]), centroids, graph, usual, count, ratio, least)
                copies = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), copies["vec_id"], copies["vector"]],
                                                 names=["list", "vec_id", "vector"])

    return deal


def _exact_best(query: np.ndarray, scores: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of the ``k`` best; own rows have score minus infinity.

    A matrix product may give equal vectors scores that differ in the last bits.  All that lie
    so close to the k-th score are summed again, each in the same way, before the list is cut.
    """
    last = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else -np.inf
    slack = 1e-12 * np.abs(query).sum() * np.abs(vectors).max(initial=0)
    near = np.flatnonzero((scores >= last - slack) & (scores > -np.inf))
    exact = (vectors[near] * query).sum(axis=1)
    top = best(exact, ids[near], k)
    return near[top], exact[top]


def _search(k: int):
    def search(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors = opened(batch, row, "ids", "vectors")
                query_ids, queries = opened(batch, row, "query_ids", "queries")
                for at in range(0, len(queries), 256):
                    own, tops = query_ids[at:at + 256], []
                    for query, i, scores in zip(queries[at:at + 256], own, queries[at:at + 256] @ vectors.T):
                        tops.append(_exact_best(query, np.where(ids == i, -np.inf, scores), ids, vectors, k))
                    asked = np.repeat(np.arange(len(tops)), [len(t) for t, _ in tops])
                    found, exact = (np.concatenate(parts) for parts in zip(*tops))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[asked]), pa.array(ids[found]), pa.array(exact)], schema=_FOUND)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, settings: Lists = Lists()) -> DataFrame:
    """The ``k`` nearest vectors found for each query by inner product, ties to the smaller id.

    Both inputs have ``vec_id`` and ``vector``.  All vectors are indexed; only centroids come
    from a sample.  A query is not its own answer, and an id that repeats counts once with its
    highest score.  Empty tables give an empty result.  Returns query_id, rank, vec_id, score.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.sample).select("vector").toArrow()
    if not rows.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(rows["vector"].combine_chunks())
    centroids = balanced_centroids(sample, settings)
    graph = centroid_graph(centroids, settings.neighbours)
    usual = float(_distances(sample, centroids).min(axis=1).mean())
    listed = "list int, vec_id long, vector array<double>"
    members = vectors.mapInArrow(_deal(centroids, graph, usual, settings.replicas, settings.replica_ratio), listed)
    probing = queries.mapInArrow(_deal(centroids, graph, usual, settings.probes, settings.probe_ratio,
                                       settings.least_probes), listed)
    stored = packed(members, "list", ids="ids", values="vectors")
    asked = packed(probing, "list", ids="query_ids", values="queries")
    found = (stored.join(asked, "list").repartition(parts)
             .mapInArrow(_search(k), "query_id long, vec_id long, score double"))
    return merged(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def nearest_embeddings(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """Nearest embeddings of every ``every``-th one by id."""
    vectors = usable_vectors(embeddings, "vec_id", "embedding", nonzero=True)
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)
