"""Classifiers on held-out rows of made-up texts, and vector searches against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tidemark.llm import neighbours, quality, topk, toxicity
from tidemark.llm.labels import labelled_sample


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: bad ones shout, toxic ones hold forms of two invented insults."""
    rng = random.Random(8)
    syllables = ["ba", "do", "ki", "lu", "me", "no", "ra", "ti"]
    docs, labels = [(-1, None), (-2, "")], [(-5, 1, 0), (None, 0, 1)]
    for i in range(900):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 150))]
        good, toxic = rng.random() < 0.6, rng.random() < 0.3
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["zgruk", "vexpo"]) + rng.choice(syllables)
        docs.append((i, " ".join(words) if good else "!! ".join(words).upper()))
        labels.append((i, int(good), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score, label", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_held_out_accuracy(labelled, score, label):
    docs, labels = labelled
    truth = {r.doc_id: r[label] for r in labels.collect()}
    rows = score(docs, labels).collect()
    assert len(rows) == 902 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id >= 0]
    assert len(held) > 100 and np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.95


def test_long_labelled_texts_are_learned_from(labelled):
    """Every labelled text is long: the model still tells the classes apart, within its budget."""
    docs, labels = labelled
    long_docs = docs.where("doc_id BETWEEN 0 AND 60").withColumn("text", F.repeat("text", F.lit(60)))
    truth = {r.doc_id: r.quality for r in labels.collect()}
    rows = [r for r in quality.score_quality(long_docs, labels).collect() if r.held_out]
    assert np.mean([r.predicted == truth[r.doc_id] for r in rows]) > 0.9
    texts, classes = labelled_sample(long_docs, labels, "quality", 3, 1, size=1)
    assert sorted(classes.tolist()) == [0, 1]  # at least one of either
    texts, _ = labelled_sample(long_docs, labels, "quality", 3, 1, size=200_000)
    assert 2 < len(texts) and sum(len(t.as_py()) for t in texts) <= 400_000


def test_scores_without_labels(labelled):
    docs, labels = labelled
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert {r.score for r in score(docs, labels.where("doc_id < 0")).collect()} == {0.5}


@pytest.fixture(scope="module")
def embeddings(spark):
    """Random directions with a third of the rows equal, and rows that take no part."""
    rng = np.random.default_rng(6)
    points = rng.normal(size=(700, 16))
    points[::3] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    odd = [(9001, None), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [])]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def ranked(scores: np.ndarray, own: int) -> list[int]:
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [int(i) for i in order if i != own][:20]


def test_exact_top_k(embeddings):
    points, table = embeddings
    whole = np.floor(points * 64)
    found: dict[int, list] = {}
    for row in sorted(topk.top_matches(table).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert sorted(found) == list(range(0, 700, 20))
    for query, rows in found.items():
        scores = whole @ whole[query]
        assert rows == [(i, scores[i]) for i in ranked(scores, query)]


def test_nearest_neighbours_recall(embeddings):
    points, table = embeddings
    found: dict[int, list] = {}
    for row in neighbours.nearest_embeddings(table).collect():
        assert row.score == pytest.approx(points[row.query_id] @ points[row.vec_id], abs=1e-12)
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert sorted(found) == list(range(0, 700, 20)) and all(len(set(f)) == 20 for f in found.values())
    tied = [np.sort(points @ points[q])[-21] for q in found]
    hits = [np.mean([points[q] @ points[i] >= t - 1e-9 for i in f]) for (q, f), t in zip(found.items(), tied)]
    assert np.mean(hits) >= 0.9


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (3, [0.5, 0.5])], "vec_id long, embedding array<double>")
    for search in (topk.top_matches, neighbours.nearest_embeddings):
        assert [(r.query_id, r.rank, r.vec_id) for r in search(few).collect()] == [(0, 1, 3)]
        assert search(few.where("vec_id < 0")).collect() == []


def test_equal_vectors_rank_by_id(spark):
    """Scores of copies differ in the last bits of a matrix product; the smallest ids must still win."""
    rng = np.random.default_rng(9)
    points = rng.normal(size=(3000, 48))
    points[rng.permutation(3000)[:1500]] = points[1]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    copies = np.flatnonzero((points == points[1]).all(axis=1))
    wrong = 0
    for row in neighbours.nearest_embeddings(table).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect():
        found = sorted(set(row.ids) & set(copies.tolist()))
        wrong += found != [int(i) for i in copies if i != row.query_id][:len(found)]
    assert wrong == 0
