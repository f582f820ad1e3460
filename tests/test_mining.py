"""Models: held-out accuracy, confusion-table totals and clustering scores."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import mining


def test_ticket_category_classifier_held_out_accuracy(spark):
    source = data_dir("sf0.01")
    pred = mining.classify_ticket_category(spark, source).collect()
    assert pred and all(r.ticket_id % 5 == 0 for r in pred)
    accuracy = sum(r.label == r.prediction for r in pred) / len(pred)
    assert accuracy >= 0.8
    matrix = mining.classifier_confusion_matrix(spark, source).collect()
    assert sum(r["count"] for r in matrix) == len(pred)
    assert {r.prediction for r in matrix} <= {"S", "P", "D"}


def test_bot_classifier_accuracy_and_recall(spark):
    pred = mining.classify_bot_editors(spark, data_dir("sf0.01")).collect()
    assert pred and all(r.line_id % 5 == 0 for r in pred)
    accuracy = sum(r.label == r.prediction for r in pred) / len(pred)
    bots = [r for r in pred if r.label]
    assert accuracy >= 0.85 and bots
    assert sum(r.prediction for r in bots) / len(bots) >= 0.5


def test_ponds_are_clustered_by_the_best_number_of_clusters(spark):
    source = data_dir("sf0.01")
    scores = {r.k: r for r in mining.clustering_quality(spark, source).collect()}
    assert sorted(scores) == [2, 3, 4, 5, 6]
    costs = [scores[k].cost for k in sorted(scores)]
    assert all(b <= a * 1.01 for a, b in zip(costs, costs[1:]))
    best = max(scores, key=lambda k: scores[k].silhouette)
    assert scores[best].silhouette >= 0.5

    clusters = mining.cluster_pond_conditions(spark, source).collect()
    assert {r.cluster for r in clusters} == set(range(best))
    assert len({r.line_id for r in clusters}) == len(clusters) == mining.pond_features(spark, source).count()
    ponds = collections.defaultdict(collections.Counter)
    for r in clusters:
        ponds[r.pond_id][r.cluster] += 1
    pure = sum(max(own.values()) >= 0.9 * own.total() for own in ponds.values())
    assert pure >= 0.9 * len(ponds)


def test_models_do_not_depend_on_how_rows_are_dealt(spark):
    """The same rows from other files and partitions get the same clusters."""
    from tidemark.operators import mining as mn

    rows = [(i, float(i % 3) + i * 1e-4, float(i % 5)) for i in range(3000)]
    costs = set()
    for parts in (1, 7):
        table = spark.createDataFrame(rows, "id long, a double, b double").repartition(parts)
        (fitted,) = mn.fit_clusterings(mn.standardised(mn.balanced(table), ["a", "b"]), [4])
        costs.add(round(fitted.cost, 6))
    assert len(costs) == 1


def test_large_tables_are_fitted_in_few_large_tasks(spark):
    """Every task of every pass reports to the driver, so tasks must not multiply with the rows."""
    from tidemark.operators import mining as mn

    table = spark.range(2_000_000)
    assert mn.balanced(table).rdd.getNumPartitions() == 64
    assert mn.balanced(table.limit(300_000)).rdd.getNumPartitions() == 15


def test_clustering_quality_fits_few_large_tasks(spark, monkeypatch):
    """All fits of the comparison run over the same few large tasks."""
    from tidemark.operators import mining as mn

    measures = [F.rand(i).alias(m) for i, m in enumerate(mining.WATER_MEASURES)]
    readings = spark.range(1_500_000).select(F.col("id").alias("line_id"), F.lit(1).alias("pond_id"), *measures)
    tasks = []

    def fit(points, ks):
        tasks.append(points.rdd.getNumPartitions())
        return [mn.Clustering(k, 0.5, 1.0, None) for k in ks]

    monkeypatch.setattr(mining, "pond_features", lambda *_: readings)
    monkeypatch.setattr(mn, "fit_clusterings", fit)
    assert [r.k for r in mining.clustering_quality(spark, "unused").collect()] == [2, 3, 4, 5, 6]
    assert tasks == [64]
