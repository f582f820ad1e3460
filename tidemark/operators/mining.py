"""Clustering and classification with Spark MLlib pipelines, plus model comparison tables."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced(df: DataFrame, rows: int = 20_000) -> DataFrame:
    """Spread rows before an iterative fit, whatever files they come from.

    A task gets about ``rows`` of them, and more once there are 64 tasks: each of the many short
    jobs of a fit reports to the driver from every task, so large tables need large tasks.
    Which rows share a task, and their order, depend only on the data, since random choices of
    a fit follow them: the same rows give the same model in any session.
    """
    count = df.count()
    parts = min(max(min(count // rows, 64), count // 250_000, 8), 10_000)
    return df.repartition(parts, *df.columns).sortWithinPartitions(*df.columns)


@dataclasses.dataclass(frozen=True)
class Clustering:
    """A fitted k-means model with its silhouette (squared Euclidean) and within-cluster sum of squares."""

    k: int
    silhouette: float
    cost: float
    model: KMeansModel


def standardised(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the vector ``features``: the given columns, centred and scaled to unit variance."""
    steps = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="_raw"),
                             StandardScaler(inputCol="_raw", outputCol="features", withStd=True, withMean=True)])
    return steps.fit(df).transform(df).drop("_raw")


def fit_clusterings(points: DataFrame, ks: Iterable[int], seed: int = 7) -> list[Clustering]:
    """Cluster the vectors in ``features`` anew for each k and score every result over all rows.

    The fits are independent sequences of short jobs and run side by side.
    """

    def fitted(k: int) -> Clustering:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
        score = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                                    distanceMeasure="squaredEuclidean").evaluate(model.transform(points))
        return Clustering(k, float(score), float(model.summary.trainingCost), model)

    ks = list(ks)
    with ThreadPoolExecutor(max_workers=max(1, len(ks))) as pool:
        return list(pool.map(fitted, ks))


def best_clustering(fitted: Sequence[Clustering]) -> Clustering:
    """The one with the highest silhouette; of equals, the one with fewest clusters."""
    return min(fitted, key=lambda c: (-c.silhouette, c.k))


def classify_rows(train: DataFrame, test: DataFrame, numeric: Sequence[str],
                  categorical: Sequence[str], label: str, seed: int = 7,
                  num_trees: int = 40, max_depth: int = 8, max_bins: int = 256) -> DataFrame:
    """Learn ``label`` on ``train`` and predict it for ``test``.

    Categorical features are indexed (unseen values get their own index); the
    model is a random forest.  Returns ``test`` with ``prediction`` in the label's
    own values.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_ix", handleInvalid="keep")
                for c in categorical]
    label_ix = StringIndexer(inputCol=label, outputCol="_label_ix", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*numeric, *[f"_{c}_ix" for c in categorical]],
                                outputCol="_features", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label_ix",
                                    predictionCol="_prediction_ix", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, maxBins=max_bins)
    model = Pipeline(stages=[*indexers, label_ix, assembler, forest]).fit(balanced(train))
    labels = model.stages[len(indexers)].labels
    to_label = IndexToString(inputCol="_prediction_ix", outputCol="prediction", labels=labels)
    return to_label.transform(model.transform(test))


def confusion_counts(predictions: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return predictions.groupBy(F.col(label).alias("label"),
                               F.col(prediction).alias("prediction")).count()


def smoothed_rate(df: DataFrame, key: str, positive, name: str, weight: float = 10.0) -> DataFrame:
    """Per-key share of positive rows, shrunk toward the overall share by ``weight`` rows.

    A grouped aggregate (one row per key) used to encode a high-cardinality
    category as a number a model can split on.
    """
    flag = positive.cast("double")
    overall = df.agg(F.avg(flag)).first()[0] or 0.0
    return df.groupBy(key).agg(
        ((F.sum(flag) + F.lit(weight * overall)) / (F.count(F.lit(1)) + F.lit(weight)))
        .alias(name))


def evaluate_model(predictions: DataFrame, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """One row of scores for comparing classifiers: rows, accuracy, and per-class
    recall averaged over the classes present (macro recall), from one aggregate."""
    per_class = predictions.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(label) == F.col(prediction)).alias("_hit"))
    return per_class.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        (F.sum("_hit") / F.sum("_n")).cast("double").alias("accuracy"),
        F.avg(F.col("_hit") / F.col("_n")).cast("double").alias("macro_recall"))
