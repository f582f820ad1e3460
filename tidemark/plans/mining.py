"""Clustering of pond conditions and classification of tickets and page-event editors."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import mining as mn
from tidemark.operators.readings import WATER_MEASURES
from tidemark.plans.booking import BookingValidation
from tidemark.plans.page_events import flatten_page_event
from tidemark.plans.ponds import parse_pond_line
from tidemark.session import new_run_dir
from tidemark.sources.store import materialize

#: Held-out rows: ids whose remainder by this number is zero form the test set.
TEST_EVERY = 5
#: Numbers of clusters to choose from.
CLUSTERS = range(2, 7)


def pond_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings with all five water measures present and none NaN."""
    r = parse_pond_line(spark, source_dir)
    cond = F.lit(True)
    for m in WATER_MEASURES:
        cond = cond & F.col(m).isNotNull() & ~F.isnan(m)
    return r.where(cond).select("line_id", "pond_id", *WATER_MEASURES)


@contextlib.contextmanager
def _pond_points(spark: SparkSession, source_dir: str) -> Iterator[tuple[DataFrame, list[mn.Clustering]]]:
    """The standardised features, parsed once, and their clustering for each number of clusters."""
    stored = materialize(spark, pond_features(spark, source_dir), new_run_dir(spark, "pond_features"))
    points = mn.standardised(mn.balanced(stored), WATER_MEASURES).persist()
    try:
        yield points, mn.fit_clusterings(points, CLUSTERS)
    finally:
        points.unpersist()


def cluster_pond_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water-quality cluster of every complete reading, in as many clusters as separate them best."""
    with _pond_points(spark, source_dir) as (points, fitted):
        clustered = mn.best_clustering(fitted).model.transform(points)
    return clustered.select("line_id", "pond_id", F.col("cluster").cast("int"))


def clustering_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silhouette and cost of the pond clustering for each number of clusters."""
    with _pond_points(spark, source_dir) as (_, fitted):
        rows = [(c.k, c.silhouette, c.cost) for c in fitted]
    return spark.createDataFrame(rows, "k int, silhouette double, cost double")


def ticket_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted tickets with cruise length, ship stars and passenger class."""
    b = BookingValidation(spark, source_dir)
    cruises = b.accepted("cruise").join(b.accepted("ship").select("ship_id", "ship_stars"), "ship_id")
    t = (b.accepted("ticket")
         .join(cruises.select("cruise_id", F.datediff("arrival_date", "departure_date")
                              .alias("cruise_days"), "ship_stars"), "cruise_id")
         .join(b.accepted("passenger").select("passenger_id", "passenger_class"), "passenger_id"))
    return t.select("ticket_id", F.col("ticket_price").cast("double").alias("ticket_price"),
                    "cruise_days", "ship_stars", "passenger_class",
                    F.col("ticket_category").alias("label"))


def classify_ticket_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted ticket category for each held-out ticket."""
    data = materialize(spark, ticket_examples(spark, source_dir), new_run_dir(spark, "ticket_examples"))
    test = data.where(F.col("ticket_id") % TEST_EVERY == 0)
    train = data.where(F.col("ticket_id") % TEST_EVERY != 0)
    pred = mn.classify_rows(train, test, ["ticket_price", "cruise_days", "ship_stars"],
                            ["passenger_class"], "label")
    return pred.select("ticket_id", "label", "prediction")


def classifier_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of (true category, predicted category) over the held-out tickets."""
    return mn.confusion_counts(classify_ticket_category(spark, source_dir))


def editor_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat page events with a known bot flag and their title, comment and time features."""
    flat = flatten_page_event(spark, source_dir).where(F.col("user_is_bot").isNotNull())
    return flat.select(
        "line_id",
        F.coalesce(F.char_length("page_title"), F.lit(0)).cast("double").alias("title_length"),
        F.coalesce(F.col("page_title").rlike("[0-9]"), F.lit(False)).cast("double").alias("title_digit"),
        F.col("comment").cast("double").alias("comment"),
        F.coalesce("domain", F.lit("")).alias("domain"),
        F.coalesce(F.hour("timestamp"), F.lit(-1)).cast("double").alias("hour"),
        F.col("user_is_bot").cast("string").alias("label"))


def classify_bot_editors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted bot flag of each held-out page event.

    The domain has too many values to split on directly, so it enters the model as
    its smoothed bot rate among the training events (learned from training rows only).
    """
    data = materialize(spark, editor_examples(spark, source_dir), new_run_dir(spark, "editor_examples"))
    test = data.where(F.col("line_id") % TEST_EVERY == 0)
    train = data.where(F.col("line_id") % TEST_EVERY != 0)
    rate = mn.smoothed_rate(train, "domain", F.col("label") == "true", "domain_bot_rate")
    prior = train.agg(F.avg((F.col("label") == "true").cast("double"))).first()[0] or 0.0
    train = train.join(rate, "domain", "left").fillna({"domain_bot_rate": prior})
    test = test.join(rate, "domain", "left").fillna({"domain_bot_rate": prior})
    pred = mn.classify_rows(train, test,
                            ["title_length", "title_digit", "comment", "hour", "domain_bot_rate"],
                            [], "label")
    return pred.select("line_id", (F.col("label") == "true").alias("label"),
                       (F.col("prediction") == "true").alias("prediction"))
