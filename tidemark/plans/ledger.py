"""A ledger of ticket revenue: sales and later price changes, booked when they take effect.

Entries are never changed.  A run compares what the ticket history calls for with what the
ledger holds and posts the difference, so a run that is repeated, or stopped halfway and run
again, books nothing twice, and a change that is reported late corrects the entries after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.star import HISTORY_SOURCES, ticket_history_apply
from tidemark.session import stable_dir
from tidemark.sources.parquet import input_fingerprint
from tidemark.sources.store import TableStore

KINDS = ("sales", "increases", "reductions", "refunds")
_ENTRY = ("ticket_id", "booked_on", "kind")


def due_bookings(history: DataFrame) -> DataFrame:
    """What each ticket version books: the first its price as a sale, later ones the change in price.

    Versions of a ticket are taken in order of ``date_from`` (an open start first).  A fall to
    price 0 is a refund; an unchanged price books nothing.
    """
    versions = Window.partitionBy("ticket_id").orderBy(F.col("date_from").asc_nulls_first())
    steps = history.select("ticket_id", "ticket_price", "date_from", "created_at",
                           F.lag("ticket_price").over(versions).alias("before"))
    change = F.col("ticket_price") - F.col("before")
    kind = (F.when(F.col("before").isNull(), "sales").when(change > 0, "increases")
            .when((change < 0) & (F.col("ticket_price") == 0), "refunds").when(change < 0, "reductions"))
    return steps.select("ticket_id", F.when(F.col("before").isNull(), F.col("created_at")).otherwise(F.col("date_from"))
                        .alias("booked_on"), kind.alias("kind"),
                        F.coalesce(change, "ticket_price").cast("decimal(12,2)").alias("amount")).where("kind IS NOT NULL")


def post_bookings(store: TableStore, history: DataFrame, name: str = "ledger") -> DataFrame:
    """Post to the ledger what ``history`` books and the ledger does not hold yet; returns the ledger.

    An entry has ticket_id, booked_on, kind, amount and ``entries``: 1, or -1 when it takes back
    a booking that the history no longer calls for.
    """
    due = due_bookings(history).withColumn("entries", F.lit(1).cast("bigint"))
    if store.exists(name):
        booked = store.read(name).withColumns({"amount": -F.col("amount"), "entries": -F.col("entries")})
        due = due.unionByName(booked).groupBy(*_ENTRY).agg(
            F.sum("amount").cast("decimal(12,2)").alias("amount"), F.sum("entries").alias("entries")) \
            .where((F.col("amount") != 0) | (F.col("entries") != 0))
    return store.append(due, name)


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Booked amounts per month and kind, and their sum; months whose bookings were all taken back are left out."""
    months = ledger.groupBy(F.trunc("booked_on", "month").alias("month")).agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast("decimal(22,2)").alias(kind)
          for kind in KINDS], F.sum("amount").cast("decimal(22,2)").alias("net"), F.sum("entries").alias("entries"))
    return months.where("entries > 0").drop("entries")


def revenue_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Book the ticket history of this input in its ledger and return the ledger's monthly totals."""
    store = TableStore(spark, stable_dir(spark, "ledger", *input_fingerprint(spark, source_dir, HISTORY_SOURCES)))
    return monthly_totals(post_bookings(store, ticket_history_apply(spark, source_dir)))
