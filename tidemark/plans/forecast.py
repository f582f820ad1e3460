"""Forecast of ticket sales for cruises that have not departed yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.booking import BookingValidation


def forecast_sales(cruises: DataFrame, tickets: DataFrame, today: dt.date, typical_weight: float = 0.1) -> DataFrame:
    """Tickets that each upcoming cruise will have sold by its departure, from the sales before ``today``.

    Departed cruises tell which share of sales is made by how many days before departure, and how
    much a typical (median) cruise sells.  A cruise's own sales are scaled up by that share, drawn
    towards the typical cruise: ``typical_weight`` is the share of sales whose evidence the typical
    cruise counts for.  Without departed cruises the forecast is what is sold already.

    Returns cruise_id, departure_date, sold_before, forecast and sold_by_departure, which serves to
    score the forecast and does not enter it.
    """
    now = F.lit(today)
    sold = tickets.where(F.col("cruise_id").isNotNull()).groupBy("cruise_id", "created_at").agg(F.count(F.lit(1)).alias("n"))
    dated = cruises.select("cruise_id", "departure_date").join(sold, "cruise_id", "left") \
        .withColumn("lead", F.datediff("departure_date", "created_at"))
    in_time = F.when(F.col("lead") >= 0, F.col("n"))
    totals = dated.groupBy("cruise_id", "departure_date").agg(
        F.coalesce(F.sum(F.when(F.col("created_at") < now, F.col("n"))), F.lit(0)).alias("sold_before"),
        F.coalesce(F.sum(in_time), F.lit(0)).alias("sold_by_departure"))
    upcoming = totals.where(F.col("departure_date") >= now).withColumn("lead", F.datediff("departure_date", now))
    departed = dated.where(F.col("departure_date") < now)

    # One row per number of days before departure: the sales made earlier than that.
    by_lead = departed.where("lead >= 0").groupBy("lead").agg(F.sum("n").alias("n")).unionByName(
        upcoming.select("lead", F.lit(0).cast("bigint").alias("n")).distinct()).groupBy("lead").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy(F.desc("lead")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("lead")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    curve = by_lead.select("lead", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) / F.nullif(
        F.sum("n").over(everything), F.lit(0))).alias("share"))
    typical = totals.where(F.col("departure_date") < now).agg(F.percentile_approx("sold_by_departure", 0.5)).first()[0]

    expected = (F.lit(typical) * typical_weight + F.col("sold_before")) / (F.col("share") + typical_weight)
    forecast = F.col("sold_before") + F.coalesce((1 - F.col("share")) * expected, F.lit(0.0))
    return upcoming.join(curve, "lead").select(
        "cruise_id", "departure_date", "sold_before", forecast.cast("double").alias("forecast"), "sold_by_departure")


def forecast_cruise_sales(spark: SparkSession, source_dir: str, today: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Forecast the sales of every accepted cruise that departs on ``today`` or later."""
    booking = BookingValidation(spark, source_dir)
    return forecast_sales(booking.accepted("cruise"), booking.accepted("ticket"), today)
