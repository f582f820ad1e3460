"""Revenue reports over the sales star.

Each report first aggregates the fact on the dimension keys it needs (a partial,
map-side combined aggregate that shrinks the fact to at most one row per key
combination) and only then joins the dimensions, so the joins see the small
aggregate rather than every sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import total_before
from tidemark.operators.reports import measure_report
from tidemark.plans.refresh import apply_cruise_changes
from tidemark.plans.star import SalesStar, StarHistory, ensure_star
from tidemark.sources.parquet import read_table


def _totals() -> dict:
    return {"tickets": F.sum("tickets"), "revenue": F.sum("revenue").cast("decimal(20,2)")}


def _per_key(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("tickets"),
                                   F.sum("ticket_revenue").alias("revenue"))


def revenue_by_year_quarter_category_from(star: SalesStar) -> DataFrame:
    fact, cal, cruise = star.table("sales_fact"), star.table("date_dim"), star.table("cruise_dim")
    pre = _per_key(fact, "date_dim_id", "cruise_dim_id")
    j = (pre.join(F.broadcast(cal.select("date_dim_id", "sales_year", "sales_quarter")), "date_dim_id")
         .join(cruise.select("cruise_dim_id", "cruise_category"), "cruise_dim_id"))
    return j.groupBy("sales_year", "sales_quarter", "cruise_category").agg(
        F.sum("tickets").alias("tickets"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def revenue_by_year_quarter_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets and revenue by sale year, quarter and cruise category (as stored)."""
    return revenue_by_year_quarter_category_from(ensure_star(spark, source_dir))


def revenue_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue with subtotals along year > quarter > month > day and a grand total.

    ``level`` counts the rolled-up calendar columns: 0 for days up to 4 for the total.
    """
    star = ensure_star(spark, source_dir)
    fact, cal = star.table("sales_fact"), star.table("date_dim")
    pre = _per_key(fact, "date_dim_id").join(F.broadcast(cal), "date_dim_id")
    levels = ("sales_year", "sales_quarter", "sales_month", "sales_day")
    return measure_report(pre, levels, _totals(), subtotals=True)


def revenue_by_cruise_passenger_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per (cruise, passenger), per cruise, and in total (levels 0, 1, 2)."""
    star = ensure_star(spark, source_dir)
    fact = star.table("sales_fact")
    pre = (_per_key(fact, "cruise_dim_id", "passenger_dim_id")
           .join(star.table("cruise_dim").select("cruise_dim_id", "cruise_id"), "cruise_dim_id")
           .join(star.table("passenger_dim").select("passenger_dim_id", "passenger_id"),
                 "passenger_dim_id"))
    return measure_report(pre, ("cruise_id", "passenger_id"), _totals(), subtotals=True)


def revenue_by_passenger_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets, distinct buyers and revenue per passenger country (as stored)."""
    star = ensure_star(spark, source_dir)
    pre = _per_key(star.table("sales_fact"), "passenger_dim_id").join(
        star.table("passenger_dim").select("passenger_dim_id", "passenger_id", "passenger_country"),
        "passenger_dim_id")
    return pre.groupBy("passenger_country").agg(
        F.sum("tickets").alias("tickets"), F.count_distinct("passenger_id").alias("buyers"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def revenue_by_ship_stars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets, revenue and average price by ship star rating and ticket category."""
    star = ensure_star(spark, source_dir)
    j = (star.table("sales_fact").select("cruise_dim_id", "ticket_dim_id", "ticket_revenue")
         .join(star.table("ticket_dim").select("ticket_dim_id", "ticket_category"), "ticket_dim_id"))
    pre = _per_key(j, "cruise_dim_id", "ticket_category").join(
        star.table("cruise_dim").select("cruise_dim_id", "ship_stars"), "cruise_dim_id")
    out = pre.groupBy("ship_stars", "ticket_category").agg(
        F.sum("tickets").alias("tickets"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    return out.withColumn("avg_price", (F.col("revenue") / F.col("tickets")).cast("double"))


def cruise_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets sold per cruise against its ship's capacity."""
    star = ensure_star(spark, source_dir)
    sold = star.table("sales_fact").groupBy("cruise_dim_id").agg(F.count(F.lit(1)).alias("tickets"))
    j = star.table("cruise_dim").join(sold, "cruise_dim_id", "left")
    tickets = F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint")
    return j.select(
        "cruise_id", "ship_capacity", tickets.alias("tickets"),
        F.when(F.col("ship_capacity") != 0, tickets / F.col("ship_capacity")).cast("double")
        .alias("occupancy"),
        (tickets > F.col("ship_capacity")).alias("overbooked"))


def sales_star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with its calendar, cruise, passenger and ticket attributes."""
    star = ensure_star(spark, source_dir)
    return (star.table("sales_fact").select("fact_id", "ticket_revenue", "date_dim_id",
                                            "cruise_dim_id", "passenger_dim_id", "ticket_dim_id")
            .join(F.broadcast(star.table("date_dim").select(
                "date_dim_id", "sales_year", "sales_quarter", "sales_month")), "date_dim_id")
            .join(star.table("cruise_dim").select("cruise_dim_id", "cruise_category", "ship_stars"),
                  "cruise_dim_id")
            .join(star.table("passenger_dim").select("passenger_dim_id", "passenger_country",
                                                     "passenger_class"), "passenger_dim_id")
            .join(star.table("ticket_dim").select("ticket_dim_id", "ticket_category"),
                  "ticket_dim_id")
            .select("fact_id", "ticket_revenue", "sales_year", "sales_quarter", "sales_month",
                    "cruise_category", "ship_stars", "passenger_country", "passenger_class",
                    "ticket_category"))


def revenue_by_class_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by the class the buyer had on the sale date (passenger history applied)."""
    history = StarHistory(spark, source_dir)
    fact = history.ensure_fact()
    pre = _per_key(fact, "date_dim_id", "passenger_dim_id")
    j = (pre.join(F.broadcast(history.table("date_dim").select("date_dim_id", "sales_year")),
                  "date_dim_id")
         .join(history.table("passenger_dim").select("passenger_dim_id", "passenger_class"),
               "passenger_dim_id"))
    return j.groupBy("sales_year", "passenger_class").agg(
        F.sum("tickets").alias("tickets"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def occupancy_by_ship_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ship and departure month: cruises, seats offered, tickets sold and load factor.

    Tickets are counted per cruise first (one row per cruise), then rolled up to
    the ship and month of departure; ``load_factor`` is tickets / seats as double,
    null when no seats are offered.
    """
    star = ensure_star(spark, source_dir)
    sold = star.table("sales_fact").groupBy("cruise_dim_id").agg(F.count(F.lit(1)).alias("sold"))
    cruises = star.table("cruise_dim").join(sold, "cruise_dim_id", "left")
    out = cruises.groupBy("ship_id", F.year("departure_date").alias("departure_year"),
                          F.month("departure_date").alias("departure_month")).agg(
        F.count(F.lit(1)).alias("cruises"),
        F.sum("ship_capacity").cast("bigint").alias("seats"),
        F.sum(F.coalesce("sold", F.lit(0))).cast("bigint").alias("tickets"))
    return out.withColumn("load_factor", F.when(F.col("seats") > 0,
                                                F.col("tickets") / F.col("seats")).cast("double"))


def revenue_by_country_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets, buyers and revenue by the country the buyer had on the sale date.

    Uses the fact resolved against passenger history, so a passenger who moved is
    counted under the country valid when each ticket was sold.
    """
    history = StarHistory(spark, source_dir)
    pre = _per_key(history.ensure_fact(), "passenger_dim_id").join(
        history.table("passenger_dim").select("passenger_dim_id", "passenger_id",
                                              "passenger_country"), "passenger_dim_id")
    return pre.groupBy("passenger_country").agg(
        F.sum("tickets").alias("tickets"), F.count_distinct("passenger_id").alias("buyers"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def cruise_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per change of a cruise: whether its dates or ship changed, and the tickets sold before that day.

    Tickets are counted per cruise and day first, and only of cruises that changed; the counts
    are then summed up to each change in date order.
    """
    star = ensure_star(spark, source_dir)
    ships = star.booking.accepted("ship")
    history = apply_cruise_changes(star.table("cruise_dim"), read_table(spark, source_dir, "cruise_update"), ships)
    w = Window.partitionBy("cruise_id").orderBy(F.col("date_from").asc_nulls_first())
    moved, before = F.lit(False), {c: F.lag(c).over(w) for c in ("departure_date", "arrival_date", "ship_id")}
    for column in ("departure_date", "arrival_date"):
        moved = moved | ~F.col(column).eqNullSafe(before[column])
    changes = history.select(
        "cruise_id", F.col("date_from").alias("changed_on"), moved.alias("dates_moved"),
        (~F.col("ship_id").eqNullSafe(before["ship_id"])).alias("ship_changed"),
        F.lag("ship_capacity").over(w).alias("capacity_before"), F.col("ship_capacity").alias("capacity_after"),
        F.row_number().over(w).alias("_version")).where("_version > 1").drop("_version")
    sold = (star.accepted_tickets().where(F.col("passenger_id").isNotNull() & F.col("cruise_id").isNotNull())
            .groupBy("cruise_id", "created_at").count())
    counted = total_before(changes, sold, "cruise_id", "changed_on", "created_at", "count", "tickets_sold")
    return counted.withColumn("over_capacity", F.col("tickets_sold") > F.col("capacity_after"))


def sales_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month, the source's ticket rows and amounts against what became of them.

    Every source row was rejected, accepted without a cruise or passenger to assign it to, or
    loaded as a fact.  Each group is summed from its own table, the source included, so a row
    lost or doubled on the way shows as a month whose groups do not add up to the source.
    """
    star = ensure_star(spark, source_dir)
    accepted = star.accepted_tickets()
    groups = {
        "source": read_table(spark, source_dir, "ticket", ["created_at", "ticket_price"]),
        "rejected": star.booking.store.read("ticket_rejected"),
        "unassigned": accepted.where(F.col("cruise_id").isNull() | F.col("passenger_id").isNull()),
        "fact": star.table("sales_fact").withColumnsRenamed({"sales_date": "created_at", "ticket_revenue": "ticket_price"}),
    }
    amount = {name: f"{name}_{'revenue' if name == 'fact' else 'amount'}" for name in groups}
    months = None
    for name, rows in groups.items():
        part = rows.groupBy(F.trunc("created_at", "month").alias("sales_month")).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), F.sum("ticket_price").cast("decimal(22,2)").alias(amount[name]))
        months = part if months is None else months.unionByName(part, allowMissingColumns=True)
    return months.groupBy("sales_month").agg(*[
        F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)
        for name in groups for column, kind in ((f"{name}_rows", "bigint"), (amount[name], "decimal(22,2)"))])
