"""The sales star: calendar, cruise, passenger and ticket dimensions and the sales fact.

Dimensions are loaded from the accepted booking rows (see ``tidemark.plans.booking``),
with surrogate keys numbered in natural-key order.  History batches add versions to
the passenger and ticket dimensions; the fact resolves each ticket to the versions
valid on its sale date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality as q
from tidemark.operators.calendar import date_dimension
from tidemark.operators.history import detect_changes, latest_per_day, scd2_apply
from tidemark.operators.joins import lookup_as_of, lookup_current
from tidemark.operators.keys import surrogate_keys
from tidemark.plans.booking import BookingValidation
from tidemark.schemas import MONEY, PASSENGER, TICKET
from tidemark.session import new_run_dir, stable_dir
from tidemark.sources.parquet import input_fingerprint, read_table
from tidemark.sources.store import TableStore, materialize

CRUISE_ATTRS = ("cruise_name", "cruise_category", "departure_date", "arrival_date",
                "ship_id", "ship_capacity", "ship_stars")
PASSENGER_ATTRS = ("passenger_name", "passenger_surname", "passenger_country",
                   "passenger_age", "passenger_gender", "passenger_class")
TICKET_ATTRS = ("ticket_price", "ticket_category")
FACT_COLUMNS = ("fact_id", "ticket_id", "sales_date", "date_dim_id", "cruise_dim_id",
                "passenger_dim_id", "ticket_dim_id", "ticket_revenue")


def _open_version(df: DataFrame) -> DataFrame:
    return (df.withColumn("date_from", F.lit(None).cast("date"))
            .withColumn("date_to", F.lit(None).cast("date")))


# ---------------------------------------------------------------- dimension builders

def cruise_dimension(cruises: DataFrame, ships: DataFrame, after: int = 0) -> DataFrame:
    """Accepted cruises with their ship's capacity and stars; one open version each."""
    rows = cruises.join(ships.select("ship_id", "ship_capacity", "ship_stars"), "ship_id")
    keyed = surrogate_keys(_open_version(rows), "cruise_dim_id", ["cruise_id"], after=after)
    return keyed.select("cruise_dim_id", "cruise_id", "date_from", "date_to", *CRUISE_ATTRS)


def passenger_dimension(passengers: DataFrame, after: int = 0) -> DataFrame:
    """Accepted passengers, values exactly as accepted; one open version each."""
    keyed = surrogate_keys(_open_version(passengers), "passenger_dim_id", ["passenger_id"], after=after)
    return keyed.select("passenger_dim_id", "passenger_id", "date_from", "date_to",
                        *PASSENGER_ATTRS)


def ticket_dimension(tickets: DataFrame, after: int = 0) -> DataFrame:
    """Accepted tickets that name both their cruise and passenger; one open version each."""
    rows = tickets.where(F.col("cruise_id").isNotNull() & F.col("passenger_id").isNotNull())
    rows = _open_version(rows).withColumn("ticket_price", F.col("ticket_price").cast(MONEY))
    keyed = surrogate_keys(rows, "ticket_dim_id", ["ticket_id"], after=after)
    return keyed.select("ticket_dim_id", "ticket_id", "cruise_id", "passenger_id",
                        "date_from", "date_to", "ticket_category", "ticket_price", "created_at")


def sales_calendar(spark: SparkSession, tickets: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest sale date of the accepted tickets."""
    lo, hi = tickets.agg(F.min("created_at"), F.max("created_at")).first()
    if lo is None:
        lo = hi = dt.date(1970, 1, 1)
    return date_dimension(spark, lo, hi)


def fact_rows(tickets: DataFrame, calendar: DataFrame, cruise_dim: DataFrame,
              passenger_dim: DataFrame, ticket_dim: DataFrame | None,
              keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Resolve each ticket to the dimension versions valid on its sale date.

    Returns (resolved rows without fact_id, tickets lacking a valid version with
    the reason).  The calendar is broadcast: its size is the number of days in the
    sales span.  The other dimensions are joined on their natural key with the
    validity range as a residual condition.  When ``ticket_dim`` is None the
    tickets already are ticket-dimension rows (an initial load, one version per
    ticket), so they carry their own key and price and no self-join is needed.
    ``keep`` names further ticket columns to pass on.
    """
    if ticket_dim is None:
        t = tickets.select(*keep, "ticket_id", "cruise_id", "passenger_id",
                           F.col("created_at").alias("sales_date"), "ticket_dim_id",
                           F.col("ticket_price").alias("ticket_revenue"))
    else:
        t = tickets.select(*keep, "ticket_id", "cruise_id", "passenger_id",
                           F.col("created_at").alias("sales_date"))
    t = lookup_as_of(t, cruise_dim, "cruise_id", "sales_date", ["cruise_dim_id"])
    t = lookup_as_of(t, passenger_dim, "passenger_id", "sales_date", ["passenger_dim_id"])
    if ticket_dim is not None:
        t = lookup_as_of(t, ticket_dim.select("ticket_id", "date_from", "date_to", "ticket_dim_id",
                                              F.col("ticket_price").alias("ticket_revenue")),
                         "ticket_id", "sales_date", ["ticket_dim_id", "ticket_revenue"])
    t = t.join(F.broadcast(calendar.select("date_dim_id", F.col("sales_date"))),
               "sales_date", "left")
    reason = F.array_compact(F.array(
        F.when(F.col("cruise_dim_id").isNull(), F.lit("no_valid_version:cruise")),
        F.when(F.col("passenger_dim_id").isNull(), F.lit("no_valid_version:passenger")),
        F.when(F.col("ticket_dim_id").isNull(), F.lit("no_valid_version:ticket")),
        F.when(F.col("date_dim_id").isNull(), F.lit("no_valid_version:date"))))
    # stored once, so that writing both outputs does not join twice
    spark = tickets.sparkSession
    t = materialize(spark, t.withColumn("reasons", reason), new_run_dir(spark, "sale_versions"))
    resolved = t.where(F.size("reasons") == 0).drop("reasons", "cruise_id", "passenger_id")
    unresolved = t.where(F.size("reasons") > 0).select("ticket_id", "sales_date", "reasons")
    return resolved, unresolved


def missing_references(tickets: DataFrame) -> DataFrame:
    """Tickets that name no cruise or no passenger, with the reasons."""
    return tickets.where(F.col("cruise_id").isNull() | F.col("passenger_id").isNull()).select(
        "ticket_id", F.col("created_at").alias("sales_date"),
        F.array_compact(F.array(
            F.when(F.col("cruise_id").isNull(), F.lit("not_null:cruise_id")),
            F.when(F.col("passenger_id").isNull(), F.lit("not_null:passenger_id")))).alias("reasons"))


def number_facts(resolved: DataFrame, after: int = 0) -> DataFrame:
    keyed = surrogate_keys(resolved, "fact_id", ["ticket_id"], after=after)
    return keyed.select(F.col("fact_id").cast("bigint"), "ticket_id", "sales_date",
                        F.col("date_dim_id").cast("int"), "cruise_dim_id", "passenger_dim_id",
                        "ticket_dim_id", F.col("ticket_revenue").cast(MONEY))


# ---------------------------------------------------------------- the star

class SalesStar:
    """Builds and writes the star for one source folder into a table store."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None,
                 tickets: DataFrame | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.booking = BookingValidation(spark, source_dir)
        self.store = store or TableStore(spark, new_run_dir(spark, "star"))
        self._tickets = tickets

    def accepted_tickets(self) -> DataFrame:
        """Accepted tickets: the booking load's table, or the given rows written once."""
        if self._tickets is None:
            return self.booking.accepted("ticket")
        if not self.store.exists("accepted_ticket"):
            self.store.write(self._tickets, "accepted_ticket")
        return self.store.read("accepted_ticket")

    def build(self) -> DataFrame:
        """Write calendar, the three dimensions, the fact and the tickets left out of it.

        The dimensions do not depend on each other, so their jobs are submitted
        together from a small thread pool; the fact follows once all are written.
        """
        from concurrent.futures import ThreadPoolExecutor

        spark, store, booking = self.spark, self.store, self.booking
        tickets = self.accepted_tickets()
        builders = {
            "date_dim": lambda: sales_calendar(spark, tickets),
            "cruise_dim": lambda: cruise_dimension(booking.accepted("cruise"),
                                                   booking.accepted("ship")),
            "passenger_dim": lambda: passenger_dimension(booking.accepted("passenger")),
            "ticket_dim": lambda: ticket_dimension(tickets),
        }
        with ThreadPoolExecutor(max_workers=len(builders)) as pool:
            done = dict(zip(builders, pool.map(lambda n: store.write(builders[n](), n), builders)))
        calendar, cruise_dim = done["date_dim"], done["cruise_dim"]
        passenger_dim, ticket_dim = done["passenger_dim"], done["ticket_dim"]
        resolved, unresolved = fact_rows(ticket_dim, calendar, cruise_dim, passenger_dim, None)
        store.write(missing_references(tickets).unionByName(unresolved), "fact_rejected")
        return store.write(number_facts(resolved), "sales_fact")

    def table(self, name: str) -> DataFrame:
        if name == "accepted_ticket":
            return self.accepted_tickets()
        return self.store.read(name)


STAR_SOURCES = ("ship", "cruise", "passenger", "ticket")
HISTORY_SOURCES = (*STAR_SOURCES, "passenger_update", "ticket_update")


def star_store(spark: SparkSession, source_dir: str) -> TableStore:
    """Where the star built from this exact input lives."""
    return TableStore(spark, stable_dir(spark, "star",
                                        *input_fingerprint(spark, source_dir, STAR_SOURCES)))


def ensure_star(spark: SparkSession, source_dir: str) -> SalesStar:
    """The star for this input: reused when already loaded, built otherwise.

    Reports read the star the load job wrote instead of rebuilding it.
    """
    star = SalesStar(spark, source_dir, star_store(spark, source_dir))
    if not star.store.exists("sales_fact"):
        star.build()
    return star


def build_sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load of the star from the validated booking source; returns the fact.

    The tables live in a folder derived from the input files; a rerun writes new
    snapshots with the same content.
    """
    star = SalesStar(spark, source_dir, star_store(spark, source_dir))
    star.build()
    return star.table("sales_fact").select(*FACT_COLUMNS)


def cruise_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the cruise dimension, written and read back."""
    b = BookingValidation(spark, source_dir)
    store = TableStore(spark, new_run_dir(spark, "cruise_dim"))
    return store.write(cruise_dimension(b.accepted("cruise"), b.accepted("ship")), "cruise_dim")


def passenger_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the passenger dimension, written and read back."""
    b = BookingValidation(spark, source_dir)
    store = TableStore(spark, new_run_dir(spark, "passenger_dim"))
    return store.write(passenger_dimension(b.accepted("passenger")), "passenger_dim")


def ticket_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the ticket dimension, written and read back."""
    b = BookingValidation(spark, source_dir)
    store = TableStore(spark, new_run_dir(spark, "ticket_dim"))
    return store.write(ticket_dimension(b.accepted("ticket")), "ticket_dim")


# ---------------------------------------------------------------- history

def _passenger_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = [c for c, _ in PASSENGER.columns] + ["effective_date", "changed_at"]
    return read_table(spark, source_dir, "passenger_update", cols)


def valid_passenger_changes(batch: DataFrame) -> DataFrame:
    """Drop change rows breaking a passenger row rule; keep the latest per key and day."""
    checked = q.with_violations(batch, q.row_rules(PASSENGER))
    ok = checked.where(F.size(q.VIOLATIONS) == 0).drop(q.VIOLATIONS)
    return latest_per_day(ok, "passenger_id", "effective_date",
                          ["changed_at", *PASSENGER_ATTRS])


def valid_ticket_changes(batch: DataFrame, ticket_dim: DataFrame) -> DataFrame:
    """Keep changes to known tickets with a fitting price and a valid category."""
    known = ticket_dim.select("ticket_id").distinct()
    ok = (batch.join(known, "ticket_id", "left_semi")
          .where(F.col("ticket_price").isNotNull()
                 & (F.abs(F.col("ticket_price")) < F.lit(10 ** 8))
                 & F.col("ticket_category").isin(*TICKET.domains["ticket_category"])))
    ok = ok.withColumn("ticket_price", F.col("ticket_price").cast(MONEY))
    return latest_per_day(ok.select("ticket_id", "effective_date", "changed_at", *TICKET_ATTRS),
                          "ticket_id", "effective_date", ["changed_at", *TICKET_ATTRS])


def apply_passenger_history(dim: DataFrame, batch: DataFrame) -> DataFrame:
    return scd2_apply(dim, valid_passenger_changes(batch), key="passenger_id",
                      dim_id="passenger_dim_id", tracked=PASSENGER_ATTRS)


def apply_ticket_history(dim: DataFrame, batch: DataFrame) -> DataFrame:
    return scd2_apply(dim, valid_ticket_changes(batch, dim), key="ticket_id",
                      dim_id="ticket_dim_id", tracked=TICKET_ATTRS,
                      carry=("cruise_id", "passenger_id", "created_at"), allow_new_keys=False)


def apply_cruise_history(dim: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply cruise changes (all cruise and ship attributes tracked)."""
    changes = latest_per_day(batch.select("cruise_id", "effective_date", *CRUISE_ATTRS),
                             "cruise_id", "effective_date", list(CRUISE_ATTRS))
    return scd2_apply(dim, changes, key="cruise_id", dim_id="cruise_dim_id",
                      tracked=CRUISE_ATTRS)


class StarHistory:
    """The star after the passenger and ticket change batches have been applied.

    Starts from the initial star (reused when already loaded) and writes the
    versioned dimensions and the resolved fact to a store of its own, so the
    initial star is never rewritten.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.base = ensure_star(spark, source_dir)
        self.store = TableStore(spark, stable_dir(
            spark, "history", *input_fingerprint(spark, source_dir, HISTORY_SOURCES)))

    def apply(self) -> None:
        """Apply both change batches to the initial dimensions (always recomputed).

        The two histories are independent and are computed side by side.
        """
        from concurrent.futures import ThreadPoolExecutor

        s, base = self.spark, self.base
        ticket_batch = read_table(s, self.source_dir, "ticket_update",
                                  ["ticket_id", "ticket_price", "ticket_category",
                                   "effective_date", "changed_at"])
        jobs = {
            "passenger_dim": lambda: apply_passenger_history(
                base.table("passenger_dim"), _passenger_batch(s, self.source_dir)),
            "ticket_dim": lambda: apply_ticket_history(base.table("ticket_dim"), ticket_batch),
        }
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(pool.map(lambda n: self.store.write(jobs[n](), n), jobs))

    def table(self, name: str) -> DataFrame:
        if name in ("passenger_dim", "ticket_dim", "sales_fact", "fact_rejected"):
            return self.store.read(name)
        if name == "accepted_ticket":
            return self.base.accepted_tickets()
        return self.base.table(name)

    def load_fact(self) -> DataFrame:
        """Apply the histories, then resolve every accepted ticket with both references."""
        self.apply()
        tickets = self.base.accepted_tickets().where(
            F.col("cruise_id").isNotNull() & F.col("passenger_id").isNotNull())
        resolved, unresolved = fact_rows(tickets, self.table("date_dim"), self.table("cruise_dim"),
                                         self.table("passenger_dim"), self.table("ticket_dim"))
        self.store.write(unresolved, "fact_rejected")
        return self.store.write(number_facts(resolved), "sales_fact")

    def ensure_fact(self) -> DataFrame:
        """The resolved fact, reused when this input was already loaded."""
        if self.store.exists("sales_fact"):
            return self.store.read("sales_fact")
        return self.load_fact()


def passenger_history_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """The passenger dimension after applying the passenger change batch: every version.

    Starts from the star's first load of the dimension (built once per input) and
    writes the history as a new snapshot elsewhere, so the table being read is never
    overwritten.
    """
    dim = ensure_star(spark, source_dir).table("passenger_dim")
    store = TableStore(spark, new_run_dir(spark, "passenger_history"))
    return store.write(apply_passenger_history(dim, _passenger_batch(spark, source_dir)),
                       "passenger_dim")


def ticket_history_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ticket dimension after applying the ticket change batch: every version."""
    dim = ensure_star(spark, source_dir).table("ticket_dim")
    store = TableStore(spark, new_run_dir(spark, "ticket_history"))
    batch = read_table(spark, source_dir, "ticket_update",
                       ["ticket_id", "ticket_price", "ticket_category", "effective_date",
                        "changed_at"])
    return store.write(apply_ticket_history(dim, batch), "ticket_dim")


def sales_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact resolved against the versions valid on each sale date."""
    return StarHistory(spark, source_dir).load_fact().select(*FACT_COLUMNS)


def passenger_change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each passenger change row new, changed or unchanged against the stored version."""
    dim = passenger_dimension_load(spark, source_dir)
    batch = _passenger_batch(spark, source_dir)
    out = detect_changes(batch, dim, "passenger_id", "passenger_dim_id", PASSENGER_ATTRS)
    return out.select("passenger_id", "effective_date", "changed_at",
                      F.col("exists").alias("passenger_exists"),
                      F.col("stored_id").alias("passenger_dim_id"), "for_update")


def passenger_lookup_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair each passenger change row with the stored open version of that passenger."""
    dim = passenger_dimension_load(spark, source_dir).withColumnRenamed(
        "passenger_class", "stored_class")
    batch = _passenger_batch(spark, source_dir).select(
        "passenger_id", "changed_at", F.col("passenger_class").alias("new_class"))
    return lookup_current(batch, dim, "passenger_id", ["passenger_dim_id", "stored_class"]) \
        .select("passenger_id", "changed_at", "new_class", "passenger_dim_id", "stored_class")


def passenger_version_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each ticket row, the buyer's passenger version valid on the sale date."""
    history = passenger_history_apply(spark, source_dir)
    tickets = read_table(spark, source_dir, "ticket",
                         ["ticket_id", "passenger_id", "created_at"]).where(
        F.col("passenger_id").isNotNull() & F.col("created_at").isNotNull())
    return lookup_as_of(tickets, history, "passenger_id", "created_at",
                        ["passenger_dim_id", "passenger_class"])


def passenger_dimension_as_of(spark: SparkSession, source_dir: str,
                              day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """The passenger dimension as it stood on ``day``."""
    from tidemark.operators.joins import valid_on

    history = passenger_history_apply(spark, source_dir)
    return history.where(valid_on(F.col("date_from"), F.col("date_to"), F.lit(day))).select(
        "passenger_id", "passenger_dim_id", "passenger_country", "passenger_age",
        "passenger_class")


# ---------------------------------------------------------------- incremental fact

def _largest(table: DataFrame, key: str) -> int:
    return int(table.agg(F.max(key)).first()[0] or 0)


def _add_new_keys(store: TableStore, name: str, key: str, rows: DataFrame, build) -> DataFrame:
    """Append versions for the rows whose ``key`` dimension ``name`` lacks; returns all of it."""
    dim = store.read(name)
    unknown = rows.join(dim.select(key), key, "left_anti")
    return store.append(build(unknown, after=_largest(dim, f"{name}_id")), name)


def _extend_calendar(store: TableStore, tickets: DataFrame) -> DataFrame:
    """Append the days by which the tickets' sale dates exceed the calendar at either end."""
    calendar = store.read("date_dim")
    first, last, first_key = calendar.agg(
        F.min("sales_date"), F.max("sales_date"), F.min("date_dim_id")).first()
    earliest, latest = tickets.agg(F.min("created_at"), F.max("created_at")).first()
    if earliest is None or (first <= earliest and latest <= last):
        return calendar
    days = date_dimension(store.spark, min(first, earliest), max(last, latest),
                          day_one=first - dt.timedelta(days=first_key - 1))
    return store.append(days.where(~F.col("sales_date").between(first, last)), "date_dim")


def incremental_fact_load(star: SalesStar, tickets: DataFrame) -> DataFrame:
    """Append fact rows for accepted tickets not yet in the fact; returns the whole fact.

    Cruises, passengers and tickets that their dimensions lack are added first, and the
    calendar grows to cover all sale dates; stored keys never change.  New fact ids follow
    the largest existing one in ticket_id order.  Each step only adds what is missing, so a
    repeated run appends nothing and a run after one that stopped halfway completes it.
    Tickets that cannot be resolved are kept with their reasons in ``fact_unresolved`` and
    tried again by the next run.
    """
    store, booking = star.store, star.booking
    ships = booking.accepted("ship")
    cruise_dim = _add_new_keys(store, "cruise_dim", "cruise_id", booking.accepted("cruise"),
                               lambda rows, after: cruise_dimension(rows, ships, after))
    passenger_dim = _add_new_keys(store, "passenger_dim", "passenger_id", booking.accepted("passenger"),
                                  passenger_dimension)
    ticket_dim = _add_new_keys(store, "ticket_dim", "ticket_id", tickets, ticket_dimension)
    calendar = _extend_calendar(store, tickets)
    fact = store.read("sales_fact")
    waiting = tickets.join(fact.select("ticket_id"), "ticket_id", "left_anti")
    complete = waiting.where(F.col("cruise_id").isNotNull() & F.col("passenger_id").isNotNull())
    resolved, unresolved = fact_rows(complete, calendar, cruise_dim, passenger_dim, ticket_dim)
    store.write(missing_references(waiting).unionByName(unresolved), "fact_unresolved")
    return store.append(number_facts(resolved, after=_largest(fact, "fact_id")), "sales_fact")


# ---------------------------------------------------------------- building blocks on raw tables

def ticket_keys(spark: SparkSession, source_dir: str, after: int = 1000) -> DataFrame:
    """Each distinct ticket id with the next key after ``after``, in id order."""
    ids = read_table(spark, source_dir, "ticket", ["ticket_id"]).where(
        F.col("ticket_id").isNotNull()).distinct()
    return surrogate_keys(ids, "ticket_key", ["ticket_id"], after=after).select(
        "ticket_id", "ticket_key")


def sale_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month, day and quarter of each distinct ticket sale date."""
    from tidemark.operators.calendar import date_parts

    days = read_table(spark, source_dir, "ticket", ["created_at"]).where(
        F.col("created_at").isNotNull()).distinct().withColumnRenamed("created_at", "sales_date")
    return date_parts(days, "sales_date").select(
        "sales_date", "sales_year", "sales_month", "sales_day", "sales_quarter")


def cruise_ship_denormalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cruise row with its ship's capacity and stars (unknown ships left out)."""
    from tidemark.operators.joins import denormalize

    cruises = read_table(spark, source_dir, "cruise",
                         ["cruise_id", "cruise_name", "cruise_category", "departure_date",
                          "arrival_date", "ship_id"])
    ships = read_table(spark, source_dir, "ship", ["ship_id", "ship_capacity", "ship_stars"])
    return denormalize(cruises, ships, "ship_id", ["ship_capacity", "ship_stars"]).select(
        "cruise_id", "cruise_name", "cruise_category", "departure_date", "arrival_date",
        "ship_id", "ship_capacity", "ship_stars")


def version_changes(history: DataFrame, key: str, tracked) -> DataFrame:
    """How often each tracked attribute differs between consecutive versions of a key.

    Versions of a key are ordered by ``date_from`` (an open start first); each
    version after the first is compared null-safely with the one before it.  The
    window partitions by key, and a key has one version per distinct change date.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(F.col("date_from").asc_nulls_first())
    flags = F.array(*[F.struct(F.lit(c).alias("attribute"),
                               (~F.col(c).eqNullSafe(F.lag(c).over(w))).alias("changed"))
                      for c in tracked])
    steps = history.select(F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
                           flags.alias("_flags"))
    return (steps.where("_has_prev").select(F.inline("_flags"))
            .groupBy("attribute").agg(F.count_if("changed").cast("bigint").alias("changes")))


def passenger_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per passenger attribute, how many new versions the change batch opened with it changed."""
    return version_changes(passenger_history_apply(spark, source_dir), "passenger_id",
                           PASSENGER_ATTRS)


def price_moves(history: DataFrame) -> DataFrame:
    """Per ticket category of the new version: price rises, cuts and refunds to zero.

    Each ticket version after the first is compared with the one before it (by
    ``date_from``); versions whose price did not change are not counted.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("ticket_id").orderBy(F.col("date_from").asc_nulls_first())
    steps = history.select("ticket_category", "ticket_price",
                           F.lag("ticket_price").over(w).alias("_before"))
    moved = steps.where(F.col("_before").isNotNull() & (F.col("ticket_price") != F.col("_before")))
    return moved.groupBy("ticket_category").agg(
        F.count_if(F.col("ticket_price") > F.col("_before")).cast("bigint").alias("rises"),
        F.count_if((F.col("ticket_price") < F.col("_before")) & (F.col("ticket_price") != 0))
        .cast("bigint").alias("cuts"),
        F.count_if(F.col("ticket_price") == 0).cast("bigint").alias("refunds"))


def ticket_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price rises, cuts and refunds opened by the ticket change batch, per category."""
    return price_moves(ticket_history_apply(spark, source_dir))
