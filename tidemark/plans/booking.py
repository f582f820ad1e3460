"""Validate the eight booking source tables and load the accepted rows.

Parents are validated before children, so a reference is only valid when it
points at an *accepted* parent row.  Every input row appears in the validation
result, marked ``accepted`` or rejected with the sorted list of rules it broke.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality as q
from tidemark.schemas import CONTRACTS, TableContract
from tidemark.session import stable_dir
from tidemark.sources.parquet import POSITION, input_fingerprint, read_table
from tidemark.sources.store import TableStore


def validate_rows(df: DataFrame, contract: TableContract,
                  parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Mark each row of ``df`` accepted or rejected under ``contract``.

    ``df`` must carry the stored-position column; ``parents`` maps each reference
    column to the accepted rows of its parent table.
    """
    out = q.with_violations(df, q.row_rules(contract))
    for col, parent_df in (parents or {}).items():
        out = q.check_foreign_key(out, col, parent_df)
    out = q.check_primary_key(out, contract.key, POSITION)
    return q.mark_accepted(out)


def booking_store(spark: SparkSession, source_dir: str) -> TableStore:
    """Where the accepted and rejected booking tables loaded from this input live."""
    files = input_fingerprint(spark, source_dir, list(CONTRACTS))
    return TableStore(spark, stable_dir(spark, "booking", *files))


def _source(spark: SparkSession, source_dir: str, contract: TableContract) -> DataFrame:
    return q.conform(read_table(spark, source_dir, contract.name, contract.column_names,
                                with_position=True), contract)


def _write_verdicts(store: TableStore, rows: DataFrame, contract: TableContract,
                    concurrent: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows in business types and rejected rows with their violations."""
    from concurrent.futures import ThreadPoolExecutor

    types = contract.business_types()
    good = rows.where(F.col(q.ACCEPTED)).select(
        *[F.col(c).cast(types[c]).alias(c) for c in contract.column_names])
    bad = rows.where(~F.col(q.ACCEPTED)).select(*contract.column_names, q.VIOLATIONS)
    jobs = [(good, contract.name), (bad, f"{contract.name}_rejected")]
    if not concurrent:
        return tuple(store.write(df, name) for df, name in jobs)
    with ThreadPoolExecutor(max_workers=2) as pool:
        return tuple(pool.map(lambda job: store.write(*job), jobs))


def table_load(df: DataFrame, contract: TableContract, store: TableStore,
               parents: dict[str, DataFrame] | None = None,
               position: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Check any DataFrame against a table contract and write accepted and rejected rows.

    Columns are taken by name (the input's column order does not matter) and cast
    to the contract's source types.  ``position`` names a column giving the stored
    order for the first-row-wins key rule.  Without it each row gets a generated
    position, written once so both outputs see the same one; the first row of a
    repeated key is then arbitrary, which matters only when the copies differ.
    Returns (accepted rows in business types, rejected rows with violations).
    """
    from tidemark.session import new_run_dir
    from tidemark.sources.store import materialize

    rows = q.conform(df, contract)
    if position is None:
        spark = df.sparkSession
        rows = materialize(spark, rows.withColumn(POSITION, F.monotonically_increasing_id()),
                           new_run_dir(spark, "table_load"))
    elif position != POSITION:
        rows = rows.withColumnRenamed(position, POSITION)
    return _write_verdicts(store, validate_rows(rows, contract, parents), contract)


class BookingValidation:
    """Validates the booking tables of one source folder, parents first.

    ``report`` is a lazy plan over the source table.  ``accepted`` reads the
    written accepted table, loading it (and its parents) the first time; later
    jobs over the same input reuse it instead of re-validating.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._store = store

    @property
    def store(self) -> TableStore:
        if self._store is None:
            self._store = booking_store(self.spark, self.source_dir)
        return self._store

    def validated(self, name: str) -> DataFrame:
        """All rows of ``name`` with ``accepted`` and ``violations`` (plus position)."""
        contract = CONTRACTS[name]
        parents = {col: self.accepted(parent) for col, parent in contract.parents.items()}
        return validate_rows(_source(self.spark, self.source_dir, contract), contract, parents)

    def accepted(self, name: str) -> DataFrame:
        """Accepted rows in business types (money as decimal(10,2)).

        Missing parents are loaded first, side by side, then this table's two
        outputs are written as concurrent jobs.
        """
        from concurrent.futures import ThreadPoolExecutor

        store = self.store
        if not (store.exists(name) and store.exists(f"{name}_rejected")):
            contract = CONTRACTS[name]
            parents = sorted(set(contract.parents.values()))
            if parents:
                with ThreadPoolExecutor(max_workers=len(parents)) as pool:
                    list(pool.map(self.accepted, parents))
            _write_verdicts(store, self.validated(name), contract, concurrent=True)
        return store.read(name)

    def report(self, name: str) -> DataFrame:
        """The validation result as published: source columns, accepted, violations."""
        contract = CONTRACTS[name]
        return self.validated(name).select(*contract.column_names, q.ACCEPTED, q.VIOLATIONS)


def _report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return BookingValidation(spark, source_dir).report(name)


def validate_ship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ships: required columns and name length; first stored row per ship_id wins."""
    return _report(spark, source_dir, "ship")


def validate_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ports: required columns and text lengths; first stored row per place_id wins."""
    return _report(spark, source_dir, "place")


def validate_cruise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cruises: required columns, text lengths and an accepted ship."""
    return _report(spark, source_dir, "cruise")


def validate_passenger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers: required columns, gender and class code lists, text lengths."""
    return _report(spark, source_dir, "passenger")


def validate_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets: required columns, category codes, price width, accepted cruise and passenger."""
    return _report(spark, source_dir, "ticket")


def validate_crew_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crew: required columns, gender codes and text lengths."""
    return _report(spark, source_dir, "crew_member")


def validate_cruise_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cruise-to-port links: both ids required and accepted; each pair accepted once."""
    return _report(spark, source_dir, "cruise_stop")


def validate_cruise_crew(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cruise-to-crew links: both ids required and accepted; each pair accepted once."""
    return _report(spark, source_dir, "cruise_crew")


def _load_levels() -> list[list[TableContract]]:
    """Booking tables grouped so that every table's parents are in an earlier group."""
    levels: list[list[TableContract]] = []
    placed: set[str] = set()
    remaining = list(CONTRACTS.values())
    while remaining:
        ready = [c for c in remaining if set(c.parents.values()) <= placed]
        levels.append(ready)
        placed |= {c.name for c in ready}
        remaining = [c for c in remaining if c.name not in placed]
    return levels


def load_booking_source(spark: SparkSession, source_dir: str,
                        target: str | None = None, parallel: int = 8) -> DataFrame:
    """Validate all eight tables, parents first, and write two tables per source table.

    ``<table>`` holds the accepted rows in business types and ``<table>_rejected``
    the rejected rows with their violations.  A child is checked against its
    parent's *written* accepted table, which keeps each plan short.  Every table's
    two writes start as soon as its parents are written, so independent tables load
    side by side (at least ``parallel`` jobs at a time).  ``target`` defaults to a folder derived from the input
    files, so a rerun replaces each table with identical content.  Returns one row
    of counts per source table, read from the written files.
    """
    from concurrent.futures import Future, ThreadPoolExecutor

    store = TableStore(spark, target) if target else booking_store(spark, source_dir)
    futures: dict[tuple[str, bool], Future] = {}

    def write(contract: TableContract, good: bool) -> DataFrame:
        parents = {col: futures[(parent, True)].result()
                   for col, parent in contract.parents.items()}
        rows = validate_rows(_source(spark, source_dir, contract), contract, parents)
        if good:
            types = contract.business_types()
            return store.write(rows.where(F.col(q.ACCEPTED)).select(
                *[F.col(c).cast(types[c]).alias(c) for c in contract.column_names]), contract.name)
        return store.write(rows.where(~F.col(q.ACCEPTED)).select(
            *contract.column_names, q.VIOLATIONS), f"{contract.name}_rejected")

    # parents are submitted first; a child's task waits only for its own parents
    order = [c for level in _load_levels() for c in level]
    with ThreadPoolExecutor(max_workers=max(parallel, 2 * len(order))) as pool:
        for contract in order:
            for good in (True, False):
                futures[(contract.name, good)] = pool.submit(write, contract, good)
        written = {c.name: (futures[(c.name, True)].result(), futures[(c.name, False)].result())
                   for c in order}
    names = F.explode(F.array(*[F.lit(name) for name in written]))
    marked = spark.range(1).select(names.alias("table_name"), F.lit(None).cast("boolean").alias("ok"))
    for name, (good, bad) in written.items():
        for table, flag in ((good, True), (bad, False)):
            part = table.select(F.lit(name).alias("table_name"), F.lit(flag).alias("ok"))
            marked = marked.unionByName(part)
    result = marked.groupBy("table_name").agg(
        F.count("ok").alias("rows_in"), F.count_if(F.col("ok")).alias("rows_accepted"),
        F.count_if(~F.col("ok")).alias("rows_rejected"))
    return result


def apply_ticket_defaults(tickets: DataFrame, as_of) -> DataFrame:
    """Give tickets that arrive without a ``created_at`` column the load date."""
    return q.apply_defaults(tickets, {"created_at": F.lit(as_of).cast("date")})


def cruise_itinerary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ports of call of each cruise, one row per distinct known link."""
    from tidemark.operators.joins import bridge_join

    return bridge_join(read_table(spark, source_dir, "cruise", ["cruise_id", "cruise_name"]),
                       read_table(spark, source_dir, "cruise_stop", ["cruise_id", "place_id"]),
                       read_table(spark, source_dir, "place",
                                  ["place_id", "place_name", "place_country"]),
                       "cruise_id", "place_id", ["cruise_name"], ["place_name", "place_country"])


def cruise_crew_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """The crew of each cruise, one row per distinct known link."""
    from tidemark.operators.joins import bridge_join

    return bridge_join(read_table(spark, source_dir, "cruise", ["cruise_id", "cruise_name"]),
                       read_table(spark, source_dir, "cruise_crew", ["cruise_id", "staff_id"]),
                       read_table(spark, source_dir, "crew_member",
                                  ["staff_id", "staff_surname", "staff_position"]),
                       "cruise_id", "staff_id", ["cruise_name"],
                       ["staff_surname", "staff_position"])


def crew_cost_per_cruise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crew size and wage cost of each accepted cruise from its accepted crew links.

    ``daily_cost`` is the sum of wage per hour times daily hours over the cruise's
    distinct crew; ``crew_cost`` multiplies it by the cruise's length in days.  A
    cruise without crew has zero cost.  Links are aggregated per cruise before the
    join with the cruises, so a cruise with a very large crew is combined map-side.
    """
    b = BookingValidation(spark, source_dir)
    staff = b.accepted("crew_member").select(
        "staff_id", (F.col("wage_per_hour") * F.col("daily_hours")).alias("_daily"))
    per_cruise = (b.accepted("cruise_crew").join(staff, "staff_id")
                  .groupBy("cruise_id").agg(F.count(F.lit(1)).alias("crew"),
                                            F.sum("_daily").alias("_daily_cost")))
    cruises = b.accepted("cruise").select(
        "cruise_id", F.datediff("arrival_date", "departure_date").alias("cruise_days"))
    j = cruises.join(per_cruise, "cruise_id", "left")
    daily = F.coalesce(F.col("_daily_cost"), F.lit(0)).cast("decimal(20,2)")
    return j.select("cruise_id", F.coalesce("crew", F.lit(0)).cast("bigint").alias("crew"),
                    daily.alias("daily_cost"), F.col("cruise_days").cast("int"),
                    (daily * F.col("cruise_days")).cast("decimal(22,2)").alias("crew_cost"))


def double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ships, crew members and passengers assigned to two accepted cruises that sail at the same time.

    Sharing only a turnaround day is no clash, and a cruise that does not last a night cannot
    clash.  Several tickets of a passenger for one cruise count once.
    """
    from tidemark.operators.joins import overlapping_pairs

    b = BookingValidation(spark, source_dir)
    cruises = b.accepted("cruise").where(F.col("arrival_date") > F.col("departure_date")) \
        .select("cruise_id", "ship_id", "departure_date", "arrival_date")
    sailings = cruises.drop("ship_id")
    assigned = {"ship": cruises.withColumnRenamed("ship_id", "resource_id"),
                "crew": b.accepted("cruise_crew").select("cruise_id", F.col("staff_id").alias("resource_id")),
                "passenger": b.accepted("ticket").select("cruise_id", F.col("passenger_id").alias("resource_id")).distinct()}
    spans = None
    for resource, rows in assigned.items():
        dated = rows if resource == "ship" else rows.join(sailings, "cruise_id")
        part = dated.where(F.col("resource_id").isNotNull()).withColumn("resource", F.lit(resource))
        spans = part if spans is None else spans.unionByName(part)
    return overlapping_pairs(spans, ["resource", "resource_id"], "cruise_id", "departure_date", "arrival_date") \
        .withColumnsRenamed({"first": "first_cruise_id", "second": "second_cruise_id"})
