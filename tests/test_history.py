"""Versioned history: the Spark jobs against a row-by-row statement of the rules."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tests.history_reference import apply_history, latest_per_day
from tidemark.plans import star
from tidemark.plans.booking import BookingValidation
from tidemark.schemas import PASSENGER
from tidemark.session import new_run_dir
from tidemark.sources.parquet import read_table
from tidemark.sources.store import TableStore

DIM_COLS = ["passenger_dim_id", "passenger_id", "date_from", "date_to", *star.PASSENGER_ATTRS]
D = dt.date


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def _passenger_ok(r) -> bool:
    if any(r[c] is None for c, _ in PASSENGER.columns):
        return False
    if r["passenger_gender"] not in ("M", "F") or r["passenger_class"] not in ("U", "M", "L"):
        return False
    return all(len(r[c]) <= 100 for c in ("passenger_name", "passenger_surname", "passenger_country"))


def _check_versions(rows, key):
    """At most one open version per key and no overlapping validity ranges."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r[key], []).append(r)
    for versions in by_key.values():
        assert sum(v["date_to"] is None for v in versions) <= 1
        ordered = sorted(versions, key=lambda v: (v["date_from"] or D(1, 1, 1)))
        for a, b in zip(ordered, ordered[1:]):
            assert a["date_to"] is not None and b["date_from"] is not None
            assert a["date_to"] <= b["date_from"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_passenger_history_matches_row_by_row_rules(spark, scale):
    source = data_dir(scale)
    dim = star.passenger_dimension_load(spark, source)
    batch = read_table(spark, source, "passenger_update")
    got = star.apply_passenger_history(dim, batch)

    dim_rows = [r.asDict() for r in dim.collect()]
    changes = [r.asDict() for r in batch.collect() if _passenger_ok(r.asDict())]
    changes = latest_per_day(changes, "passenger_id", "effective_date",
                             ["changed_at", *star.PASSENGER_ATTRS])
    expected = apply_history(dim_rows, changes, "passenger_id", "passenger_dim_id",
                             star.PASSENGER_ATTRS)
    assert_same_rows(_rows(got, DIM_COLS), [tuple(v[c] for c in DIM_COLS) for v in expected])
    _check_versions([r.asDict() for r in got.collect()], "passenger_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ticket_history_matches_row_by_row_rules(spark, scale):
    source = data_dir(scale)
    dim = star.ticket_dimension(BookingValidation(spark, source).accepted("ticket"))
    dim = TableStore(spark, new_run_dir(spark, "test")).write(dim, "ticket_dim")
    batch = read_table(spark, source, "ticket_update")
    got = star.apply_ticket_history(dim, batch)

    cols = dim.columns
    dim_rows = [r.asDict() for r in dim.collect()]
    known = {r["ticket_id"] for r in dim_rows}
    changes = []
    for r in batch.collect():
        r = r.asDict()
        if (r["ticket_id"] in known and r["ticket_price"] is not None
                and abs(r["ticket_price"]) < decimal.Decimal(10 ** 8)
                and r["ticket_category"] in ("S", "P", "D")):
            changes.append(r)
    changes = latest_per_day(changes, "ticket_id", "effective_date",
                             ["changed_at", "ticket_price", "ticket_category"])
    expected = apply_history(dim_rows, changes, "ticket_id", "ticket_dim_id",
                             ["ticket_price", "ticket_category"],
                             carry=("cruise_id", "passenger_id", "created_at"), allow_new=False)
    assert_same_rows(_rows(got, cols), [tuple(v[c] for c in cols) for v in expected])
    _check_versions([r.asDict() for r in got.collect()], "ticket_id")


def test_applying_the_same_batch_again_changes_nothing(spark):
    source = data_dir("sf0.01")
    store = TableStore(spark, new_run_dir(spark, "test"))
    dim = store.write(star.passenger_dimension(
        BookingValidation(spark, source).accepted("passenger")), "passenger_dim")
    batch = read_table(spark, source, "passenger_update")
    once = store.write(star.apply_passenger_history(dim, batch), "passenger_dim")
    twice = store.write(star.apply_passenger_history(once, batch), "passenger_dim")
    assert_same_rows(_rows(twice, DIM_COLS), _rows(once, DIM_COLS))


def _dim(spark, rows):
    schema = ("passenger_dim_id bigint, passenger_id bigint, date_from date, date_to date, "
              "passenger_name string, passenger_surname string, passenger_country string, "
              "passenger_age int, passenger_gender string, passenger_class string")
    return spark.createDataFrame(rows, schema)


def _changes(spark, rows):
    schema = ("passenger_id bigint, passenger_name string, passenger_surname string, "
              "passenger_country string, passenger_age int, passenger_gender string, "
              "passenger_class string, effective_date date, changed_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_hand_built_history_cases(spark):
    t = dt.datetime
    dim = _dim(spark, [
        (1, 10, None, None, "Ann", "Lee", "Chile", 30, "F", "U"),
        (2, 20, None, None, "Bo", "Kim", "Peru", 40, "M", "M"),
        (3, 30, D(2024, 1, 1), None, "Cy", "Ng", "Cuba", 50, "M", "L"),
        (4, 40, None, D(2024, 1, 1), "Di", "Ox", "Mali", 60, "F", "U"),
        (5, 40, D(2024, 1, 1), None, "Di", "Ox", "Iran", 60, "F", "U"),
    ])
    changes = _changes(spark, [
        # key 10: identical row (nothing), then a class change, then the same again (nothing)
        (10, "Ann", "Lee", "Chile", 30, "F", "U", D(2024, 2, 1), t(2024, 2, 1, 9)),
        (10, "Ann", "Lee", "Chile", 30, "F", "M", D(2024, 3, 1), t(2024, 3, 1, 9)),
        (10, "Ann", "Lee", "Chile", 30, "F", "M", D(2024, 4, 1), t(2024, 4, 1, 9)),
        # key 20: two rows on one day, the later one wins
        (20, "Bo", "Kim", "Peru", 41, "M", "M", D(2024, 5, 1), t(2024, 5, 1, 8)),
        (20, "Bo", "Kim", "Peru", 42, "M", "M", D(2024, 5, 1), t(2024, 5, 1, 9)),
        # key 30: a change before the open version starts is ignored, one on its start day replaces it
        (30, "Cy", "Ng", "Cuba", 49, "M", "L", D(2023, 6, 1), t(2023, 6, 1)),
        (30, "Cy", "Ng", "Chad", 50, "M", "L", D(2024, 1, 1), t(2024, 1, 2)),
        # key 99: unknown, opens a first version
        (99, "Ez", "Ma", "Fiji", 20, "M", "U", D(2024, 7, 1), t(2024, 7, 1)),
        # key 40: invalid class code is ignored
        (40, "Di", "Ox", "Iran", 61, "F", "x", D(2024, 8, 1), t(2024, 8, 1)),
    ])
    got = star.apply_passenger_history(dim, changes)
    rows = sorted(_rows(got, DIM_COLS), key=lambda r: r[0])
    assert rows == [
        (1, 10, None, D(2024, 3, 1), "Ann", "Lee", "Chile", 30, "F", "U"),
        (2, 20, None, D(2024, 5, 1), "Bo", "Kim", "Peru", 40, "M", "M"),
        (3, 30, D(2024, 1, 1), None, "Cy", "Ng", "Chad", 50, "M", "L"),
        (4, 40, None, D(2024, 1, 1), "Di", "Ox", "Mali", 60, "F", "U"),
        (5, 40, D(2024, 1, 1), None, "Di", "Ox", "Iran", 60, "F", "U"),
        (6, 10, D(2024, 3, 1), None, "Ann", "Lee", "Chile", 30, "F", "M"),
        (7, 20, D(2024, 5, 1), None, "Bo", "Kim", "Peru", 42, "M", "M"),
        (8, 99, D(2024, 7, 1), None, "Ez", "Ma", "Fiji", 20, "M", "U"),
    ]


def test_passenger_version_as_of_matches_history(spark):
    source = data_dir("sf0.01")
    got = star.passenger_version_as_of(spark, source)
    history = [r.asDict() for r in star.passenger_history_apply(spark, source).collect()]
    tickets = read_table(spark, source, "ticket").where(
        F.col("passenger_id").isNotNull() & F.col("created_at").isNotNull()).collect()
    by_key = {}
    for v in history:
        by_key.setdefault(v["passenger_id"], []).append(v)
    expected = []
    for t in tickets:
        match = [v for v in by_key.get(t.passenger_id, [])
                 if (v["date_from"] is None or v["date_from"] <= t.created_at)
                 and (v["date_to"] is None or t.created_at < v["date_to"])]
        assert len(match) <= 1
        v = match[0] if match else {"passenger_dim_id": None, "passenger_class": None}
        expected.append((t.ticket_id, t.passenger_id, t.created_at, v["passenger_dim_id"],
                         v["passenger_class"]))
    assert_same_rows(_rows(got, ["ticket_id", "passenger_id", "created_at", "passenger_dim_id",
                                 "passenger_class"]), expected)




def test_passenger_attribute_changes_counts_consecutive_differences(spark):
    source = data_dir("sf0.01")
    history = [r.asDict() for r in star.passenger_history_apply(spark, source).collect()]
    by_key = {}
    for v in history:
        by_key.setdefault(v["passenger_id"], []).append(v)
    expected = {c: 0 for c in star.PASSENGER_ATTRS}
    for versions in by_key.values():
        versions.sort(key=lambda v: (v["date_from"] is not None, v["date_from"]))
        for a, b in zip(versions, versions[1:]):
            for c in star.PASSENGER_ATTRS:
                expected[c] += a[c] != b[c]
    got = {r.attribute: r.changes for r in star.passenger_attribute_changes(spark, source).collect()}
    assert got == expected and sum(expected.values()) > 0


def test_sales_fact_resolves_versions_valid_on_sale_date(spark):
    source = data_dir("sf0.01")
    history = star.StarHistory(spark, source)
    fact = {r.ticket_id: r for r in history.load_fact().collect()}
    tickets = [r for r in history.table("accepted_ticket").collect()
               if r.cruise_id is not None and r.passenger_id is not None]

    def valid(versions, day):
        hits = [v for v in versions if (v.date_from is None or v.date_from <= day)
                and (v.date_to is None or day < v.date_to)]
        assert len(hits) <= 1
        return hits[0] if hits else None

    def by(table, key):
        out = {}
        for v in history.table(table).collect():
            out.setdefault(v[key], []).append(v)
        return out

    cruises, passengers, ticket_versions = (by("cruise_dim", "cruise_id"),
                                            by("passenger_dim", "passenger_id"),
                                            by("ticket_dim", "ticket_id"))
    first_day = min(r.sales_date for r in history.table("date_dim").collect())
    expected = {}
    for t in sorted(tickets, key=lambda t: t.ticket_id):
        c = valid(cruises.get(t.cruise_id, []), t.created_at)
        p = valid(passengers.get(t.passenger_id, []), t.created_at)
        v = valid(ticket_versions.get(t.ticket_id, []), t.created_at)
        if c and p and v:
            expected[t.ticket_id] = (len(expected) + 1, t.created_at,
                                     (t.created_at - first_day).days + 1, c.cruise_dim_id,
                                     p.passenger_dim_id, v.ticket_dim_id, v.ticket_price)
    got = {k: (r.fact_id, r.sales_date, r.date_dim_id, r.cruise_dim_id, r.passenger_dim_id,
               r.ticket_dim_id, r.ticket_revenue) for k, r in fact.items()}
    assert got == expected and expected


def test_ticket_price_changes_match_consecutive_versions(spark):
    source = data_dir("sf0.01")
    history = [r.asDict() for r in star.ticket_history_apply(spark, source).collect()]
    by_key = {}
    for v in history:
        by_key.setdefault(v["ticket_id"], []).append(v)
    expected = {}
    for versions in by_key.values():
        versions.sort(key=lambda v: (v["date_from"] is not None, v["date_from"]))
        for a, b in zip(versions, versions[1:]):
            if a["ticket_price"] == b["ticket_price"]:
                continue
            row = expected.setdefault(b["ticket_category"], [0, 0, 0])
            if b["ticket_price"] == 0:
                row[2] += 1
            elif b["ticket_price"] > a["ticket_price"]:
                row[0] += 1
            else:
                row[1] += 1
    got = {r.ticket_category: [r.rises, r.cuts, r.refunds]
           for r in star.ticket_price_changes(spark, source).collect()}
    assert got == expected and expected


def test_revenue_by_country_at_sale_follows_history(spark):
    from tidemark.plans import reports

    source = data_dir("sf0.01")
    history = star.StarHistory(spark, source)
    fact = history.ensure_fact().collect()
    country = {r.passenger_dim_id: (r.passenger_id, r.passenger_country)
               for r in history.table("passenger_dim").collect()}
    expected = {}
    for f in fact:
        pid, c = country[f.passenger_dim_id]
        row = expected.setdefault(c, [0, set(), decimal.Decimal(0)])
        row[0] += 1
        row[1].add(pid)
        row[2] += f.ticket_revenue
    got = {r.passenger_country: (r.tickets, r.buyers, r.revenue)
           for r in reports.revenue_by_country_at_sale(spark, source).collect()}
    assert got == {c: (n, len(b), rev) for c, (n, b, rev) in expected.items()}
