"""The revenue ledger and the sales forecast against row-by-row statements of their rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.conftest import assert_same_rows, data_dir
from tidemark.plans import forecast, ledger, star
from tidemark.plans.booking import BookingValidation
from tidemark.sources.store import TableStore

VERSION = "ticket_id bigint, ticket_price decimal(10,2), date_from date, created_at date"


def _totals(versions):
    """Monthly totals by walking each ticket's versions in order."""
    tickets, months = defaultdict(list), defaultdict(lambda: defaultdict(Decimal))
    for row in versions:
        tickets[row.ticket_id].append(row)
    for rows in tickets.values():
        before = None
        for row in sorted(rows, key=lambda r: r.date_from or dt.date.min):
            change = row.ticket_price - (before or 0)
            kind = ("sales" if before is None else "increases" if change > 0 else
                    "refunds" if row.ticket_price == 0 else "reductions")
            if before is None or change:
                day = row.created_at if before is None else row.date_from
                months[day.replace(day=1)][kind] += change
            before = row.ticket_price
    return [(month, *(sums[k] for k in ledger.KINDS), sum(sums.values())) for month, sums in months.items()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_follows_the_ticket_history(spark, scale):
    source = data_dir(scale)
    first = [tuple(r) for r in ledger.revenue_ledger(spark, source).collect()]
    versions = star.ticket_history_apply(spark, source).collect()
    assert_same_rows(first, _totals(versions))
    assert sum(r[-1] for r in first) == sum(v.ticket_price for v in versions if v.date_to is None)
    assert_same_rows([tuple(r) for r in ledger.revenue_ledger(spark, source).collect()], first)


def test_late_changes_correct_the_ledger_and_repeats_book_nothing(spark, scratch):
    """Made-up prices: free, refunded, unchanged and raised tickets; one change is reported late."""
    day = lambda month, number=5: dt.date(2025, month, number)
    early = [(1, Decimal(100), None, day(1)), (1, Decimal(80), day(5), day(1)), (2, Decimal(0), None, day(2)),
             (3, Decimal(50), None, day(1)), (3, Decimal(0), day(3), day(1)), (4, Decimal(9), None, day(1)),
             (4, Decimal(9), day(4), day(1))]
    late = [*early, (1, Decimal(70), day(4), day(1))]
    store = TableStore(spark, scratch)
    for rows in (early, early, late, late):
        history = spark.createDataFrame(rows, VERSION)
        entries = ledger.post_bookings(store, history)
        assert_same_rows([tuple(r) for r in ledger.monthly_totals(entries).collect()], _totals(history.collect()))
    # 6 entries at first; the late change adds one, takes one back and books it anew
    assert entries.count() == 6 + 3
    # a run that stopped after posting a part is completed by the next
    part = TableStore(spark, f"{scratch}/part")
    part.write(store.read("ledger").where("ticket_id = 3"), "ledger")
    whole = ledger.post_bookings(part, spark.createDataFrame(late, VERSION))
    assert_same_rows([tuple(r) for r in ledger.monthly_totals(whole).collect()],
                     [tuple(r) for r in ledger.monthly_totals(entries).collect()])


def test_forecast_beats_the_average_and_sees_no_later_sales(spark):
    booking = BookingValidation(spark, data_dir("sf0.1"))
    cruises, tickets = booking.accepted("cruise"), booking.accepted("ticket")
    for today in (dt.date(2025, 1, 1), dt.date(2026, 1, 1)):
        rows = forecast.forecast_sales(cruises, tickets, today).collect()
        assert len(rows) == cruises.where(cruises.departure_date >= today).count() >= 100
        assert all(r.forecast >= r.sold_before for r in rows)
        past = forecast.forecast_sales(cruises, tickets, dt.date(1900, 1, 1)).where(f"departure_date < '{today}'").collect()
        average = sum(r.sold_by_departure for r in past) / len(past)
        error = sum(abs(r.forecast - r.sold_by_departure) for r in rows)
        assert error <= 0.6 * sum(abs(average - r.sold_by_departure) for r in rows)
        blind = forecast.forecast_sales(cruises, tickets.where(tickets.created_at < today), today).collect()
        assert {r.cruise_id: r.forecast for r in blind} == {r.cruise_id: r.forecast for r in rows}


def test_forecast_without_history_or_sales(spark):
    today = dt.date(2025, 1, 1)
    cruises = spark.createDataFrame([(1, today), (2, dt.date(2025, 3, 1))], "cruise_id bigint, departure_date date")
    tickets = spark.createDataFrame([(1, dt.date(2024, 12, 31)), (1, today), (None, today)], "cruise_id bigint, created_at date")
    rows = forecast.forecast_sales(cruises, tickets, today).orderBy("cruise_id").collect()
    assert [tuple(r) for r in rows] == [(1, today, 1, 1.0, 2), (2, dt.date(2025, 3, 1), 0, 0.0, 0)]
    assert forecast.forecast_sales(cruises.limit(0), tickets, today).count() == 0
