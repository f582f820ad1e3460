"""Reruns over the same input leave the written tables unchanged."""

from __future__ import annotations

from tests.conftest import assert_same_rows, data_dir
from tidemark.plans import booking, star
from tidemark.schemas import CONTRACTS
from tidemark.session import new_run_dir
from tidemark.sources.store import TableStore

STAR_TABLES = ("date_dim", "cruise_dim", "passenger_dim", "ticket_dim", "sales_fact", "fact_rejected")


def _snapshot(store: TableStore, names) -> dict[str, list[tuple]]:
    return {n: [tuple(r) for r in store.read(n).collect()] for n in names}


def test_booking_load_rerun_changes_nothing(spark):
    source = data_dir("odd")
    target = new_run_dir(spark, "test-booking")
    first = {tuple(r) for r in booking.load_booking_source(spark, source, target).collect()}
    names = [n for c in CONTRACTS for n in (c, f"{c}_rejected")]
    before = _snapshot(TableStore(spark, target), names)
    second = {tuple(r) for r in booking.load_booking_source(spark, source, target).collect()}
    after = _snapshot(TableStore(spark, target), names)
    assert first == second
    for n in names:
        assert_same_rows(after[n], before[n])
    counts = {r[0]: r for r in first}
    assert all(r[1] == r[2] + r[3] for r in counts.values())


def test_star_rebuild_changes_nothing(spark):
    source = data_dir("sf0.01")
    store = TableStore(spark, new_run_dir(spark, "test-star"))
    star.SalesStar(spark, source, store).build()
    before = _snapshot(TableStore(spark, store.root), STAR_TABLES)
    star.SalesStar(spark, source, store).build()
    after = _snapshot(TableStore(spark, store.root), STAR_TABLES)
    for n in STAR_TABLES:
        assert_same_rows(after[n], before[n])
    rejected = after["fact_rejected"]
    assert rejected and all(r[2] for r in rejected)
