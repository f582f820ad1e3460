"""Loading later sales into a stored star: new cruises and passengers, back-dated sales, a stopped run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tidemark.plans.star import SalesStar, incremental_fact_load
from tidemark.schemas import CONTRACTS
from tidemark.sources.parquet import read_table
from tidemark.sources.store import TableStore


def _sales(star: SalesStar) -> list[tuple]:
    """Every fact row with the natural keys and the day that its surrogate keys stand for."""
    fact = star.table("sales_fact")
    for name, column in (("cruise_dim", "cruise_id"), ("passenger_dim", "passenger_id"),
                         ("date_dim", F.col("sales_date").alias("day"))):
        fact = fact.join(star.table(name).select(f"{name}_id", column), f"{name}_id")
    return [tuple(r) for r in fact.select(
        "ticket_id", "sales_date", "day", "cruise_id", "passenger_id", "ticket_revenue").collect()]


def _keys(star: SalesStar, name: str, key: str, value: str) -> dict:
    return {r[0]: r[1] for r in star.table(name).select(key, value).collect()}


def test_later_sales_end_equal_to_a_full_build(spark, scratch, monkeypatch):
    source = data_dir("sf0.001")
    full = SalesStar(spark, source, TableStore(spark, f"{scratch}/full"))
    full.build()
    sold = full.table("sales_fact").join(full.table("cruise_dim"), "cruise_dim_id") \
        .join(full.table("passenger_dim"), "passenger_dim_id")
    cruise, passenger = sold.agg(F.max("cruise_id"), F.min("passenger_id")).first()
    early, late = full.table("sales_fact").select(
        F.percentile_approx(F.unix_date("sales_date"), [0.3, 0.7])).first()[0]

    # an earlier state of the source: one cruise, one passenger and the oldest and newest sales are missing
    before = f"{scratch}/before"
    for name in CONTRACTS:
        rows = read_table(spark, source, name)
        if name == "cruise":
            rows = rows.where(F.col("cruise_id") != cruise)
        if name == "passenger":
            rows = rows.where(F.col("passenger_id") != passenger)
        if name == "ticket":
            rows = rows.where(F.unix_date("created_at").between(early, late))
        rows.coalesce(1).write.parquet(f"{before}/{name}.parquet")
    first = SalesStar(spark, before, TableStore(spark, f"{scratch}/star"))
    first.build()
    facts, days = (_keys(first, "sales_fact", "ticket_id", "fact_id"),
                   _keys(first, "date_dim", "sales_date", "date_dim_id"))

    star = SalesStar(spark, source, TableStore(spark, f"{scratch}/star"))
    tickets = star.booking.accepted("ticket")
    append = TableStore.append

    def stop_at_the_fact(store, rows, name, *args):
        if name == "sales_fact":
            raise OSError("stopped by the test")
        return append(store, rows, name, *args)

    monkeypatch.setattr(TableStore, "append", stop_at_the_fact)
    with pytest.raises(OSError):
        incremental_fact_load(star, tickets)
    monkeypatch.setattr(TableStore, "append", append)
    for _ in range(2):
        incremental_fact_load(star, tickets)
        assert_same_rows(_sales(star), _sales(full))
    after = _keys(star, "sales_fact", "ticket_id", "fact_id")
    assert facts and facts.items() <= after.items() and len(set(after.values())) == len(after)
    later = sorted(after.keys() - facts.keys())
    assert [after[t] for t in later] == list(range(max(facts.values()) + 1, max(facts.values()) + 1 + len(later)))
    calendar = _keys(star, "date_dim", "sales_date", "date_dim_id")
    assert days.items() <= calendar.items() and min(calendar.values()) < 1
