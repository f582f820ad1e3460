"""Operators on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.parse import lenient_float, lenient_int, local_timestamp
from tidemark.operators import events as ev
from tidemark.operators import profiling as pr
from tidemark.operators.calendar import date_dimension
from tidemark.operators.keys import surrogate_keys
from tidemark.operators.mining import confusion_counts, evaluate_model
from tidemark.operators.readings import POND_READING_SCHEMA, parse_delimited
from tidemark.operators.reports import measure_report
from tidemark.plans.booking import table_load
from tidemark.schemas import CRUISE_STOP, TICKET
from tidemark.session import new_run_dir
from tidemark.sources.store import TableStore


def test_lenient_number_and_time_parsing(spark):
    rows = [("12",), ("12.5",), ("-12.5",), ("1e2",), ("x",), ("",), (" 7 ",), ("nan",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(
        "s", lenient_int(F.col("s")).alias("i"), lenient_float(F.col("s")).alias("f"))
    got = {r.s: (r.i, r.f) for r in df.collect()}
    assert got["12"][0] == 12 and got["12.5"][0] == 12 and got["-12.5"][0] == -12
    assert got["1e2"][0] is None and got["x"] == (None, None) and got[""] == (None, None)
    assert got[" 7 "][0] == 7 and got["nan"][0] is None and got["nan"][1] != got["nan"][1]
    ts = spark.createDataFrame([("2026-04-05 14:00:30",), ("2026-04-05T14:00:30",),
                                ("2026/04/05T14:46:34",), ("2026-02-30 00:00:00",)], "s string")
    parsed = [r.t for r in ts.select(local_timestamp(F.col("s")).alias("t")).collect()]
    assert parsed[:2] == [dt.datetime(2026, 4, 5, 14, 0, 30)] * 2 and parsed[2:] == [None, None]


def test_delimited_lines_short_long_and_carriage_return(spark):
    lines = spark.createDataFrame([(1, "3,2026-04-05 14:00:30,2,28.5\r"),
                                   (2, "3,2026-04-05 14:00:30,2,28.5,1,2,3,4,5,6,7,8,extra"),
                                   (3, "x,,12.5,nan")], "id int, line string")
    out = {r.id: r for r in parse_delimited(lines, "line", POND_READING_SCHEMA, keep=("id",)).collect()}
    assert out[1].temp_c == 28.5 and out[1].turbidity_ntu is None and out[1].fish_weight_g is None
    assert out[2].fish_weight_g == 8.0
    assert out[3].pond_id is None and out[3].created_at is None and out[3].entry_id == 12
    assert out[3].temp_c != out[3].temp_c


def test_json_predicates_tell_absent_from_null(spark):
    # made-up payloads for the test
    rows = [(1, '{"comment": "x", "meta": {"domain": "canary"}}'), (2, '{"comment": ""}'),
            (3, '{"comment": null, "meta": {"domain": "Canary"}}'), (4, '{"meta": {"comment": 1}}'),
            (5, "{bad"), (6, ""), (7, "[1]"), (8, ' {"meta": {}} ')]
    df = spark.createDataFrame(rows, "line_id long, data string")
    objects = ev.drop_malformed_json(df)
    assert sorted(r.line_id for r in objects.collect()) == [1, 2, 3, 4, 8]
    flags = {r.line_id: r.c for r in objects.select("line_id", ev.json_key_present().alias("c")).collect()}
    assert flags == {1: True, 2: True, 3: True, 4: False, 8: False}
    flat = ev.flatten_json(objects, keep=("line_id",))
    kept = ev.drop_canary(flat, F.col("domain"))
    assert sorted(r.line_id for r in kept.collect()) == [2, 3, 4, 8]


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    for parts in (1, 3, 17):
        keyed = surrogate_keys(df.repartition(parts), "sk", ["k"], after=100)
        assert {(r.k, r.sk) for r in keyed.collect()} == {(k, 101 + k) for k in range(5000)}


def test_calendar_has_every_day_and_quarters(spark):
    days = date_dimension(spark, dt.date(2021, 12, 29), dt.date(2024, 12, 31)).collect()
    assert len(days) == 1099
    by_day = {r.sales_date: r for r in days}
    assert dt.date(2024, 2, 29) in by_day
    assert by_day[dt.date(2024, 3, 31)].sales_quarter == 1
    assert by_day[dt.date(2024, 4, 1)].sales_quarter == 2
    assert by_day[dt.date(2021, 12, 29)].date_dim_id == 1


def test_profile_shares_counts_and_ranges(spark):
    df = spark.createDataFrame([("a", 9), ("a", 10), ("b", 100), (None, None)], "t string, n int")
    shares = {(r.column_name, r.value): r.share for r in pr.value_shares(df, ["t"]).collect()}
    assert shares == {("t", "a"): "66.67%", ("t", "b"): "33.33%"}
    ranges = {r.column_name: (r.min_value, r.max_value) for r in pr.value_ranges(df).collect()}
    assert ranges["n"] == ("9", "100")
    one_in_32 = spark.createDataFrame([("x",)] + [("y",)] * 31, "v string")
    assert {r.value: r.share for r in pr.value_shares(one_in_32).collect()}["x"] == "3.12%"
    wide = spark.createDataFrame([(i, None) for i in range(21)], "v int, e string")
    prof = {(r.column_name, r.kind): r for r in pr.profile_columns(wide).collect()}
    assert prof[("v", "range")].n_distinct == 21 and prof[("e", "range")].n_distinct == 0
    assert prof[("e", "range")].min_value is None


def test_measure_report_levels(spark):
    df = spark.createDataFrame([(2024, 1, 5), (2024, 2, 7), (2025, 1, 1)], "y int, q int, v int")
    out = measure_report(df, ("y", "q"), {"total": F.sum("v")}, subtotals=True).collect()
    levels = {(r.y, r.q, r.level): r.total for r in out}
    assert levels[(None, None, 2)] == 13 and levels[(2024, None, 1)] == 12
    assert levels[(2024, 2, 0)] == 7 and len(out) == 6


def test_model_scores_and_confusion(spark):
    preds = spark.createDataFrame([("S", "S"), ("S", "P"), ("P", "P"), ("D", "D")],
                                  "label string, prediction string")
    score = evaluate_model(preds).first()
    assert score.rows == 4 and score.accuracy == 0.75 and abs(score.macro_recall - 5 / 6) < 1e-12
    assert sum(r["count"] for r in confusion_counts(preds).collect()) == 4


def test_table_load_by_name_with_whole_row_copies(spark):
    store = TableStore(spark, new_run_dir(spark, "test-load"))
    links = spark.createDataFrame([(5, 1), (5, 1), (5, 1), (None, 2)], "place_id long, cruise_id long")
    good, bad = table_load(links, CRUISE_STOP, store)
    assert [tuple(r) for r in good.collect()] == [(1, 5)]
    assert sorted(r.violations for r in bad.collect()) == [
        ["duplicate_key"], ["duplicate_key"], ["not_null:place_id"]]
    tickets = spark.createDataFrame(
        [(1, None, None, decimal.Decimal("100000000.00"), "S", dt.date(2024, 1, 1))],
        "ticket_id long, cruise_id long, passenger_id long, ticket_price decimal(12,2), "
        "ticket_category string, created_at date")
    _, bad = table_load(tickets, TICKET, store)
    assert bad.first().violations == ["out_of_range:ticket_price"]


def test_approximate_distinct_counts_stay_within_bound(spark):
    from tests.conftest import data_dir
    from tidemark.plans import profiles
    from tidemark.sources.parquet import read_table

    source = data_dir("sf0.01")
    approx = {(r.table_name, r.column_name): r.approx_distinct
              for r in profiles.approx_distinct_counts(spark, source).collect()}
    for table in ("pond_lines", "page_event_lines"):
        for r in pr.distinct_counts(read_table(spark, source, table)).collect():
            exact = r.n_distinct
            assert abs(approx[(table, r.column_name)] - exact) <= 0.15 * max(exact, 1)


def test_encoded_json_parses_back_to_the_record(spark):
    from tests.conftest import data_dir
    from tidemark.plans import page_events

    source = data_dir("odd")
    encoded = page_events.encode_page_event_json(spark, source)
    back = ev.parse_json_typed(encoded, "json", ev.FLAT_EVENT_SCHEMA, keep=("line_id",))
    flat = {r.line_id: tuple(r[c] for c in ev.FLAT_EVENT_COLUMNS)
            for r in page_events.flatten_page_event(spark, source).collect()}
    assert {r.line_id: tuple(r[c] for c in ev.FLAT_EVENT_COLUMNS) for r in back.collect()} == flat
    import json

    sample = [json.loads(r.json) for r in encoded.limit(50).collect()]
    assert all(list(d) == ev.FLAT_EVENT_COLUMNS for d in sample)
    assert any(v is None for d in sample for v in d.values())


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (' {"a":{"b":[1]}}\n', True), ("{}", True), ('{"a":null}', True),
    ('{"a":1}] junk', False), ('{"a":1}} junk', False), ('{"a":1} {"b":2}', False), ('{"a":1},{"b":2}', False),
    ('{"a":1},7] x', False), ('{"a":NaN}', False), ('{"a":Infinity}', False), ("{'a':1}", False), ('{"a":{"b":1}', False),
    ("[1]", False), ("1", False), ('"{x"', False), ("null", False), ("", False), (None, False)])
def test_json_objects_are_whole_texts(spark, text, whole):
    from tidemark.functions.json import is_json_object

    table = spark.createDataFrame([(text,)], "data string")
    assert table.select(is_json_object(F.col("data"))).first()[0] is whole


def test_deletions_pair_with_creations_by_event_time(spark):
    """Early arrivals, simultaneous creations and pages created again, made up for the test."""
    from tidemark.plans.page_events import deletion_lag

    at = lambda s: dt.datetime(2026, 4, 1) + dt.timedelta(seconds=s)
    events = [(1, "p", "page-delete", 50), (2, "p", "page-create", 10), (3, "p", "page-create", 10),
              (4, "p", "page-create", 60), (5, "p", "page-delete", 70.5), (6, "p", "page-delete", 65),
              (7, "q", "page-create", 5), (8, "q", "page-create", 6), (9, "q", "page-delete", 6), (10, "P", "page-delete", 99),
              (11, "r", "page-create", 9), (12, "r", "page-delete", 8), (13, "r", "other", 10)]
    table = spark.createDataFrame([(i, "db", t, s, at(x), None) for i, t, s, x in events] + [
        (14, None, "p", "page-create", at(1), True), (15, "db", "p", "page-create", None, True)],
        "line_id long, database string, page_title string, stream string, timestamp timestamp, user_is_bot boolean")
    assert {r.line_id: r.lifetime_seconds for r in deletion_lag(table).collect()} == {
        2: 40.0, 3: 40.0, 4: 5.0, 7: None, 8: 0.0, 11: None}


def test_sequence_gaps_across_blocks(spark):
    from tidemark.operators.readings import sequence_gaps

    numbers = {1: [3, 4, 5, 9, 10, 40, 41], 2: [-5, -3, 0], 3: [7], 4: [2**31 - 1, 2**31 - 3]}
    rows = [(k, n, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=n % 1000 + late))
            for k, own in numbers.items() for n in own for late in (5, 0)] + [(None, 1, None), (1, None, None)]
    table = spark.createDataFrame(rows, "k int, n int, at timestamp")
    expected = [(k, a + 1, b - 1, b - a - 1) for k, own in numbers.items()
                for a, b in zip(sorted(own), sorted(own)[1:]) if b > a + 1]
    for block in (4, 1 << 16):
        found = sequence_gaps(table, "k", "n", "at", block).collect()
        assert sorted(tuple(r)[:4] for r in found) == sorted(expected)
        assert all(r.last_seen_at.second == (r.first_missing - 1) % 1000 % 60 for r in found)
