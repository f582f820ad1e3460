"""Input that once lost rows or came back changed: old files, odd line breaks, near-numbers, rewritten tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import is_json_object
from tidemark.functions.parse import lenient_float, lenient_int, local_timestamp
from tidemark.operators.profiling import value_ranges
from tidemark.sources.csv import csv_scan_positional, write_csv
from tidemark.sources.parquet import POSITION, input_fingerprint, read_table
from tidemark.sources.store import TableStore
from tidemark.streaming.core import parquet_sink, run_available, stream_new_files

TITLES = T.StructType([T.StructField("title", T.StringType())])


def test_old_files_are_loaded(spark, scratch):
    os.makedirs(f"{scratch}/in")

    def load():
        run_available(parquet_sink(stream_new_files(spark, f"{scratch}/in", TITLES), f"{scratch}/out", f"{scratch}/c"))
        return sorted(r.title for r in spark.read.parquet(f"{scratch}/out").collect())

    for name, days in (("new", 0), ("old", 30)):
        path = f"{scratch}/in/{name}.csv"
        with open(path, "w") as file:
            file.write(f"{name}\n")
        at = os.stat(path).st_mtime - days * 86400
        os.utime(path, (at, at))
        found = load()
    assert found == ["new", "old"]


def test_line_breaks_in_text_survive(spark, scratch):
    rows = list(enumerate(["a\rb", "c\r\nd", "x", "", None, "e\nf"]))
    table = spark.createDataFrame(rows, "n int, title string").select("title", "n").coalesce(1)
    write_csv(table, f"{scratch}/t")
    found = csv_scan_positional(spark, f"{scratch}/t", table.schema).collect()
    assert sorted((r.n, r.title) for r in found) == rows


@pytest.mark.parametrize("parse, text, value", [
    (lenient_int, "0.99999999999", 0), (lenient_int, "-.5", 0), (lenient_int, "12.5", 12), (lenient_int, "1e2", None),
    (lenient_float, "12.5f", None), (lenient_float, "0x1p3", None), (lenient_float, "1.5", 1.5),
    (is_json_object, '{"a":1}{"b":2}', False), (is_json_object, '{"a":1}}', False), (is_json_object, "{'a':1}", False),
    (is_json_object, ' {"a":{"b":null}} ', True), (is_json_object, "{}", True), (is_json_object, "[1]", False),
    (is_json_object, "", False)])
def test_near_misses_are_told_apart(spark, parse, text, value):
    # read as a row, so that the expression runs as it does on a table
    assert spark.createDataFrame([(text,)], "t string").select(parse(F.col("t"))).first()[0] == value


def test_sensor_times_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.createDataFrame([("2026-04-01 00:00:00",)], "t string").select(
            F.unix_seconds(local_timestamp(F.col("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == 1775001600


def test_large_numbers_keep_their_digits(spark):
    table = spark.createDataFrame([(124278841.61,), (2.5,), (1e300,), (None,)], "price double")
    small = table.where("price < 1e9 or price is null")
    assert [tuple(r) for r in value_ranges(small).collect()] == [("price", "2.5", "124278841.61")]
    assert value_ranges(table).first().max_value == "1.0E300"


def test_rewritten_file_changes_the_fingerprint(spark, scratch):
    seen = set()
    for rows in (5, 6):
        spark.range(rows).coalesce(1).toPandas().to_parquet(f"{scratch}/t.parquet")
        seen.add(input_fingerprint(spark, scratch, ["t"]))
    assert len(seen) == 2


def test_positions_follow_files_in_path_order(spark, scratch):
    os.makedirs(f"{scratch}/t.parquet")
    for name, first in (("b", 3), ("a", 0), ("c", 6)):
        spark.range(first, first + 3).toPandas().to_parquet(f"{scratch}/t.parquet/{name}.parquet")
    rows = read_table(spark, scratch, "t", with_position=True).orderBy(POSITION)
    assert [r.id for r in rows.collect()] == list(range(9))
    assert "BroadcastHashJoin" in rows._jdf.queryExecution().executedPlan().toString()


def test_failed_listing_does_not_empty_a_table(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.current_snapshot("t") is None
    store.write(spark.range(3), "t")
    broken = TableStore(spark, "nosuchstore://folder")
    with pytest.raises(Exception):
        broken.append(spark.range(1), "t")
    assert TableStore(spark, scratch).read("t").count() == 3
