"""Streaming jobs: several micro-batches, restarts from checkpoints, late data, CSV fidelity."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidemark.operators import watermark as wm
from tidemark.operators.events import FLAT_EVENT_COLUMNS, FLAT_EVENT_SCHEMA
from tidemark.operators.readings import POND_READING_COLUMNS
from tidemark.streaming import page_events as pe
from tidemark.streaming import ponds as ps

T0 = dt.datetime(2026, 4, 1)


def _land(spark, folder, rows, schema, batch_no):
    """Write one arrival batch as a new Parquet file with a later modification time."""
    path = f"{folder}/batch={batch_no:05d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    stamp = time.time() + batch_no
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def _pond_line(pond, seconds, temp):
    ts = (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")
    temp_text = "" if temp is None else str(temp)
    return f"{pond},{ts},1,{temp_text},5,1.0,7.0,0.5,10.0,50,1.0,1.0"


def _pond_rows(batch_no, readings, start_id):
    return [(start_id + i, f"pond{p}.csv", start_id + i, batch_no, _pond_line(p, s, t))
            for i, (p, s, t) in enumerate(readings)]


# Late-data scenario: (pond, event second, temperature) per arrival batch; 30 s windows, 15 s watermark.
LATE_BATCHES = [
    [(1, 5, 20), (1, 29, 22), (1, 30, 30), (2, 10, None)],
    [(1, 120, 40)],
    [(1, 125, 42)],
    [(1, 10, 27), (1, 110, 50)],
]


def _land_ponds(spark, landing, upto=None):
    lid = 1
    for b, readings in enumerate(LATE_BATCHES[:upto]):
        _land(spark, landing, _pond_rows(b, readings, lid), ps.DEVICE_LINE_SCHEMA, b)
        lid += len(readings)


def _avg_by_window(df):
    return sorted((r.start, r.pond_id, r.avg_temp_c) for r in df.collect())


def test_complete_mode_counts_late_rows_and_equals_batch(spark, scratch):
    landing = f"{scratch}/landing"
    _land_ponds(spark, landing)
    got = ps.window_averages_complete(spark, landing, f"{scratch}/out", f"{scratch}/ck",
                                      max_files_per_trigger=1)
    rows = {(r[0], r[1]): r[2] for r in _avg_by_window(got)}
    assert rows[(T0, 1)] == 23.0           # the late reading at 10 s still counts
    assert rows[(T0, 2)] is None           # all temperatures null
    assert rows[(T0 + dt.timedelta(seconds=30), 1)] == 30.0
    assert rows[(T0 + dt.timedelta(seconds=90), 1)] == 50.0
    assert rows[(T0 + dt.timedelta(seconds=120), 1)] == 41.0


@pytest.mark.parametrize("stops", [(4,), (1, 3, 4)])
def test_append_mode_emits_each_closed_window_once(spark, scratch, stops):
    for start, stop in zip((0, *stops), stops):
        for i in range(start, stop):
            _land(spark, f"{scratch}/landing", _pond_rows(i, LATE_BATCHES[i], 100 * i + 1), ps.DEVICE_LINE_SCHEMA, i)
        got = ps.window_averages_append(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    assert _avg_by_window(got) == [
        (T0, 1, 21.0), (T0, 2, None), (T0 + dt.timedelta(seconds=30), 1, 30.0)]


def test_late_rows_are_those_behind_the_watermark(spark):
    rows = [(b, T0 + dt.timedelta(seconds=s)) for b, batch in enumerate(LATE_BATCHES)
            for (_, s, _) in batch]
    df = spark.createDataFrame(rows, "batch_no int, created_at timestamp")
    late = wm.late_rows(df, "batch_no", "created_at").collect()
    assert [(r.batch_no, r.created_at) for r in late] == [(3, T0 + dt.timedelta(seconds=10))]
    assert late[0].watermark == T0 + dt.timedelta(seconds=110)


def test_archive_restart_adds_no_duplicates(spark, scratch):
    landing, archive, ck = f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/ck"
    _land_ponds(spark, landing, upto=2)
    ps.archive_readings(spark, landing, archive, ck, max_files_per_trigger=1)
    ps.archive_readings(spark, landing, archive, ck)      # restart with nothing new
    _land(spark, landing, _pond_rows(2, LATE_BATCHES[2], 100), ps.DEVICE_LINE_SCHEMA, 2)
    _land(spark, landing, _pond_rows(3, LATE_BATCHES[3], 200), ps.DEVICE_LINE_SCHEMA, 3)
    got = ps.archive_readings(spark, landing, archive, ck)
    from tidemark.operators.readings import parse_pond_lines

    expected = parse_pond_lines(spark.read.parquet(landing), keep=()).select(*POND_READING_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert got.count() == sum(len(b) for b in LATE_BATCHES)


# Made-up feed lines for the test, including awkward text that must survive CSV.
AWKWARD_TITLES = ['quote " and, comma', "line\nbreak", "NA", "", "null", "ünïcödé 題名", None]


def _event(i, title, bot=False):
    import json

    doc = {"meta": {"domain": "d.example", "stream": "s", "dt": f"2026-04-01T00:00:{i:02d}.123456Z"},
           "database": "db", "page_title": title, "performer": {"user_text": f"u{i}", "user_is_bot": bot}}
    if i % 2:
        doc["comment"] = None
    return json.dumps(doc)


def test_event_ingest_restart_and_csv_round_trip(spark, scratch):
    landing = f"{scratch}/landing"
    rows = [(i, i // 3, "message", _event(i, t)) for i, t in enumerate(AWKWARD_TITLES)]
    rows += [(100, 0, "message", rows[0][3])]                        # a redelivered copy
    rows += [(101, 1, "ping", ""), (102, 1, "message", "{truncated")]
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[1], []).append(r)
    for b in sorted(by_batch):
        _land(spark, landing, by_batch[b], pe.FEED_LINE_SCHEMA, b)
        pe.ingest_page_events(spark, landing, f"{scratch}/table", f"{scratch}/ck1",
                              max_files_per_trigger=1)
    table = pe.ingest_page_events(spark, landing, f"{scratch}/table", f"{scratch}/ck1")
    from tidemark.operators.events import flatten_page_events

    expected = flatten_page_events(spark.read.parquet(landing), keep=()).select(*FLAT_EVENT_COLUMNS)
    exp_rows = [tuple(r) for r in expected.collect()]
    assert len(exp_rows) == len(AWKWARD_TITLES) + 1
    assert_same_rows([tuple(r) for r in table.select(*FLAT_EVENT_COLUMNS).collect()], exp_rows)

    pe.archive_page_events(spark, landing, f"{scratch}/archive", f"{scratch}/ck2",
                           max_files_per_trigger=1)
    back = pe.read_event_archive(spark, f"{scratch}/archive")
    assert back.schema == FLAT_EVENT_SCHEMA
    assert_same_rows([tuple(r) for r in back.collect()], exp_rows)
    titles = {r.page_title for r in back.collect()}
    assert {"", "NA", "null", None, "line\nbreak"} <= titles


def test_csv_folder_loader_takes_backlog_once_and_ignores_other_files(spark, scratch):
    from tidemark.sources.csv import write_csv

    incoming = f"{scratch}/incoming"
    df = spark.createDataFrame(
        [("db", "d", "s", T0, "t,1", "u", True, False)], FLAT_EVENT_SCHEMA)
    write_csv(df, incoming)
    spark.createDataFrame([("x",)], "v string").write.mode("append").text(incoming)
    write_csv(df, f"{incoming}/nested")
    first = pe.load_csv_folder(spark, incoming, f"{scratch}/t", f"{scratch}/ck", FLAT_EVENT_SCHEMA)
    assert first.count() == 1
    write_csv(df.withColumn("page_title", F.lit("second")), incoming)
    again = pe.load_csv_folder(spark, incoming, f"{scratch}/t", f"{scratch}/ck", FLAT_EVENT_SCHEMA)
    again = pe.load_csv_folder(spark, incoming, f"{scratch}/t", f"{scratch}/ck", FLAT_EVENT_SCHEMA)
    assert sorted(r.page_title for r in again.collect()) == ["second", "t,1"]


def test_fan_out_branch_restarted_alone_changes_nothing(spark, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    _land_ponds(spark, landing)
    archive, averages = ps.fan_out(spark, landing, run, max_files_per_trigger=1)
    archived = sorted(tuple(r) for r in archive.collect())
    avg_rows = _avg_by_window(averages)
    again = ps.archive_readings(spark, landing, f"{run}/archive", f"{run}/checkpoint-archive")
    assert sorted(tuple(r) for r in again.collect()) == archived
    rerun = ps.window_averages_complete(spark, landing, f"{run}/averages",
                                        f"{run}/checkpoint-averages")
    assert _avg_by_window(rerun) == avg_rows
    assert len(archived) == sum(len(b) for b in LATE_BATCHES)


def test_running_watermark_over_many_blocks_of_batches(spark):
    """The carried time, blocks and batches without a time all count."""
    times = {b: None if b % 7 == 0 else (b * 37) % 101 for b in range(2, 60, 3)}
    latest = spark.createDataFrame([(b, None if t is None else T0 + dt.timedelta(minutes=t)) for b, t in times.items()],
                                   "batch_no int, latest timestamp")
    found = dict(wm.watermarks(latest, "batch_no", before=T0 + dt.timedelta(minutes=20), block=4).collect())
    top = 20
    for b, t in times.items():
        assert found[b] == T0 + dt.timedelta(minutes=top, seconds=-15)
        top = max(top, t or 0)
    first = dict(wm.watermarks(latest, "batch_no", block=4).collect())
    assert first[2] is None and first[8] == T0 + dt.timedelta(minutes=84, seconds=-15)


def _named(i, title, event):
    import json

    doc = json.loads(_event(i, title))
    doc["meta"]["id"] = event
    return json.dumps(doc)


@pytest.mark.parametrize("stops", [(4,), (1, 2, 3, 4)])
def test_events_are_stored_once_however_late_a_copy_comes(spark, scratch, stops):
    """Made-up events: copies in one batch, in later batches and with other values; some without an id."""
    batches = [
        [(3, _named(0, "later line", "a")), (1, _named(1, "first", "a")), (2, _named(2, "x", "A")), (4, _event(3, "no id"))],
        [(5, _named(4, "copy", "a")), (6, _named(5, "y", "b "))],
        [(7, _event(3, "no id")), (8, _named(6, "z", 7))],
        [(1, _named(1, "first", "a")), (6, _named(5, "y", "b ")), (9, _named(7, "copy", "7")), (10, _named(8, "w", "b"))]]
    for start, stop in zip((0, *stops), stops):
        for b in range(start, stop):
            rows = [(line, b, "message", data) for line, data in batches[b]]
            _land(spark, f"{scratch}/landing", rows, pe.FEED_LINE_SCHEMA, b)
        for _ in range(2):  # a restart with nothing new
            table = pe.deduplicate_page_events(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck")
    assert sorted((r.line_id, r.event_id, r.page_title) for r in table.collect()) == [
        (1, "a", "first"), (2, "A", "x"), (4, None, "no id"), (6, "b ", "y"), (7, None, "no id"), (8, "7", "z"),
        (10, "b", "w")]


def test_device_csv_files_skip_each_header(spark, scratch):
    folder = f"{scratch}/devices"
    os.makedirs(folder)
    header = ("pond_id,created_at,entry_id,temp_c,turbidity_ntu,dissolved_oxygen_g_ml,ph,"
              "ammonia_g_ml,nitrate_g_ml,population,fish_length_cm,fish_weight_g")
    for pond in (1, 2):
        with open(f"{folder}/pond{pond}.csv", "w") as fh:
            fh.write(header + "\n" + _pond_line(pond, 5, 20) + "\n" + _pond_line(pond, 6, 12.5) + "\n")
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("not a device file\n")
    stream = ps.stream_device_files(spark, folder)
    q = stream.writeStream.format("memory").queryName("device_rows").trigger(availableNow=True).start()
    q.awaitTermination()
    rows = spark.table("device_rows").collect()
    assert sorted((r.pond_id, r.temp_c) for r in rows) == [(1, 12.5), (1, 20.0), (2, 12.5), (2, 20.0)]


def test_device_files_are_loaded_once_line_by_line(spark, scratch):
    """Quotes, empty lines, header-like lines and old files come through; other files do not."""
    folder = f"{scratch}/devices"
    os.makedirs(f"{folder}/nested")
    line = _pond_line(1, 5, 20)
    files = {"a +%41é.csv": ["header", line, '"' + line, "", "header", line + "\r"], "only.csv": ["header"], "none.csv": [],
             "notes.txt": ["x", "y"], "nested/c.csv": ["x", "y"]}
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.writelines(text + "\n" for text in lines)
    os.utime(f"{folder}/a +%41é.csv", (time.time() - 30 * 86400,) * 2)
    load = lambda: ps.load_device_files(spark, folder, f"{scratch}/table", f"{scratch}/ck")
    load()
    with open(f"{folder}/new.csv", "w") as out:
        out.write(f"header\n{line}")  # without a last line feed
    load()
    assert sorted(((r.file_name, r.pond_id, r.temp_c) for r in load().collect()), key=str) == sorted(
        [("a +%41é.csv", 1, 20.0), ("a +%41é.csv", None, 20.0), ("a +%41é.csv", None, None), ("a +%41é.csv", None, None),
         ("a +%41é.csv", 1, 20.0), ("new.csv", 1, 20.0)], key=str)


def _oxygen_rows(batch_no, levels):
    """Made-up readings of one pond: (half-minute, oxygen level)."""
    at = lambda n: (T0 + dt.timedelta(seconds=30 * n)).strftime("%Y-%m-%d %H:%M:%S")
    return [(100 * batch_no + i, "pond1.csv", 100 * batch_no + i, batch_no, f"1,{at(n)},1,20,5,{level},7,0.5,10,50,1,1")
            for i, (n, level) in enumerate(levels, 1)]


def test_oxygen_alarms_are_corrected_by_late_readings(spark, scratch):
    """An open alarm is reported, closed later, split by a late recovery and, at last, taken back."""
    batches = [
        ([(0, 5), (1, 3.5), (2, 4.2), (4, 3.0)], [(1, None, 3.0, 2)]),
        ([(2881, 4.5), (2882, 3.9), (2883, "nan")], [(1, 2881, 3.0, 2), (2882, None, 3.9, 1)]),
        ([(3, 4.6)], [(1, 3, 3.5, 1), (4, 2881, 3.0, 1), (2882, None, 3.9, 1)]),
        ([(1, 9), (4, 9), (2882, 9)], []),
    ]
    for number, (levels, expected) in enumerate(batches):
        _land(spark, f"{scratch}/landing", _oxygen_rows(number, levels), ps.DEVICE_LINE_SCHEMA, number)
        for _ in range(2):  # a restart with nothing new
            alarms = ps.stream_oxygen_alarms(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", partitions=2)
        when = lambda t: None if t is None else round((t - T0).total_seconds() / 30)
        assert sorted((when(r.opened_at), when(r.closed_at), round(r.lowest_level, 5), r.low_windows)
                      for r in alarms.collect()) == expected


def test_late_events_extend_and_join_sessions(spark, scratch):
    """Made-up edits: 30 minutes apart is a new session; a late event joins two; a copy counts once."""
    import json

    def edit(number, minutes, user="Ann", domain="a"):
        event = json.loads(_named(0, "page", f"e{number}"))
        event["meta"] |= {"dt": (T0 + dt.timedelta(minutes=minutes)).isoformat() + "Z", "domain": domain, "stream": "page-create"}
        event["performer"] = {"user_text": user}
        return number, json.dumps(event)

    batches = [
        ([edit(1, 0), edit(2, 29.99, domain="b"), edit(3, 60), edit(4, 60, "ann")],
         [("Ann", 0, 29.99, 2, 2), ("Ann", 60, 60, 1, 1), ("ann", 60, 60, 1, 1)]),
        ([edit(5, 90), edit(1, 0)], [("Ann", 0, 29.99, 2, 2), ("Ann", 60, 60, 1, 1), ("Ann", 90, 90, 1, 1), ("ann", 60, 60, 1, 1)]),
        ([edit(6, 45), edit(7, -10)], [("Ann", -10, 60, 5, 2), ("Ann", 90, 90, 1, 1), ("ann", 60, 60, 1, 1)]),
    ]
    for number, (events, expected) in enumerate(batches):
        rows = [(line, number, "message", data) for line, data in events]
        _land(spark, f"{scratch}/landing", rows, pe.FEED_LINE_SCHEMA, number)
        for _ in range(2):
            sessions = pe.editor_sessions(spark, f"{scratch}/landing", f"{scratch}/run", partitions=2)
        minutes = lambda t: round((t - T0).total_seconds() / 60, 2)
        assert sorted((r.user_text, minutes(r.started_at), minutes(r.ended_at), r.events, r.domains)
                      for r in sessions.collect()) == expected
        assert all(r.pages_created == r.events and r.pages_deleted == 0 for r in sessions.collect())
