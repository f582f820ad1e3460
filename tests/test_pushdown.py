"""Filters and column choices reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

from tests.conftest import data_dir
from tidemark.plans import page_events, ponds, star


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_kind_filter_is_pushed_to_the_scan(spark):
    plan = _plan(page_events.filter_event_kind(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,message)]" in plan


def test_header_lines_are_skipped_in_the_scan(spark):
    plan = _plan(ponds.parse_pond_line(spark, data_dir("sf0.001")))
    assert "Not(EqualTo(line_no,0))" in plan
    assert "ReadSchema: struct<line_id:bigint,line_no:int,line:string>" in plan


def test_only_needed_columns_are_read(spark):
    plan = _plan(star.sale_date_parts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<created_at:date>" in plan
