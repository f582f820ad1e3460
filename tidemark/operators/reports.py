"""Measure reports: grouped totals, optionally with subtotals along a hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measure_report(df: DataFrame, by: Sequence[str], measures: dict[str, Column],
                   subtotals: bool = False, level: str = "level") -> DataFrame:
    """Totals of ``measures`` per combination of ``by``.

    With ``subtotals`` the groups roll up along ``by`` from right to left (each
    prefix of the list, down to a grand total), and ``level`` counts the columns
    rolled up in a row: 0 for the finest rows up to ``len(by)`` for the total.
    Partial aggregates are combined map-side, so a very frequent group costs no
    more than any other.
    """
    aggs = [m.alias(name) for name, m in measures.items()]
    if not subtotals:
        return df.groupBy(*by).agg(*aggs)
    rolled = sum((F.grouping(c) for c in by), F.lit(0)).cast("int").alias(level)
    return df.rollup(*by).agg(rolled, *aggs).select(*by, level, *measures)
