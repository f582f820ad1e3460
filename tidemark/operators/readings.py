"""Sensor readings: typing delimited lines, event-time windows, averages and replay pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import lenient_float, lenient_int, local_timestamp

#: The twelve positional fields of a pond sensor line, in order.
POND_READING_SCHEMA = T.StructType([
    T.StructField("pond_id", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("entry_id", T.IntegerType()),
    T.StructField("temp_c", T.FloatType()),
    T.StructField("turbidity_ntu", T.IntegerType()),
    T.StructField("dissolved_oxygen_g_ml", T.FloatType()),
    T.StructField("ph", T.FloatType()),
    T.StructField("ammonia_g_ml", T.FloatType()),
    T.StructField("nitrate_g_ml", T.FloatType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("fish_length_cm", T.FloatType()),
    T.StructField("fish_weight_g", T.FloatType()),
])
POND_READING_COLUMNS = [f.name for f in POND_READING_SCHEMA.fields]
#: The five water measures averaged per window.
WATER_MEASURES = ("temp_c", "dissolved_oxygen_g_ml", "ph", "ammonia_g_ml", "nitrate_g_ml")


def typed_field(field: Column, dtype: T.DataType) -> Column:
    """Type one text field leniently: unparseable text gives null, never an error."""
    if isinstance(dtype, T.IntegerType):
        return lenient_int(field)
    if isinstance(dtype, T.FloatType):
        return lenient_float(field)
    if isinstance(dtype, T.TimestampType):
        return local_timestamp(field)
    return field.cast(dtype)


def parse_delimited(df: DataFrame, col: str, schema: T.StructType, sep: str = ",",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Split unquoted delimited text and type each position.

    One trailing carriage return is removed.  Field i fills the i-th column; a
    missing field is null and extra fields are ignored.  Fields that do not parse
    as their type are null (see ``tidemark.functions.parse``).

    The typed fields leave through a one-row generator (``inline`` of a one-element
    array).  Filters on parsed values cannot reach the scan anyway, and without the
    generator Catalyst would copy the whole parse into every pushed-down condition,
    re-parsing each line once per condition.  The row is built in the projection before it:
    generated code evaluates that far faster than an expression inside a generator.
    """
    line = F.col(col)
    text = F.when(line.endswith("\r"), F.expr(f"substring({col}, 1, length({col}) - 1)")).otherwise(line)
    parts = F.split(text, "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep, -1)
    fields = [F.get(F.col("_parts"), i) for i in range(len(schema.fields))]
    typed = F.struct(*[F.col(k) for k in keep],
                     *[typed_field(f, s.dataType).alias(s.name) for f, s in zip(fields, schema.fields)])
    return df.select(*keep, parts.alias("_parts")).select(typed.alias("_row")).select(F.inline(F.array("_row")))


def parse_pond_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Typed pond readings from raw device lines; header lines (line_no 0) are skipped."""
    return parse_delimited(lines.where(F.col("line_no") != 0), "line", POND_READING_SCHEMA,
                           keep=keep)


def grouped_avg(df: DataFrame, keys: Sequence[str | Column],
                measures: Sequence[str] = WATER_MEASURES) -> DataFrame:
    """``avg_<m>`` per group over non-null values (NaN propagates, all null gives null)."""
    return df.groupBy(*keys).agg(*[F.avg(m).alias(f"avg_{m}") for m in measures])


def time_window(time_col: str, size: str = "30 seconds", slide: str | None = None) -> Column:
    """Epoch-aligned ``[start, end)`` window(s) of the event time."""
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def flatten_window(df: DataFrame, col: str = "window") -> DataFrame:
    """Replace the window struct with ``start`` and ``end`` columns."""
    rest = [c for c in df.columns if c != col]
    return df.select(F.col(f"{col}.start").alias("start"), F.col(f"{col}.end").alias("end"), *rest)


def page_per_key(df: DataFrame, key: str, order_by: str, offset: int = 0,
                 limit: int = 5) -> DataFrame:
    """Rows ``offset+1`` to ``offset+limit`` of each key in ``order_by`` order.

    The rank filter lets Spark cut each key's rows to ``offset+limit`` before the
    window is finished, so a large key costs no more than the page.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return (df.withColumn("_pos", rank)
            .where((F.col("_pos") > offset) & (F.col("_pos") <= offset + limit))
            .drop("_pos"))


def sequence_gaps(df: DataFrame, key: str, number: str, time: str, block: int = 1 << 16) -> DataFrame:
    """Runs of whole numbers that a key skips between its smallest and largest ``number``.

    Returns per run: key, ``first_missing``, ``last_missing``, ``missing`` (how many) and the
    earliest ``time`` at the numbers on either side.  Repeated numbers and their order do not
    matter.  Neighbours are compared within blocks of numbers, and then the ends of a key's
    blocks with each other, so that a key with very many numbers is spread over many tasks.
    """
    seen = df.where(F.col(key).isNotNull() & F.col(number).isNotNull()).groupBy(key, F.col(number).cast("long").alias("n")) \
        .agg(F.min(time).alias("at")).select(key, F.struct("n", "at").alias("here"), F.floor(F.col("n") / block).alias("block"))
    within = seen.select(key, "here", F.lead("here").over(Window.partitionBy(key, "block").orderBy("here.n")).alias("next"))
    ends = seen.groupBy(key, "block").agg(F.min("here").alias("first"), F.max("here").alias("here"))
    between = ends.select(key, "here", F.lead("first").over(Window.partitionBy(key).orderBy("block")).alias("next"))
    gap = F.col("next.n") - F.col("here.n") - 1
    kind = df.schema[number].dataType
    return within.unionByName(between).where(gap > 0).select(
        key, (F.col("here.n") + 1).cast(kind).alias("first_missing"), (F.col("next.n") - 1).cast(kind).alias("last_missing"),
        gap.alias("missing"), F.col("here.at").alias("last_seen_at"), F.col("next.at").alias("next_seen_at"))


def last_before(df: DataFrame, key: str, time: str, column: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``column`` of the key's rows before each row, by ``time``.

    Rows are compared within a day, and days of a key with each other by one row a day, so that a
    key with a long history is spread over many tasks.  ``key`` and ``time`` must not be null.
    """
    days = df.withColumn("_day", F.to_date(time))
    within = Window.partitionBy(key, "_day").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    ends = days.groupBy(key, "_day").agg(
        F.max_by(column, F.when(F.col(column).isNotNull(), F.col(time))).alias("_last"))
    carried = ends.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return (days.withColumn("_within", F.last(column, ignorenulls=True).over(within)).join(carried, [key, "_day"])
            .withColumn(name, F.coalesce("_within", "_carried")).drop("_day", "_within", "_carried"))


def oxygen_alarms(averages: DataFrame, low: float = 4.0, recovered: float = 4.5) -> DataFrame:
    """Alarms of ponds short of oxygen, from window averages.

    A level below ``low`` opens an alarm and one of ``recovered`` or more closes it; levels in
    between change nothing.  Windows without a pond or level are left out.  Returns pond_id,
    opened_at, closed_at (null while open), lowest_level and low_windows (those below ``low``).
    """
    level = F.col("avg_dissolved_oxygen_g_ml")
    levels = averages.where(F.col("pond_id").isNotNull() & level.isNotNull() & ~F.isnan(level)).select(
        "pond_id", "start", level.alias("level"),
        F.when(level < low, True).when(level >= recovered, False).alias("alarming"))
    known = last_before(levels, "pond_id", "start", "alarming", "was_alarming")
    was = F.coalesce("was_alarming", F.lit(False))
    opening = F.when(F.col("alarming") & ~was, F.col("start"))
    marked = known.withColumn("opening", opening).withColumn("closes", was & ~F.coalesce("alarming", F.lit(True)))
    alarms = last_before(marked, "pond_id", "start", "opening", "opened_before").where(
        F.coalesce("alarming", was) | F.col("closes"))
    return alarms.groupBy("pond_id", F.coalesce("opening", "opened_before").alias("opened_at")).agg(
        F.max(F.when(F.col("closes"), F.col("start"))).alias("closed_at"),
        F.min(F.when(~F.col("closes"), F.col("level"))).alias("lowest_level"),
        F.count_if(F.col("level") < low).alias("low_windows"))
