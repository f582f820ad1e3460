"""Page-event shaping: filter feed lines, drop junk and test traffic, flatten, encode.

All operators are stateless row transforms, so they run unchanged on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import has_top_level_key, is_json_object
from tidemark.functions.parse import iso_instant

#: The domain value that marks test traffic.
CANARY = "canary"

#: The nested paths read from one raw page event (missing keys give null).
RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("dt", T.StringType()),
    ])),
    T.StructField("database", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("performer", T.StructType([
        T.StructField("user_text", T.StringType()),
        T.StructField("user_is_bot", T.BooleanType()),
    ])),
])

#: The flat record every page event becomes.
FLAT_EVENT_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("user_text", T.StringType()),
    T.StructField("user_is_bot", T.BooleanType()),
    T.StructField("comment", T.BooleanType()),
])
FLAT_EVENT_COLUMNS = [f.name for f in FLAT_EVENT_SCHEMA.fields]

#: Text form of timestamps in JSON and CSV: ISO-8601 with microseconds and zone.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def filter_event_kind(df: DataFrame, col: str = "kind", kind: str = "message") -> DataFrame:
    """Keep feed lines of one kind (exact, case-sensitive)."""
    return df.where(F.col(col) == kind)


def drop_malformed_json(df: DataFrame, col: str = "data") -> DataFrame:
    """Keep lines whose payload is a JSON object."""
    return df.where(is_json_object(F.col(col)))


def drop_canary(df: DataFrame, domain: Column, marker: str = CANARY) -> DataFrame:
    """Drop events whose domain equals the marker exactly; null domains are kept."""
    return df.where(~domain.eqNullSafe(marker))


def json_key_present(col: str = "data", key: str = "comment") -> Column:
    """True when the top-level key exists, even with a null or empty value."""
    return has_top_level_key(F.col(col), key)


def flatten_json(df: DataFrame, col: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """Extract the eight flat fields from each raw event payload.

    Missing keys and mistyped values give null (a non-boolean ``user_is_bot`` is
    null, a numeric title becomes its text); the event time must be an ISO-8601
    instant with a zone.
    """
    e = F.from_json(F.col(col), RAW_EVENT_SCHEMA).alias("_e")
    parsed = df.select(*keep, e, json_key_present(col, "comment").alias("_comment"))
    return parsed.select(
        *keep,
        F.col("_e.database").alias("database"),
        F.col("_e.meta.domain").alias("domain"),
        F.col("_e.meta.stream").alias("stream"),
        iso_instant(F.col("_e.meta.dt")).alias("timestamp"),
        F.col("_e.page_title").alias("page_title"),
        F.col("_e.performer.user_text").alias("user_text"),
        F.col("_e.performer.user_is_bot").alias("user_is_bot"),
        F.col("_comment").alias("comment"),
    )


def flatten_page_events(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                        kind: str = "message", event_id: bool = False) -> DataFrame:
    """Messages that parse, without test traffic, as flat eight-field records.

    With ``event_id`` the feed's own id of the event (``meta.id``) leads the record.  The
    kind filter runs first and reaches the Parquet scan.  Each payload is then parsed three
    times, to check it, for its top-level keys and for the fields, behind a one-row
    generator: without it Catalyst would copy the parses into every pushed-down condition
    and parse each document several more times.
    """
    data = F.col("data")
    row = F.struct(*[F.col(k) for k in keep], F.json_object_keys(data).alias("_keys"),
                   is_json_object(data).alias("_whole"), F.from_json(data, RAW_EVENT_SCHEMA).alias("_e"))
    parsed = filter_event_kind(lines, kind=kind).select(row.alias("_row")).select(F.inline(F.array("_row")))
    flat = parsed.where("_whole").select(
        *keep,
        *([F.col("_e.meta.id").alias("event_id")] if event_id else []),
        F.col("_e.database").alias("database"),
        F.col("_e.meta.domain").alias("domain"),
        F.col("_e.meta.stream").alias("stream"),
        iso_instant(F.col("_e.meta.dt")).alias("timestamp"),
        F.col("_e.page_title").alias("page_title"),
        F.col("_e.performer.user_text").alias("user_text"),
        F.col("_e.performer.user_is_bot").alias("user_is_bot"),
        F.array_contains(F.col("_keys"), "comment").alias("comment"),
    )
    return drop_canary(flat, F.col("domain"))


def json_lines_encode(df: DataFrame, cols: list[str] | None = None) -> Column:
    """One JSON object per row with every field, nulls written as JSON null."""
    cols = cols or FLAT_EVENT_COLUMNS
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false",
                                       "timestampFormat": TIMESTAMP_TEXT})


def parse_json_typed(df: DataFrame, col: str, schema: T.StructType,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse JSON text into typed columns by field name.

    A mistyped field is null while the others parse; text that is not JSON gives
    a row of nulls.
    """
    parsed = F.from_json(F.col(col), schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"})
    return df.select(*keep, parsed.alias("_p")).select(*keep, "_p.*")
