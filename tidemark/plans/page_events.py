"""Batch jobs over raw page-event feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import events as ev
from tidemark.operators import watermark as wm
from tidemark.sources.parquet import read_table


def page_event_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "page_event_lines",
                      ["line_id", "batch_no", "kind", "data"])


def filter_event_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines of the message kind, unchanged."""
    return ev.filter_event_kind(page_event_lines(spark, source_dir))


def drop_malformed_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines whose data is a JSON object, unchanged."""
    return ev.drop_malformed_json(page_event_lines(spark, source_dir))


def drop_canary_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON-object lines without test traffic, with their domain."""
    lines = ev.drop_malformed_json(page_event_lines(spark, source_dir))
    with_domain = lines.select("line_id", F.from_json("data", ev.RAW_EVENT_SCHEMA)
                               .getField("meta").getField("domain").alias("domain"))
    return ev.drop_canary(with_domain, F.col("domain"))


def comment_key_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each JSON-object line, whether its top level has a comment key."""
    lines = ev.drop_malformed_json(page_event_lines(spark, source_dir))
    return lines.select("line_id", ev.json_key_present("data", "comment").alias("comment"))


def flatten_page_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept messages as flat records with their line id."""
    return ev.flatten_page_events(page_event_lines(spark, source_dir))


def encode_page_event_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flat record as one JSON line keeping null fields."""
    flat = flatten_page_event(spark, source_dir)
    return flat.select("line_id", ev.json_lines_encode(flat).alias("json"))


def page_events_by_domain_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed events, bot events and commented events per domain, stream and hour."""
    flat = flatten_page_event(spark, source_dir)
    return (flat.groupBy("domain", "stream", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("user_is_bot")).alias("bot_events"),
                 F.count_if(F.col("comment")).alias("with_comment")))


def bot_share_by_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, distinct editors and the share of bot events per domain."""
    flat = flatten_page_event(spark, source_dir)
    known = F.count(F.col("user_is_bot"))
    return (flat.groupBy("domain")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_text").alias("editors"),
                 F.count_if(F.col("user_is_bot")).alias("_bots"), known.alias("_known"))
            .select("domain", "events", "editors",
                    F.when(F.col("_known") > 0, F.col("_bots") / F.col("_known"))
                    .cast("double").alias("bot_share")))




def late_event_share_by_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per domain, the events with a time and the share that arrived behind the watermark of their batch."""
    flat = ev.flatten_page_events(page_event_lines(spark, source_dir), keep=("batch_no",)) \
        .select("batch_no", "domain", "timestamp")
    marked = flat.join(wm.watermark_per_batch(flat, "batch_no", "timestamp"), "batch_no", "left")
    counts = marked.groupBy("domain").agg(F.count("timestamp").alias("events"),
                                          F.count_if(F.col("timestamp") < F.col("watermark")).alias("late_events"))
    return counts.withColumn("late_share", F.when(F.col("events") > 0, F.col("late_events") / F.col("events")))


def deletion_lag(events: DataFrame) -> DataFrame:
    """Each page creation with the first deletion before the page is created again, and the time between.

    ``events`` has line_id, database, page_title, stream, timestamp and user_is_bot.  Rows without
    a page or time are left out.  Event time decides, so the order of arrival does not matter.
    """
    at = F.unix_micros("timestamp")
    known = events.where(F.col("database").isNotNull() & F.col("page_title").isNotNull() & F.col("timestamp").isNotNull()
                         & F.col("stream").isin("page-create", "page-delete"))
    # From the last event of a page backwards, so that what follows an event is a growing frame.
    later = Window.partitionBy("database", "page_title").orderBy(-at)
    created, deleted = (F.when(F.col("stream") == f"page-{kind}", F.col("timestamp")) for kind in ("create", "delete"))
    paired = known.select(
        "line_id", "database", "page_title", "user_is_bot", "stream", F.col("timestamp").alias("created_at"),
        F.min(created).over(later.rangeBetween(Window.unboundedPreceding, -1)).alias("_again"),
        F.min(deleted).over(later.rangeBetween(Window.unboundedPreceding, 0)).alias("_deleted"))
    gone = F.when(F.col("_again").isNull() | (F.col("_deleted") < F.col("_again")), F.col("_deleted"))
    return paired.where("stream = 'page-create'").select(
        "line_id", "database", "page_title", "user_is_bot", "created_at", gone.alias("deleted_at"),
        ((F.unix_micros(gone) - F.unix_micros("created_at")) / 1_000_000).alias("lifetime_seconds"))
