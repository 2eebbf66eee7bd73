"""Transform feed polls and item responses into story rows and story messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.functions.json_fields import (
    WRITE_NULLS,
    is_empty_object,
    parse_json_object,
    extract_typed_fields,
)
from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.sources.schemas import ITEM_SCHEMA, MESSAGE_SCHEMA, STORY_SCHEMA

FEEDS = ("top", "new", "best")
NEWEST_PER_POLL = 30

# Default values for keys missing from an item payload.
_FIELD_DEFAULTS = {"score": 0, "descendants": 0, "url": ""}


def explode_feed_entries(polls: DataFrame, *feeds: str) -> DataFrame:
    """Explode polls of ``feeds`` into one row per non-null ``id``, with a 1-based ``position``."""
    return (
        polls.filter(F.col("feed").isin(*feeds))
        .select("*", F.posexplode("ids").alias("position", "id"))
        .filter(F.col("id").isNotNull())
        .withColumn("position", F.col("position") + 1)
    )


def listed_ids(polls: DataFrame) -> DataFrame:
    """Return the distinct ids in the top, new and best feeds."""
    return explode_feed_entries(polls, *FEEDS).select("id").distinct()


def feed_history(polls: DataFrame) -> DataFrame:
    """Return each story's poll count per feed, best top position, and first and last seen times."""
    # Explode each poll's distinct ids for counting, followed by the original list for positions
    # (top feed only). This avoids a shuffle by poll.
    top_ids = F.when(F.col("feed") == "top", F.col("ids")).otherwise(F.array())
    distinct_ids = F.array_distinct("ids")
    combined = polls.withColumns(
        {"ids": F.concat(distinct_ids, top_ids), "skip": F.array_size(distinct_ids)}
    )
    top_position = F.col("position") - F.col("skip")
    counted_feed = F.when(top_position < 1, F.col("feed"))
    return (
        explode_feed_entries(combined, *FEEDS)
        .groupBy("id")
        .agg(
            *[
                F.count_if(counted_feed == feed).alias(f"{feed}_polls")
                for feed in FEEDS
            ],
            F.min(F.when(top_position >= 1, top_position)).alias("top_position"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
        )
    )


def truncate_new_feed_polls(polls: DataFrame, n: int = NEWEST_PER_POLL) -> DataFrame:
    """Return polls of the new feed, each truncated to its first ``n`` ids."""
    return polls.filter(F.col("feed") == "new").withColumn("ids", F.slice("ids", 1, n))


def newest_ids(polls: DataFrame, n: int = NEWEST_PER_POLL) -> DataFrame:
    """Return ``(id, polled_at)`` for the first ``n`` entries in each poll of the new feed."""
    return explode_feed_entries(truncate_new_feed_polls(polls, n), "new").select(
        "id", "polled_at"
    )


def validate_item_payloads(items: DataFrame) -> DataFrame:
    """Return ``(id, sound)``, where ``sound`` is true if the payload is a valid JSON object."""
    return items.select(
        "id",
        parse_json_object(F.col("payload"), ITEM_SCHEMA[:1]).isNotNull().alias("sound"),
    )


def listed_stories(polls: DataFrame, items: DataFrame) -> DataFrame:
    """Return one parsed story per listed id whose item payload is a JSON object."""
    listed_items = items.join(listed_ids(polls), "id", "left_semi")
    return _parse_items(listed_items, ITEM_SCHEMA).select(STORY_SCHEMA.names)


def story_updates(items: DataFrame) -> DataFrame:
    """Parse non-empty items into story updates keyed by the requested id, including ``deleted``."""
    non_empty_items = items.filter(~is_empty_object(F.col("payload")))
    return (
        _parse_items(non_empty_items, ITEM_SCHEMA)
        .withColumn("id", F.col("polled_id"))
        .drop("polled_id")
    )


def encode_messages(items: DataFrame) -> DataFrame:
    """Encode each JSON object item as a message with ``polled_id``, its fields and ``value``."""
    message_json = F.to_json(F.struct(*MESSAGE_SCHEMA.names), WRITE_NULLS)
    return _parse_items(items, MESSAGE_SCHEMA).withColumn(
        "value", message_json.cast("binary")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the fields parsed from each message's ``value``; all four are null if it is malformed."""
    record = parse_json_object(
        F.try_validate_utf8(F.col("value").cast("string")), MESSAGE_SCHEMA
    )
    parsed = messages.withColumn("record", with_pushdown_barrier(record))
    return parsed.select(
        *messages.columns, *extract_typed_fields(F.col("record"), MESSAGE_SCHEMA)
    )


def _parse_items(items: DataFrame, schema: StructType) -> DataFrame:
    record = with_pushdown_barrier(parse_json_object(F.col("payload"), schema))
    return (
        items.select(F.col("id").alias("polled_id"), record.alias("record"))
        .filter(F.col("record").isNotNull())
        .select(
            "polled_id", *extract_typed_fields(F.col("record"), schema, _FIELD_DEFAULTS)
        )
        .withColumnRenamed("descendants", "comments")
    )
