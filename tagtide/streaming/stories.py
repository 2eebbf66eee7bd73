"""Streaming story pipeline: feed polls to messages, and messages to files and tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import DAY, HOUR, period_start
from tagtide.operators.crosslinks import find_tag_mentions
from tagtide.operators.stories import decode_messages, encode_messages, newest_ids
from tagtide.sources.ranges import covering_ranges, overlaps_ranges
from tagtide.sources.schemas import MESSAGE_SCHEMA
from tagtide.sources.scratch import cached
from tagtide.sources.stored import KeyedTable
from tagtide.sources.topics import Topic
from tagtide.streaming.jobs import (
    TRIGGER_INTERVAL,
    StreamJob,
    append_json,
    deduplicate_stream,
    start,
    upsert_aggregates,
)

_SENT_MESSAGES_SCHEMA = (
    "polled_id BIGINT, id BIGINT, title STRING, score BIGINT, time BIGINT, value BINARY"
)


def publish_new_stories(
    polls: DataFrame,
    read_items: Callable[[], DataFrame],
    topic: Topic,
    folder: str,
    every: str | None = TRIGGER_INTERVAL,
    remember: str | None = None,
) -> StreamJob:
    """Publish each story the first time it appears among the newest entries of the new feed.

    ``read_items`` is called for every batch to pick up items ingested since the job started. An
    item must arrive before the poll that references it, because ids are never retried. Messages are
    persisted before publishing, so a replayed batch sends identical messages.

    Deduplication state is kept indefinitely. Set ``remember`` (e.g. ``"7 days"``) to bound it with
    a watermark, at the cost of dropping polls later than that and resending stories listed longer.
    """
    sent_table = KeyedTable(
        polls.sparkSession, f"{folder}/sent", _SENT_MESSAGES_SCHEMA, ["polled_id"]
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.select("id")) as ids:
            candidate_items = read_items().filter(
                overlaps_ranges(covering_ranges(ids), "id")
            )
            items = candidate_items.join(ids, "id", "left_semi")
            topic.publish(sent_table.apply(encode_messages(items), batch_id), batch_id)

    watermark = ("polled_at", remember) if remember else None
    writer = deduplicate_stream(
        newest_ids(polls), ["id"], watermark
    ).writeStream.foreachBatch(publish_batch)
    return StreamJob([start(writer, folder, "publish", every)], sent_table.read)


def forward_messages(
    messages: DataFrame, topic: Topic, folder: str, every: str | None = TRIGGER_INTERVAL
) -> StreamJob:
    """Publish a stream's ``value`` bytes to ``topic`` and store what a subscriber receives."""
    publisher = start(
        messages.writeStream.foreachBatch(topic.publish), folder, "forward", every
    )
    if every is None:
        publisher.awaitTermination()
    subscriber = append_json(
        topic.subscribe(messages.sparkSession), folder, "received", every
    )
    return StreamJob([publisher, *subscriber.queries], subscriber.read)


def ingest_messages(
    messages: DataFrame, folder: str, every: str | None = TRIGGER_INTERVAL
) -> StreamJob:
    """Append one decoded row per message to JSON Lines, without filtering or deduplication."""
    return append_json(
        decode_messages(messages).select(MESSAGE_SCHEMA.names), folder, "landed", every
    )


def publish_and_land(
    polls: DataFrame,
    read_items: Callable[[], DataFrame],
    topic: Topic,
    folder: str,
    every: str | None = TRIGGER_INTERVAL,
) -> StreamJob:
    """Start :func:`publish_new_stories` and :func:`ingest_messages`, connected by ``topic``."""
    publisher = publish_new_stories(polls, read_items, topic, folder, every)
    if every is None:
        publisher.wait()
    return ingest_messages(
        topic.subscribe(polls.sparkSession), folder, every
    ).alongside(publisher)


def ingest_distinct_stories(
    messages: DataFrame, folder: str, every: str | None = TRIGGER_INTERVAL
) -> StreamJob:
    """Append stories deduplicated by id, routing raw messages without an id to ``quarantine``."""
    decoded = decode_messages(messages)
    invalid_messages = decoded.filter(F.col("id").isNull()).select(messages.columns)
    stories = deduplicate_stream(
        decoded.filter(F.col("id").isNotNull()).select(MESSAGE_SCHEMA.names), ["id"]
    )
    quarantine_job = append_json(invalid_messages, folder, "quarantine", every)
    return append_json(stories, folder, "distinct_stories", every).alongside(
        quarantine_job
    )


def upsert_latest_stories(
    messages: DataFrame, folder: str, every: str | None = TRIGGER_INTERVAL
) -> StreamJob:
    """Upsert each story's latest state, by broker append time, along with its message count."""
    state = F.struct(
        "appended_at", "msg_partition", "msg_offset", "title", "score", "time"
    )
    latest = (
        decode_messages(messages)
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(state).alias("last"), F.count("*").alias("messages"))
        .select(
            "id",
            "last.title",
            "last.score",
            "last.time",
            "last.appended_at",
            "messages",
        )
    )
    return upsert_aggregates(latest, ["id"], folder, "latest_stories", every)


def track_hourly_stats(
    messages: DataFrame, folder: str, every: str | None = TRIGGER_INTERVAL
) -> StreamJob:
    """Maintain the message count, exact distinct story count and max score per posting hour."""
    valid_messages = (
        decode_messages(messages)
        .filter(F.col("id").isNotNull() & (F.col("time") >= 0))
        .select(period_start(F.col("time"), HOUR).alias("hour_start"), "id", "score")
    )
    # Streaming does not support distinct counts, so add one marker row per story and hour.
    story_markers = deduplicate_stream(
        valid_messages.drop("score"), ["hour_start", "id"]
    ).withColumn("first", F.lit(1))
    hourly_stats = (
        valid_messages.unionByName(story_markers, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            F.count_if(F.col("first").isNull()).alias("messages"),
            F.count("first").alias("stories"),
            F.max("score").alias("max_score"),
        )
    )
    return upsert_aggregates(
        hourly_stats, ["hour_start"], folder, "hourly_stats", every
    )


def track_tag_mentions(
    messages: DataFrame,
    popular_tags: DataFrame,
    folder: str,
    every: str | None = TRIGGER_INTERVAL,
    window_seconds: int = DAY,
    slide_seconds: int = 6 * HOUR,
) -> StreamJob:
    """Maintain title mention counts per sliding window for each tag in a static ranking.

    Windows are computed on epoch seconds, since a producer's time may overflow a timestamp.
    """
    valid_messages = decode_messages(messages).filter(F.col("time") >= 0)
    latest_start = period_start(F.col("time"), slide_seconds)
    window_starts = F.sequence(
        latest_start, F.col("time") - window_seconds + 1, F.lit(-slide_seconds)
    )
    mention_counts = (
        find_tag_mentions(valid_messages, F.col("title"), popular_tags, "time")
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start", "tag")
        .agg(F.count("*").alias("mentions"))
    )
    return upsert_aggregates(
        mention_counts, ["window_start", "tag"], folder, "tag_mentions", every
    )
