"""Streaming jobs that read from the tables in a data folder.

Each job processes the available files and returns its stored output. If ``every`` sets a trigger
interval, such as ``"10 seconds"``, it keeps running instead. Reusing ``output`` resumes the job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.stars import STAR_EVENT
from tagtide.operators.stories import decode_messages, truncate_new_feed_polls
from tagtide.plans.inputs import read_popular, read_vectors
from tagtide.sources.archive import stream_events
from tagtide.sources.schemas import MESSAGE_SCHEMA
from tagtide.sources.scratch import resolve_output_folder
from tagtide.sources.tables import read_table, stream_table
from tagtide.sources.topics import (
    SERVERS_SETTING,
    get_broker_topic,
    get_story_topic,
    stream_messages,
)
from tagtide.streaming import feeds, stars, stories, tags
from tagtide.streaming.replay import run_with_restart


def stream_publish_new_stories(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish stories to the story topic when they first appear in the new feed.

    Only the 30 newest ids in each poll are considered, and no id is published twice.

    Columns: polled_id, id, title, score, time, value.
    """
    output = resolve_output_folder(spark, output)
    polls = stream_table(spark, folder, "feed_polls")
    read_items = partial(read_table, spark, folder, "story_items")
    job = stories.publish_new_stories(
        polls, read_items, get_story_topic(spark, output), output, every
    )
    return job.wait().read().withColumn("value", F.col("value").cast("string"))


def stream_land_story_messages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the story topic as JSON Lines, one row per message.

    Messages are not filtered or deduplicated, so a malformed message becomes a row of nulls.

    Columns: id, title, score, time.
    """
    messages = stream_messages(spark, folder)
    return (
        stories.ingest_messages(messages, resolve_output_folder(spark, output), every)
        .wait()
        .read()
    )


def stream_stories_end_to_end(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the full pipeline, from feed polls through the story topic to ingested stories.

    Unless ``every`` is set, it processes the available polls with a stop and restart midway.

    Columns: id, title, score, time.
    """
    output = resolve_output_folder(spark, output)
    start_job = partial(
        stories.publish_and_land,
        read_items=partial(read_table, spark, folder, "story_items"),
        topic=get_story_topic(spark, output),
        folder=output,
        every=every,
    )
    polls = stream_table(spark, folder, "feed_polls")
    if every:
        return start_job(polls).wait().read()
    return run_with_restart(
        truncate_new_feed_polls(polls), "polled_at", output, start_job
    )


def broker_topic_delivery(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay recorded messages through a Kafka topic, restarting producer and consumer midway.

    Requires Spark's Kafka connector and a broker configured in ``spark.tagtide.kafka.servers``.
    Returns the messages that the consumer received.

    Columns: id, title, score, time, n_bytes.
    """
    topic = get_broker_topic(spark)
    if topic is None:
        raise RuntimeError(
            f"This job needs a Kafka broker; name it in {SERVERS_SETTING}"
        )
    output = resolve_output_folder(spark, output)
    start_job = partial(
        stories.forward_messages, topic=topic, folder=output, every=None
    )
    recorded = stream_table(spark, folder, "story_messages")
    received = decode_messages(
        run_with_restart(recorded, "appended_at", output, start_job)
    )
    return received.select(*MESSAGE_SCHEMA.names, F.length("value").alias("n_bytes"))


def stream_distinct_stories(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest story messages, deduplicated by story id.

    Messages without an id go to ``quarantine`` with their raw bytes, partition and offset.

    Columns: id, title, score, time.
    """
    messages = stream_messages(spark, folder)
    return (
        stories.ingest_distinct_stories(
            messages, resolve_output_folder(spark, output), every
        )
        .wait()
        .read()
    )


def stream_story_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest known state of each story into ``latest_stories``.

    Messages are ordered by broker timestamp, so a late arrival never overwrites a newer message.

    Columns: id, title, score, time, appended_at, messages.
    """
    messages = stream_messages(spark, folder)
    return (
        stories.upsert_latest_stories(
            messages, resolve_output_folder(spark, output), every
        )
        .wait()
        .read()
    )


def stream_hourly_story_stats(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``hourly_stats``: message count, distinct stories and maximum score per hour.

    ``hour_start`` is the start of the hour in which the story was posted, in epoch seconds.

    Columns: hour_start, messages, stories, max_score.
    """
    messages = stream_messages(spark, folder)
    return (
        stories.track_hourly_stats(
            messages, resolve_output_folder(spark, output), every
        )
        .wait()
        .read()
    )


def stream_tag_mentions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``tag_mentions``: how often story titles mention each popular tag.

    Uses one-day windows that slide every six hours. ``window_start`` is in epoch seconds.

    Columns: window_start, tag, mentions.
    """
    messages = stream_messages(spark, folder)
    popular = read_popular(spark, folder)
    job = stories.track_tag_mentions(
        messages, popular, resolve_output_folder(spark, output), every
    )
    return job.wait().read()


def stream_tag_trend(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``tag_counts`` from listing pages as they arrive.

    Only an article's latest version counts, so an edit that removes a tag decrements its count.

    Columns: tag, count.
    """
    pages = stream_table(spark, folder, "article_pages")
    stop_tags = read_table(spark, folder, "stop_tags")
    return (
        tags.track_tag_counts(
            pages, stop_tags, resolve_output_folder(spark, output), every
        )
        .wait()
        .read()
    )


def stream_established_tags(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``tag_beginnings`` from article files as they arrive.

    A tag becomes established, and eligible for training, at its fifth occurrence by publication
    time. Established tags where ``has_vector`` is false indicate that the model needs a refresh.

    Columns: tag, count, first_seen, established_at, has_vector.
    """
    articles = stream_table(spark, folder, "articles")
    stop_tags = read_table(spark, folder, "stop_tags")
    job = tags.track_established_tags(
        articles, stop_tags, resolve_output_folder(spark, output), every
    ).wait()
    tags_with_vectors = read_vectors(spark, folder).select(
        "tag", F.lit(True).alias("has_vector")
    )
    return (
        job.read().join(tags_with_vectors, "tag", "left").fillna({"has_vector": False})
    )


def stream_repo_stars(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``repo_stars``, the star count per day and repository, as archive files arrive.

    The archive repeats events across files, so they are deduplicated by id.

    Columns: day, repo, stars.
    """
    events = stream_events(spark, folder, STAR_EVENT)
    return (
        stars.track_daily_repo_stars(
            events, resolve_output_folder(spark, output), every
        )
        .wait()
        .read()
    )


def stream_star_waves(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``star_waves``: each repository's stars, sessionized with a one-hour maximum gap.

    Returns sessions with at least five stars. Timestamps are in epoch seconds.

    Columns: repo, first_star, last_star, stars.
    """
    star_stream = stream_table(spark, folder, "stars")
    return (
        stars.track_star_waves(star_stream, resolve_output_folder(spark, output), every)
        .wait()
        .read()
    )


def stream_new_to_top(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``new_to_top``: when each story first appeared in the new and top feeds.

    ``first_top`` is null unless the story reached the top feed within 24 hours.

    Columns: id, first_new, first_top.
    """
    polls = stream_table(spark, folder, "feed_polls")
    return (
        feeds.track_new_to_top(polls, resolve_output_folder(spark, output), every)
        .wait()
        .read()
    )
