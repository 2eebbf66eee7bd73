"""Streaming job that matches stories between the new and top feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import DAY
from tagtide.operators.skew import salted_join
from tagtide.operators.stories import explode_feed_entries
from tagtide.sources.stored import KeyedTable
from tagtide.streaming.jobs import TRIGGER_INTERVAL, StreamJob, start

_FEED_ENTRIES_SCHEMA = "id BIGINT, feed STRING, polled_at TIMESTAMP"
_MATCHES_SCHEMA = "id BIGINT, first_new TIMESTAMP, first_top TIMESTAMP"


def track_new_to_top(
    polls: DataFrame,
    folder: str,
    every: str | None = TRIGGER_INTERVAL,
    max_delay: int = DAY,
) -> StreamJob:
    """Track when each story first appears in the new feed and first reaches the top feed.

    Only top-feed entries up to ``max_delay`` seconds after the first new-feed entry count.

    A late poll can move ``first_new`` earlier and invalidate a match, which a stream-stream join
    cannot express. Feed entries are therefore stored, and each batch rematches only its own stories.
    """
    spark = polls.sparkSession
    entries_table = KeyedTable(
        spark, f"{folder}/sightings", _FEED_ENTRIES_SCHEMA, ["id", "feed", "polled_at"]
    )
    matches_table = KeyedTable(spark, f"{folder}/new_to_top", _MATCHES_SCHEMA, ["id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # For the new feed, only each story's earliest entry is needed.
        top_polled_at = F.when(F.col("feed") == "top", F.col("polled_at"))
        relevant_entries = batch_df.groupBy("id", "feed", top_polled_at).agg(
            F.min("polled_at").alias("polled_at")
        )
        affected_ids = entries_table.apply(relevant_entries, batch_id).select("id")
        matches_table.apply(
            _match_new_to_top(entries_table.matching(affected_ids), max_delay), batch_id
        )

    entries = explode_feed_entries(polls, "new", "top").select(
        "id", "feed", "polled_at"
    )
    query = start(
        entries.writeStream.foreachBatch(process_batch), folder, "new_to_top", every
    )
    return StreamJob([query], matches_table.read)


def _match_new_to_top(entries: DataFrame, max_delay: int) -> DataFrame:
    new_entries = entries.filter(F.col("feed") == "new")
    first_new_times = new_entries.groupBy("id").agg(
        F.min("polled_at").alias("first_new")
    )
    delay_micros = F.unix_micros("polled_at") - F.unix_micros("first_new")
    is_match = (F.col("feed") == "top") & delay_micros.between(0, max_delay * 1_000_000)
    return (
        salted_join(entries, first_new_times, ["id"])
        .groupBy("id", "first_new")
        .agg(F.min(F.when(is_match, F.col("polled_at"))).alias("first_top"))
    )
