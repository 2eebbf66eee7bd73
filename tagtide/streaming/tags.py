"""Streaming jobs that incrementally update tag counts as articles arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import parse_utc_seconds
from tagtide.operators.articles import (
    SEEN_TYPE,
    parse_article_versions,
    get_latest_versions,
)
from tagtide.operators.ranking import collect_ranked_list, top_n_per_key
from tagtide.operators.skipgram import MIN_COUNT
from tagtide.operators.tags import MIN_TAGS, build_corpus, explode_tags, with_clean_tags
from tagtide.sources.scratch import cached
from tagtide.sources.stored import CounterTable, KeyedTable
from tagtide.streaming.jobs import TRIGGER_INTERVAL, StreamJob, start

_FIRST_SEEN_SCHEMA = "tag STRING, count BIGINT, earliest ARRAY<BIGINT>"
_COUNTED_VERSIONS_SCHEMA = f"id BIGINT, seen {SEEN_TYPE}, tags ARRAY<STRING>"


def track_tag_counts(
    pages: DataFrame,
    stop_tags: DataFrame,
    folder: str,
    every: str | None = TRIGGER_INTERVAL,
) -> StreamJob:
    """Maintain counts of cleaned tags across the latest version of every crawled article.

    When a newer version arrives, the previous version's tag counts are retracted.
    """
    spark = pages.sparkSession
    versions_table = KeyedTable(
        spark, f"{folder}/counted_versions", _COUNTED_VERSIONS_SCHEMA, ["id"]
    )
    counts_table = CounterTable(
        spark, f"{folder}/tag_counts", "tag STRING, count BIGINT", ["tag"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tags = F.when(
            F.array_size("clean_tags") >= MIN_TAGS, F.col("clean_tags")
        ).alias("tags")
        cleaned = with_clean_tags(get_latest_versions(batch_df), stop_tags)
        with cached(cleaned.select("id", "seen", tags)) as incoming:
            existing = versions_table.matching(incoming.select("id")).toDF(
                "id", "old_seen", "old_tags"
            )
            updates = incoming.join(existing, "id", "left").filter(
                F.col("old_seen").isNull() | (F.col("seen") > F.col("old_seen"))
            )
            # Write the counts first: a replay needs the previous versions to recompute the deltas.
            counts_table.apply(_compute_count_deltas(updates), batch_id)
            versions_table.apply(updates, batch_id)

    versions = parse_article_versions(pages).select("id", "seen", "tags")
    query = start(
        versions.writeStream.foreachBatch(process_batch), folder, "tag_counts", every
    )
    return StreamJob([query], counts_table.read)


def track_established_tags(
    articles: DataFrame,
    stop_tags: DataFrame,
    folder: str,
    every: str | None = TRIGGER_INTERVAL,
) -> StreamJob:
    """Track when each tag was first seen and when it reached the minimum count for an embedding.

    Each batch stores only its own counts and earliest timestamps per tag. These partial aggregates
    merge in any order, so a batch reads no prior state and articles may arrive arbitrarily late.
    """
    table = _FirstSeenTable(
        articles.sparkSession, f"{folder}/tag_beginnings", _FIRST_SEEN_SCHEMA, ["tag"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamped = batch_df.select(
            "tags", parse_utc_seconds(F.col("published_at")).alias("second")
        ).dropna()
        with cached(
            explode_tags(build_corpus(timestamped, stop_tags), "second")
        ) as occurrences:
            first_occurrences = top_n_per_key(occurrences, "tag", ["second"], MIN_COUNT)
            earliest_times = first_occurrences.groupBy("tag").agg(
                collect_ranked_list("second").alias("earliest")
            )
            table.apply(
                occurrences.groupBy("tag").count().join(earliest_times, "tag"), batch_id
            )

    def read_established_tags() -> DataFrame:
        first_seen, established_at = (
            F.timestamp_seconds(F.get("earliest", i)) for i in (0, MIN_COUNT - 1)
        )
        established = table.read().filter(F.col("count") >= MIN_COUNT)
        return established.select(
            "tag",
            "count",
            first_seen.alias("first_seen"),
            established_at.alias("established_at"),
        )

    writer = articles.select("tags", "published_at").writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(
        [start(writer, folder, "tag_beginnings", every)], read_established_tags
    )


class _FirstSeenTable(KeyedTable):
    """Sums each tag's counts across batches and retains its earliest ``MIN_COUNT`` timestamps."""

    def _combine(self, changes: DataFrame) -> DataFrame:
        sorted_times = F.sort_array(F.flatten(F.collect_list("earliest")))
        return changes.groupBy("tag").agg(
            F.sum("count").alias("count"),
            F.slice(sorted_times, 1, MIN_COUNT).alias("earliest"),
            F.max("batch").alias("batch"),
        )


def _compute_count_deltas(updates: DataFrame) -> DataFrame:
    tags_by_sign = F.create_map(F.lit(1), "tags", F.lit(-1), "old_tags")
    return (
        updates.select(F.explode(tags_by_sign).alias("sign", "tags"))
        .select("sign", F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.sum("sign").alias("count"))
    )
