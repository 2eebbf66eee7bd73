"""Streaming jobs that incrementally update star counts and star waves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import HOUR
from tagtide.operators.stars import (
    with_star_day,
    merge_waves,
    filter_star_events,
    extract_star_times,
    aggregate_partial_waves,
)
from tagtide.sources.ranges import covering_ranges, overlaps_ranges
from tagtide.sources.scratch import cached
from tagtide.sources.stored import CounterTable
from tagtide.streaming.jobs import (
    TRIGGER_INTERVAL,
    StreamJob,
    append_json,
    deduplicate_stream,
    start,
)

_DAILY_STARS_SCHEMA = "day DATE, repo STRING, stars BIGINT"
_WAVES_SCHEMA = "repo STRING, first_star BIGINT, last_star BIGINT, stars BIGINT"
_WAVE_KEYS = ["last_star", "first_star", "repo"]


def track_daily_repo_stars(
    events: DataFrame, folder: str, every: str | None = TRIGGER_INTERVAL
) -> StreamJob:
    """Maintain star counts per repository and UTC day, deduplicating redelivered events.

    Star events without an id cannot be deduplicated, so they go to ``quarantine`` uncounted.
    """
    table = CounterTable(
        events.sparkSession,
        f"{folder}/repo_stars",
        _DAILY_STARS_SCHEMA,
        ["day", "repo"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(
            batch_df.groupBy("day", "repo").agg(F.count("*").alias("stars")), batch_id
        )

    keys = ["day", "repo", "event_id"]
    has_id = F.col("event_id").isNotNull()
    stars = filter_star_events(events, "event_id", "file_name")
    quarantine_job = append_json(stars.filter(~has_id), folder, "quarantine", every)
    distinct_stars = deduplicate_stream(
        with_star_day(stars.filter(has_id)).select(keys), keys
    )
    query = start(
        distinct_stars.writeStream.foreachBatch(process_batch),
        folder,
        "repo_stars",
        every,
    )
    return StreamJob([query], table.read).alongside(quarantine_job)


def track_star_waves(
    stars: DataFrame,
    folder: str,
    every: str | None = TRIGGER_INTERVAL,
    gap: int = HOUR,
    min_stars: int = 5,
) -> StreamJob:
    """Sessionize each repository's stars into waves, splitting on gaps over ``gap`` seconds.

    Waves of any size are stored, since a late star may extend or merge them. Each batch retracts
    the stored waves near its stars and adds the merged results. A session window without a
    watermark would instead rewrite every wave in every batch.
    """
    table = CounterTable(
        stars.sparkSession, f"{folder}/star_waves", _WAVES_SCHEMA, _WAVE_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate_partial_waves(batch_df, gap)) as partial_waves:
            time_ranges = covering_ranges(
                partial_waves.select(F.explode(F.array("first_star", "last_star")))
            )
            padded_ranges = [(lower - gap, upper + gap) for lower, upper in time_ranges]
            overlaps_batch = overlaps_ranges(padded_ranges, "first_star", "last_star")
            stored_waves = table.matching(partial_waves.select("repo"), overlaps_batch)
            merged_waves = merge_waves(partial_waves.unionByName(stored_waves), gap)
            deltas = merged_waves.unionByName(
                stored_waves.withColumn("stars", -F.col("stars"))
            )
            table.apply(
                deltas.groupBy(_WAVE_KEYS).agg(F.sum("stars").alias("stars")), batch_id
            )

    query = start(
        extract_star_times(stars).writeStream.foreachBatch(process_batch),
        folder,
        "star_waves",
        every,
    )
    return StreamJob([query], lambda: table.read().filter(F.col("stars") >= min_stars))
