"""Audit what the ingest jobs skip silently: dropped input, missing hours, lost or late messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.json_fields import is_empty_array, infer_key_types
from tagtide.functions.times import (
    DAY,
    HOUR,
    parse_archive_hour,
    epoch_to_date,
    period_start,
    parse_utc_seconds,
)
from tagtide.operators.articles import MAX_PAGES, parse_page_entries
from tagtide.operators.skew import highest_before
from tagtide.operators.stars import is_star
from tagtide.operators.stories import (
    NEWEST_PER_POLL,
    decode_messages,
    explode_feed_entries,
    validate_item_payloads,
    listed_ids,
)
from tagtide.sources.scratch import materialize, materialize_with_metrics

WATERMARK_DELAYS = (0, 60, HOUR, DAY)


def count_page_outcomes(pages: DataFrame) -> DataFrame:
    """Count listing pages by outcome: past the end of the crawl, malformed, or kept."""
    valid_pages = (
        F.col("expected_pages") - F.col("missing_pages") - F.col("broken_pages")
    )
    totals = audit_crawl_coverage(pages).agg(
        F.sum(valid_pages).alias("kept"), F.sum("broken_pages").alias("broken_pages")
    )
    return _unpivot_outcomes(
        totals.fillna(0),
        "pages",
        past_end=pages.agg(F.count("*")).scalar()
        - F.col("kept")
        - F.col("broken_pages"),
        broken=F.col("broken_pages"),
    )


def count_story_outcomes(polls: DataFrame, items: DataFrame) -> DataFrame:
    """Count listed stories by outcome: missing item, payload is not a JSON object, or kept."""
    joined = listed_ids(polls).join(validate_item_payloads(items), "id", "left")
    totals = joined.agg(
        F.count("*").alias("listed"),
        F.count("sound").alias("found"),
        F.count_if("sound").alias("kept"),
    )
    return _unpivot_outcomes(
        totals,
        "stories",
        no_item=F.col("listed") - F.col("found"),
        no_object=F.col("found") - F.col("kept"),
    )


def count_event_outcomes(
    events: DataFrame, requested_files: Sequence[str]
) -> DataFrame:
    """Count archive events by outcome: outside the requested files, not a star event, or kept."""
    is_requested = F.col("file_name").isin(list(requested_files))
    totals = events.agg(
        F.count("*").alias("landed"),
        F.count_if(is_requested).alias("wanted"),
        F.count_if(is_requested & is_star()).alias("kept"),
    )
    return _unpivot_outcomes(
        totals,
        "events",
        out_of_range=F.col("landed") - F.col("wanted"),
        other_type=F.col("wanted") - F.col("kept"),
    )


def audit_hour_coverage(events: DataFrame) -> DataFrame:
    """Report presence and event counts for every hour from the first archive file to the last."""
    event_hour = period_start(parse_utc_seconds(F.col("created_at")), HOUR).alias(
        "event_hour"
    )
    file_stats = materialize(
        events.groupBy("file_name", event_hour)
        .agg(F.count("*").alias("events"), F.count_if(is_star()).alias("stars"))
        .withColumn("start", parse_archive_hour(F.col("file_name")))
        .groupBy("start")
        .agg(
            F.sum("events").alias("events"),
            F.sum("stars").alias("stars"),
            F.sum(F.when(F.col("event_hour").isNull(), F.col("events"))).alias(
                "bad_times"
            ),
            F.sum(F.when(F.col("event_hour") != F.col("start"), F.col("events"))).alias(
                "off_hour"
            ),
        )
    )
    day_end = F.least(F.col("from") + (DAY - HOUR), "last")
    hours = (
        file_stats.agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .select(
            "last", F.explode(F.sequence("first", "last", F.lit(DAY))).alias("from")
        )
        .select(F.explode(F.sequence("from", day_end, F.lit(HOUR))).alias("start"))
    )
    return hours.join(file_stats, "start", "left").select(
        epoch_to_date(F.col("start")).alias("day"),
        (F.pmod("start", F.lit(DAY)) / HOUR).cast("int").alias("hour"),
        F.col("events").isNotNull().alias("present"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in file_stats.columns[1:]],
    )


def audit_crawl_coverage(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Report whether each crawl hit an empty page, with page and article counts up to its end."""
    page_sizes = pages.filter(F.col("page").between(1, max_pages)).select(
        "crawl_id",
        "page",
        F.array_size(parse_page_entries()).alias("entries"),
        F.when(is_empty_array(F.col("body")), F.col("page")).alias("empty_page"),
    )
    expected_pages = F.coalesce(F.col("end") - 1, F.lit(max_pages))
    in_range = F.col("page") <= expected_pages
    return (
        page_sizes.withColumn(
            "end", F.min("empty_page").over(Window.partitionBy("crawl_id"))
        )
        .groupBy("crawl_id", "end")
        .agg(
            F.col("end").isNotNull().alias("ended"),
            expected_pages.alias("expected_pages"),
            (expected_pages - F.count_if(in_range)).alias("missing_pages"),
            F.count_if(in_range & F.col("entries").isNull()).alias("broken_pages"),
            F.coalesce(F.sum(F.when(in_range, F.col("entries"))), F.lit(0)).alias(
                "articles"
            ),
        )
        .drop("end")
    )


def profile_schema(items: DataFrame) -> DataFrame:
    """Count how often each top-level key in the item payloads occurs with each JSON type."""
    # Append a null sentinel per object to count all objects, even empty ones, in the same pass.
    entries = F.array_append(infer_key_types(F.col("payload")), F.lit(None))
    counts, metrics = materialize_with_metrics(
        items.select(F.inline(entries))
        .groupBy("field", "json_type")
        .agg(F.count("*").alias("n")),
        objects=F.max(F.when(F.col("field").isNull(), F.col("n"))),
    )
    fields = counts.filter(F.col("field").isNotNull())
    return fields.withColumn("share", F.col("n") / (metrics["objects"] or 1))


def audit_message_coverage(
    polls: DataFrame, items: DataFrame, messages: DataFrame
) -> DataFrame:
    """Report message count and delivery status per story in the ``new`` feed or on the topic."""
    decoded = decode_messages(messages).filter(F.col("id").isNotNull())
    message_counts = decoded.groupBy("id").agg(F.count("*").alias("messages"))
    listed = (
        explode_feed_entries(polls, "new")
        .groupBy("id")
        .agg(F.min("position").alias("best_position"))
    )
    listed = listed.join(validate_item_payloads(items), "id", "left")
    status = (
        F.when(F.col("best_position").isNull(), "unlisted")
        .when(F.col("messages") > 1, "repeated")
        .when(F.col("messages") == 1, "delivered")
        .when(F.col("best_position") > NEWEST_PER_POLL, "below_cut")
        .when(F.col("sound"), "lost")
        .otherwise("no_item")
    )
    joined = message_counts.join(listed, "id", "full").fillna({"messages": 0})
    return joined.select("id", "messages", "best_position", status.alias("status"))


def audit_message_lateness(
    messages: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Count late messages per topic partition and watermark delay (in seconds).

    A message is late if its event time lags an earlier message's by more than the delay, so a
    stream with that watermark would drop it.
    """
    event_times, offsets = materialize_with_metrics(
        decode_messages(messages)
        .select("msg_partition", "msg_offset", "time")
        .dropna(),
        first=F.min("msg_offset"),
        last=F.max("msg_offset"),
    )
    offset_range = (offsets["last"] or 0) - (offsets["first"] or 0)
    with_running_max = highest_before(
        event_times, "msg_partition", "msg_offset", "time", offset_range
    )
    # Clamp the lag to the maximum 64-bit value on overflow.
    lag = F.coalesce(
        F.try_subtract(F.greatest("highest_before", "time"), "time"), F.lit(2**63 - 1)
    )
    late_counts = [
        F.struct(
            F.lit(delay).alias("allowance_s"),
            F.count_if(F.col("lag") > delay).alias("late"),
        )
        for delay in delays
    ]
    return (
        with_running_max.withColumn("lag", lag)
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("messages"),
            F.max("lag").alias("max_lag_s"),
            F.array(*late_counts).alias("by_allowance"),
        )
        .select("*", F.inline("by_allowance"))
        .select("msg_partition", "allowance_s", "messages", "late", "max_lag_s")
    )


def _unpivot_outcomes(totals: DataFrame, source: str, **dropped: Column) -> DataFrame:
    counts = [count.alias(outcome) for outcome, count in dropped.items()]
    wide = totals.select(F.lit(source).alias("source"), *counts, "kept")
    return wide.unpivot("source", [*dropped, "kept"], "outcome", "n")
