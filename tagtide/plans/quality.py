"""Data quality jobs for raw inputs, stored snapshots and message delivery."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import audits
from tagtide.operators.articles import parse_article_versions
from tagtide.operators.tag_upkeep import spelling_variants, tag_edits
from tagtide.operators.validation import count_rule_failures, with_broken_rules
from tagtide.plans.collect import SOURCES
from tagtide.session import run_concurrently
from tagtide.sources.archive import read_events, recent_file_names
from tagtide.sources.scratch import resolve_output_folder
from tagtide.sources.stored import Snapshot
from tagtide.sources.tables import read_table, read_tables


def validate_snapshots(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split each snapshot into valid and quarantined rows, and count the failures per rule.

    Each source is written once to ``validated/SOURCE``, partitioned into ``verdict=passed`` and
    ``verdict=quarantined``. Quarantined rows include the rules that they failed.

    Columns: source, rule, checked, failed.
    """
    output = resolve_output_folder(spark, output)

    def validate_source(source: str) -> DataFrame:
        validated = with_broken_rules(read_table(spark, folder, source), source)
        table = Snapshot(spark, f"{output}/validated/{source}", validated.schema)
        table.replace(validated, partition_by=["verdict"])
        return count_rule_failures(table.read(), source)

    return reduce(DataFrame.union, run_concurrently(spark, validate_source, SOURCES))


def ingest_audit(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Count the records that the ingestion jobs keep or drop, by reason.

    The records are listing pages, listed story ids and archive events. Each has exactly one
    outcome, which helps diagnose an unexpectedly small snapshot.

    Columns: source, outcome, n.
    """
    pages, polls, items = read_tables(
        spark, folder, "article_pages", "feed_polls", "story_items"
    )
    events = read_events(spark, folder)
    return (
        audits.count_page_outcomes(pages)
        .union(audits.count_story_outcomes(polls, items))
        .union(
            audits.count_event_outcomes(events, recent_file_names(spark, folder, as_of))
        )
    )


def archive_hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the hourly coverage of the event archive, including gaps.

    Star ingestion silently skips missing files. This job finds those hours, as well as events whose
    timestamp is unparseable or belongs to another hour.

    Columns: day, hour, present, events, stars, bad_times, off_hour.
    """
    return audits.audit_hour_coverage(read_events(spark, folder))


def crawl_page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing and malformed pages in each crawl.

    Article ingestion silently skips both. ``ended`` indicates whether the crawl reached an empty
    page.

    Columns: crawl_id, ended, expected_pages, missing_pages, broken_pages, articles.
    """
    return audits.audit_crawl_coverage(read_table(spark, folder, "article_pages"))


def tag_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """List the spelling variants that split a tag's count, each with the most common spelling.

    Trends and models match tags exactly, so this shows the impact of case and whitespace variants.

    Columns: variant, count, usual, usual_count.
    """
    return spelling_variants(read_table(spark, folder, "articles"))


def article_tag_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each tag is added to or removed from a published article.

    Compares the first and last crawled versions of each article.

    Columns: tag, added, removed.
    """
    return tag_edits(parse_article_versions(read_table(spark, folder, "article_pages")))


def item_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the top-level keys of the item responses by JSON type.

    A ``share`` below 1 marks an optional key, and several rows for one key mark a type conflict.
    Run this before changing the declared schema.

    Columns: field, json_type, n, share.
    """
    return audits.profile_schema(read_table(spark, folder, "story_items"))


def message_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the new feed with the topic and report each story's delivery status.

    Published stories are ``delivered``, ``repeated`` or ``unlisted``. Unpublished stories are
    ``below_cut`` (beyond the publisher's per-poll limit), ``no_item`` (no valid item) or ``lost``.

    Columns: id, messages, best_position, status.
    """
    tables = read_tables(spark, folder, "feed_polls", "story_items", "story_messages")
    return audits.audit_message_coverage(*tables)


def late_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages that a watermark delay of zero, a minute, an hour or a day would drop.

    A message's lag is how far its story time trails the maximum previously seen in its partition.

    Columns: msg_partition, allowance_s, messages, late, max_lag_s.
    """
    return audits.audit_message_lateness(read_table(spark, folder, "story_messages"))
