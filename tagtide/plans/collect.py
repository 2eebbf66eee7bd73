"""Jobs that ingest raw responses into the three source snapshots."""

import logging
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.articles import extract_crawled_articles
from tagtide.operators.events import deduplicate_events, flag_invalid_lines
from tagtide.operators.merge import diff_row_digests, compute_row_digests
from tagtide.operators.stars import STAR_EVENT, filter_star_events
from tagtide.operators.stories import feed_history, listed_stories
from tagtide.session import run_concurrently
from tagtide.sources.archive import read_lines, read_recent_events
from tagtide.sources.published import PublishedTable
from tagtide.sources.scratch import (
    materialize,
    resolve_output_folder,
    to_local_relation,
    drop_materialized,
)
from tagtide.sources.stored import Snapshot
from tagtide.sources.tables import get_json_snapshot, read_table, read_tables

SOURCES = ("articles", "stories", "stars")

log = logging.getLogger(__name__)


class CollectionResult(NamedTuple):
    """A newly written snapshot and its row count."""

    snapshot: PublishedTable
    rows: int


def collect_articles(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the article snapshot from the raw listing pages.

    Each crawl is read up to page 20 or its first empty page, and articles are not deduplicated.
    A malformed page is skipped, or fails the job if ``strict`` is set.

    Columns: id, title, tags, reactions, comments, published_at, url.
    """
    return collect_source(
        spark, folder, "articles", output, strict=strict
    ).snapshot.read()


def collect_stories(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the story snapshot from the feeds and the item responses.

    Every id listed in the top, new or best feed is looked up once. Ids whose item is missing or is
    not a JSON object are dropped.

    Columns: id, title, score, comments, time, url.
    """
    return collect_source(spark, folder, "stories", output).snapshot.read()


def collect_stars(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the star snapshot from three days of the event archive.

    Selects the days before ``as_of`` by file name. ``as_of`` defaults to the archive's latest
    date, which is usually still incomplete.

    Columns: type, repo, created_at.
    """
    return collect_source(spark, folder, "stars", output, as_of, strict).snapshot.read()


def publish_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the three stored snapshots, replace them with newly collected ones, and diff them.

    Each source has one fixed JSON Lines folder in ``output``. Its old and new files are read once
    each. Rows are compared on all columns, and each occurrence of a duplicate row is counted.

    Columns: source, rows_before, rows_after, unchanged, removed, added.
    """
    output_folder = resolve_output_folder(spark, output)

    def publish_and_diff(source: str) -> DataFrame:
        get_json_snapshot(spark, output_folder, source).replace(
            read_table(spark, folder, source)
        )
        snapshot = collect_source(spark, folder, source, output_folder, as_of).snapshot
        changes = diff_row_digests(
            compute_row_digests(snapshot.read_replaced()),
            compute_row_digests(snapshot.read()),
        )
        return changes.select(F.lit(source).alias("source"), "*")

    # Materialize now, since the folders may be overwritten or expired before the report is read.
    counts = materialize(
        reduce(DataFrame.union, run_concurrently(spark, publish_and_diff, SOURCES))
    )
    report = to_local_relation(counts, len(SOURCES))
    drop_materialized(counts)
    return report


def load_hourly_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all validly named archive files into a deduplicated ``events`` table.

    Lines with identical values are duplicates, regardless of when they were delivered. Lines that
    are malformed or lack an id or a valid timestamp go to ``quarantined_lines`` with their file
    names.

    Columns: event_id, type, actor_id, repo, payload, created_at, copies, first_file.
    """
    output = resolve_output_folder(spark, output)
    lines = flag_invalid_lines(read_lines(spark, folder))
    is_valid = F.col("problem").isNull()
    Snapshot(spark, f"{output}/quarantined_lines", lines.schema).replace(
        lines.filter(~is_valid)
    )
    events = deduplicate_events(lines.filter(is_valid))
    table = Snapshot(spark, f"{output}/events", events.schema)
    table.replace(events)
    return table.read()


def merge_story_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each story's appearances in the three feeds.

    Shows how long each story stayed listed and its best position in the top feed.

    Columns: id, top_polls, new_polls, best_polls, top_position, first_seen, last_seen.
    """
    return feed_history(read_table(spark, folder, "feed_polls"))


def collect_source(
    spark: SparkSession,
    folder: str,
    source: str,
    output: str | None,
    as_of: date | None = None,
    strict: bool = False,
) -> CollectionResult:
    """Overwrite the snapshot of one of the ``SOURCES`` and return it with its row count."""
    snapshot = get_json_snapshot(spark, resolve_output_folder(spark, output), source)
    if source == "articles":
        df = extract_crawled_articles(
            read_table(spark, folder, "article_pages"), strict=strict
        )
    elif source == "stories":
        df = listed_stories(*read_tables(spark, folder, "feed_polls", "story_items"))
    else:
        df = filter_star_events(
            read_recent_events(spark, folder, STAR_EVENT, as_of, strict=strict)
        )
    row_count = snapshot.replace(df)
    log.info("Kept %d %s in %s", row_count, source, snapshot.location())
    return CollectionResult(snapshot, row_count)
