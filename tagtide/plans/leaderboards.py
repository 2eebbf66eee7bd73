"""Jobs that rank tags, stories, sites and repositories."""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.crosslinks import find_reposts
from tagtide.operators.leaderboards import (
    rank_sites_by_score,
    highest_scoring_stories,
    most_starred_repos,
    most_used_tags,
)
from tagtide.operators.sketches import estimate_score_quantiles
from tagtide.plans.collect import SOURCES, collect_source
from tagtide.session import run_concurrently
from tagtide.sources.catalog import drop_table, register_table
from tagtide.sources.schemas import TABLE_SCHEMAS
from tagtide.sources.scratch import resolve_output_folder
from tagtide.sources.tables import get_json_snapshot, locate_table, read_table

TABLE_PREFIX = "tagtide_"

# Maps each source to its leaderboard name and ranking function.
LEADERBOARDS = {
    "articles": ("tags", most_used_tags),
    "stories": ("stories", highest_scoring_stories),
    "stars": ("repos", most_starred_repos),
}


def top_tags(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Return the 20 most used tags, without normalizing them.

    Unlike the tag trend, this includes stop tags and single-tag articles. The snapshot is read
    through an external table, as it would be from SQL.

    Columns: tag, cnt.
    """
    return most_used_tags(_load_source_table(spark, folder, "articles", output)).drop(
        "rank"
    )


def top_stories(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the top 20 stored stories by score.

    Reposts and repeated rows are not deduplicated. The snapshot is read through an external table.

    Columns: title, score.
    """
    return highest_scoring_stories(
        _load_source_table(spark, folder, "stories", output)
    ).drop("rank")


def top_repos(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Return the top 20 repositories by row count in the star snapshot.

    Stars are not deduplicated by user. The snapshot is read through an external table.

    Columns: repo, stars.
    """
    return most_starred_repos(_load_source_table(spark, folder, "stars", output)).drop(
        "rank"
    )


def source_leaderboards(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build the tag, story and repository leaderboards from the raw responses.

    All three snapshots are overwritten and registered as tables, and the leaderboards are computed
    from those tables.

    Columns: source, rank, label, value.
    """

    def build_leaderboard(source: str) -> DataFrame:
        snapshot = collect_source(spark, folder, source, output, as_of).snapshot
        leaderboard_name, rank_fn = LEADERBOARDS[source]
        table = register_source_table(
            spark, source, snapshot.location(), lasting=output is not None
        )
        ranked = rank_fn(table).toDF("label", "value", "rank")
        value = F.col("value").cast("bigint")
        return ranked.select(
            F.lit(leaderboard_name).alias("source"), "rank", "label", value
        )

    return reduce(DataFrame.union, run_concurrently(spark, build_leaderboard, SOURCES))


def story_site_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 websites by the total score of the stories that link to them.

    A site is the lowercased hostname without the port or a leading ``www.``.

    Columns: site, rank, stories, points, comments.
    """
    return rank_sites_by_score(read_table(spark, folder, "stories"))


def story_reposts(spark: SparkSession, folder: str) -> DataFrame:
    """Find URLs that were posted as more than one story.

    ``top_stories`` ranks each post separately. A ``best_score`` above ``first_score`` means that a
    repost outscored the original.

    Columns: address, posts, first_time, last_time, first_score, best_score.
    """
    return find_reposts(read_table(spark, folder, "stories"))


def approx_story_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of story scores per day.

    These show what counted as a high score on a given day. Each is an observed score with a rank
    error of at most 0.05%.

    Columns: day, stories, p50, p90, p99.
    """
    return estimate_score_quantiles(read_table(spark, folder, "stories"))


def register_source_table(
    spark: SparkSession, source: str, location: str, lasting: bool
) -> DataFrame:
    """Register a source's JSON Lines folder as an external table and read from that table.

    If ``lasting`` is true, the table persists as ``tagtide_SOURCE``. A run without an output folder
    must not point that name at temporary files, so it uses a unique name and drops it immediately.
    """
    name = TABLE_PREFIX + source + ("" if lasting else f"_{uuid.uuid4().hex}")
    table = register_table(spark, name, TABLE_SCHEMAS[source], location)
    if not lasting:
        drop_table(spark, name)
    return table


def _load_source_table(
    spark: SparkSession, folder: str, source: str, output: str | None
) -> DataFrame:
    """Load a source as an external JSON Lines table, exporting it first if it is Parquet."""
    file_format, location = locate_table(spark, folder, source)
    if file_format != "json":
        snapshot = get_json_snapshot(
            spark, resolve_output_folder(spark, output), source
        )
        snapshot.replace(read_table(spark, folder, source))
        location = snapshot.location()
    return register_source_table(spark, source, location, lasting=output is not None)
