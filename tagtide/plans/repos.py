"""Jobs that analyze repositories and their stargazers."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.costars import find_co_starred_repos
from tagtide.operators.crosslinks import compute_star_lift
from tagtide.operators.sketches import find_heavy_hitter_repos, estimate_star_reach
from tagtide.operators.stars import (
    STAR_EVENT,
    activity_profile,
    rank_daily_repos,
    detect_star_bursts,
)
from tagtide.sources.archive import read_events
from tagtide.sources.tables import read_table, read_tables


def daily_top_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 repositories by star count for each UTC day.

    ``previous_rank`` is null if the repository was not in the previous day's top 20.

    Columns: day, repo, stars, rank, previous_rank.
    """
    return rank_daily_repos(read_table(spark, folder, "stars"))


def repo_star_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a repository's star count reached three times its baseline.

    The baseline is the mean over the previous seven days, and a burst requires at least five stars.
    This surfaces emerging repositories that rankings by total would miss.

    Columns: repo, day, stars, prior_stars.
    """
    return detect_star_bursts(read_table(spark, folder, "stars"))


def repo_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact counts of events, actors, stars and stargazers per repository.

    If ``star_rows`` far exceeds ``stargazers``, duplicates are inflating the repository's rank in
    ``top_repos``.

    Columns: repo, events, actors, star_rows, stargazers.
    """
    return activity_profile(read_events(spark, folder))


def co_starred_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top six related repositories for each repository by stargazer overlap.

    At least two shared stargazers are required. Overlap is measured by Jaccard similarity so that
    very popular repositories do not dominate every neighbor list.

    Columns: repo, rank, neighbor, together, jaccard.
    """
    return find_co_starred_repos(read_events(spark, folder, STAR_EVENT))


def story_repo_star_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Count a repository's stars in the 24 hours before and after each story that links to it.

    ``lift`` is the difference, a rough estimate of the stars attributable to the story.

    Columns: id, repo, time, stars_before, stars_after, lift.
    """
    return compute_star_lift(*read_tables(spark, folder, "stories", "stars"))


def approx_heavy_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: repositories with roughly 0.5% or more of the archive's stars.

    Every repository with at least 0.5% is reported, and none below 0.4%. Memory usage does not grow
    with the number of repositories.

    Columns: repo, stars, total.
    """
    return find_heavy_hitter_repos(read_events(spark, folder, STAR_EVENT))


def approx_daily_star_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct stargazers and starred repositories per day.

    The ``_3d`` columns cover that day and the previous two. Estimates are typically within 1%.

    Columns: day, stars, repos, stargazers, repos_3d, stargazers_3d.
    """
    return estimate_star_reach(read_events(spark, folder, STAR_EVENT))
