"""Repository metrics derived from star events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.functions.times import (
    HOUR,
    period_start,
    parse_utc_date,
    parse_utc_seconds,
)
from tagtide.operators.ranking import top_n_per_key
from tagtide.operators.skew import (
    SALT_COLUMN,
    deal_out_by,
    find_hot_keys_with_row_count,
    is_hot,
)
from tagtide.session import parallelism
from tagtide.sources.scratch import materialize_with_metrics

STAR_EVENT = "WatchEvent"
EVENTS_PER_TASK = 100_000
# Tasks stay balanced as long as each repository is a small fraction of a task's rows.
HOT_EVENTS = EVENTS_PER_TASK // 10


def is_star() -> Column:
    """Return whether an event's ``type`` is the star event type."""
    return F.col("type").eqNullSafe(STAR_EVENT)


def filter_star_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the archive's star events as ``(type, repo, created_at)`` plus ``extra_cols``."""
    repo = F.col("repo.name").alias("repo")
    return events.filter(is_star()).select("type", repo, "created_at", *extra_cols)


def with_star_day(stars: DataFrame) -> DataFrame:
    """Add the UTC ``day``, dropping stars with a null repository or an invalid timestamp."""
    return stars.withColumn(
        "day", with_pushdown_barrier(parse_utc_date(F.col("created_at")))
    ).filter(F.col("repo").isNotNull() & F.col("day").isNotNull())


def extract_star_times(stars: DataFrame) -> DataFrame:
    """Return ``(repo, second)`` for stars with a repository and a valid timestamp."""
    return stars.select(
        "repo",
        with_pushdown_barrier(parse_utc_seconds(F.col("created_at"))).alias("second"),
    ).filter(F.col("repo").isNotNull() & F.col("second").isNotNull())


def count_daily_stars(stars: DataFrame) -> DataFrame:
    """Aggregate to ``(day, repo, stars)``, so downstream windows see one row per repo and day."""
    return with_star_day(stars).groupBy("day", "repo").agg(F.count("*").alias("stars"))


def rank_daily_repos(stars: DataFrame, n: int = 20) -> DataFrame:
    """Return each day's ``n`` most starred repositories with their rank on the previous day."""
    repo_window = Window.partitionBy("repo").orderBy("day")
    ranked_yesterday = F.lag("day").over(repo_window) == F.date_sub("day", 1)
    top_repos = top_n_per_key(
        count_daily_stars(stars), "day", [F.desc("stars"), "repo"], n
    )
    return top_repos.withColumn(
        "previous_rank", F.when(ranked_yesterday, F.lag("rank").over(repo_window))
    )


def detect_star_bursts(
    stars: DataFrame, days: int = 7, factor: int = 3, min_stars: int = 5
) -> DataFrame:
    """Find days on which a repository's stars reach ``factor`` times its trailing daily mean.

    The mean covers the previous ``days`` days. The first ``days`` days of the data are excluded
    because their lookback window is incomplete.
    """
    daily, metrics = materialize_with_metrics(
        count_daily_stars(stars), start=F.min(F.unix_date("day"))
    )
    lookback_window = (
        Window.partitionBy("repo").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    )
    return (
        daily.withColumn(
            "prior_stars", F.coalesce(F.sum("stars").over(lookback_window), F.lit(0))
        )
        .filter(F.col("stars") >= min_stars)
        .filter(days * F.col("stars") >= factor * F.col("prior_stars"))
        .filter(F.unix_date("day") - days >= metrics["start"])
        .select("repo", "day", "stars", "prior_stars")
    )


def activity_profile(events: DataFrame) -> DataFrame:
    """Count distinct events, distinct actors, star rows and distinct stargazers per repository.

    All counts share one shuffle of the input. Hot repositories are salted by event id, so only
    their actors, who can appear in several salt buckets, need to be deduplicated afterwards.
    """
    repo_events = events.withColumn("repo", F.col("repo.name")).filter(
        F.col("repo").isNotNull()
    )
    hot, n_rows = find_hot_keys_with_row_count(repo_events, ["repo"], HOT_EVENTS)
    # Each task sorts its rows twice, so large inputs get more partitions than in a regular shuffle.
    n_partitions = min(
        n_rows // EVENTS_PER_TASK + 1, 4 * parallelism(events.sparkSession)
    )
    flagged_events = (
        repo_events.select("repo", "event_id", "actor_id", is_star().alias("star"))
        .transform(deal_out_by, ["repo"], hot, "event_id")
        .repartition(n_partitions, "repo", SALT_COLUMN)
        .withColumn("new_event", _is_first_in_partition("event_id"))
        .withColumn("new_actor", _is_first_in_partition("actor_id"))
    )
    hot_actor = F.when(is_hot(["repo"], hot), F.col("actor_id")).alias("hot_actor")
    counts = flagged_events.groupBy("repo", hot_actor).agg(
        F.count_if("new_event").alias("events"),
        F.count_if("new_actor").alias("actors"),
        F.count_if("star").alias("star_rows"),
        F.count_if(F.col("new_actor") & F.col("star")).alias("stargazers"),
    )

    def count_distinct_actors(count_col: str) -> Column:
        in_multiple_buckets = F.col("hot_actor").isNotNull() & (F.col(count_col) > 1)
        return F.sum(F.when(in_multiple_buckets, 1).otherwise(F.col(count_col)))

    return counts.groupBy("repo").agg(
        F.sum("events").alias("events"),
        count_distinct_actors("actors").alias("actors"),
        F.sum("star_rows").alias("star_rows"),
        count_distinct_actors("stargazers").alias("stargazers"),
    )


def aggregate_partial_waves(star_times: DataFrame, gap: int = HOUR) -> DataFrame:
    """Pre-aggregate ``(repo, second)`` into ``gap``-second buckets, which never span two waves."""
    return (
        star_times.groupBy("repo", period_start(F.col("second"), gap).alias("period"))
        .agg(
            F.min("second").alias("first_star"),
            F.max("second").alias("last_star"),
            F.count("*").alias("stars"),
        )
        .drop("period")
    )


def merge_waves(partial_waves: DataFrame, gap: int = HOUR) -> DataFrame:
    """Sessionize by repository, merging partial or complete waves at most ``gap`` seconds apart.

    A repository has at most one partial wave per time bucket, regardless of its star count.
    """
    repo_window = Window.partitionBy("repo").orderBy("first_star", "last_star")
    previous_end = F.max("last_star").over(
        repo_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_waves.withColumn("breaks", F.col("first_star") - previous_end > gap)
        .withColumn("wave", F.count_if("breaks").over(repo_window))
        .groupBy("repo", "wave")
        .agg(
            F.min("first_star").alias("first_star"),
            F.max("last_star").alias("last_star"),
            F.sum("stars").alias("stars"),
        )
        .drop("wave")
    )


def _is_first_in_partition(value: str) -> Column:
    """Flag one row per non-null ``value``, repository and salt, preferring star events."""
    dedup_window = Window.partitionBy(value, "repo", SALT_COLUMN).orderBy(
        F.desc("star")
    )
    return F.col(value).isNotNull() & (F.row_number().over(dedup_window) == 1)
