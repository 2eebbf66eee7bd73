"""Tag trends over time and article engagement metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.cooccurrence import count_tag_pairs
from tagtide.operators.ranking import top_n_per_key
from tagtide.operators.tags import (
    TREND_SIZE,
    with_publish_day,
    explode_distinct_tags,
    explode_tags,
)
from tagtide.sources.scratch import materialize, materialize_with_metrics


def rank_weekly_tags(corpus: DataFrame, n: int = TREND_SIZE) -> DataFrame:
    """Return each week's ``n`` most frequent tags, with their share and previous week's count."""
    week = F.trunc("day", "week").alias("week")
    counts = materialize(
        explode_tags(with_publish_day(corpus), "day").groupBy(week, "tag").count()
    )
    totals = counts.groupBy("week").agg(F.sum("count").alias("total"))
    tag_window = Window.partitionBy("tag").orderBy("week")
    has_previous_week = F.lag("week").over(tag_window) == F.date_sub("week", 7)
    previous_count = F.when(
        has_previous_week, F.lag("count").over(tag_window)
    ).otherwise(0)
    with_previous = counts.withColumn("previous_count", previous_count)
    return (
        top_n_per_key(with_previous, "week", [F.desc("count"), "tag"], n)
        .join(totals, "week")
        .withColumn("share", F.col("count") / F.col("total"))
        .select("week", "tag", "count", "rank", "share", "previous_count")
    )


def tag_growth(
    corpus: DataFrame, as_of: date | None = None, days: int = 28, min_count: int = 5
) -> DataFrame:
    """Compare each tag's count in the ``days`` ending on ``as_of`` with the preceding period.

    ``as_of`` defaults to the latest date in the corpus.
    """
    daily_counts, metrics = materialize_with_metrics(
        explode_tags(with_publish_day(corpus), "day").groupBy("tag", "day").count(),
        latest=F.max("day"),
    )
    age = F.datediff(F.lit(as_of or metrics["latest"]), "day")

    def count_in_period(periods_ago: int) -> Column:
        in_period = age.between(periods_ago * days, (periods_ago + 1) * days - 1)
        return F.sum(F.when(in_period, F.col("count")).otherwise(0))

    return (
        daily_counts.groupBy("tag")
        .agg(
            count_in_period(0).alias("recent"),
            count_in_period(1).alias("earlier"),
            F.min("day").alias("first_day"),
        )
        .transform(_with_growth, min_count)
        .select("tag", "recent", "earlier", "growth", "first_day")
    )


def pair_growth(
    corpus: DataFrame, as_of: date | None = None, days: int = 28, min_count: int = 5
) -> DataFrame:
    """Compute :func:`tag_growth` for tag pairs, counting the rows that contain both tags."""
    dated_corpus = with_publish_day(corpus)
    age = F.datediff(F.lit(as_of or dated_corpus.agg(F.max("day")).first()[0]), "day")
    rows_in_range = dated_corpus.filter(age.between(0, 2 * days - 1))
    tag_lists = materialize(
        rows_in_range.select("clean_tags", (age < days).alias("is_recent"))
    )
    recent = F.sum(F.when(F.col("is_recent"), F.col("together")).otherwise(0))
    return (
        count_tag_pairs(tag_lists, "is_recent")
        .filter(F.col("tag_a") != F.col("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(recent.alias("recent"), (F.sum("together") - recent).alias("earlier"))
        .transform(_with_growth, min_count)
    )


def compute_tag_engagement(corpus: DataFrame) -> DataFrame:
    """Return article, reaction and comment totals, and mean and median reactions, per tag.

    The exact median comes from a histogram, which reduces a hot tag to one row per distinct value.
    """
    histogram = (
        explode_distinct_tags(corpus, "reactions", "comments")
        .groupBy("tag", F.col("reactions").alias("value"))
        .agg(F.count("*").alias("rows"), F.sum("comments").alias("comments"))
    )
    total_reactions = F.sum(F.col("value") * F.col("rows"))
    non_null_count = F.sum(F.when(F.col("value").isNotNull(), F.col("rows")))
    return histogram.groupBy("tag").agg(
        F.sum("rows").alias("articles"),
        F.coalesce(total_reactions, F.lit(0)).alias("reactions"),
        F.coalesce(F.sum("comments"), F.lit(0)).alias("comments"),
        (total_reactions / non_null_count).alias("mean_reactions"),
        F.percentile("value", 0.5, F.col("rows")).alias("median_reactions"),
    )


def reading_lists(corpus: DataFrame, n: int = 6) -> DataFrame:
    """Return the ``n`` distinct articles with the most reactions for each tag."""
    candidates = (
        explode_distinct_tags(corpus, "id", "reactions")
        .groupBy("tag", "id")
        .agg(F.max("reactions").alias("reactions"))
    )
    top_articles = top_n_per_key(
        candidates, "tag", [F.desc_nulls_last("reactions"), "id"], n
    )
    return top_articles.select("tag", "rank", "id", "reactions")


def weekly_category_shares(corpus: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the weekly count and share of articles containing any of each category's tags.

    ``clusters`` is a local relation of ``(tag, rank, cluster)``. Each category is named after its
    top-ranked tag.
    """
    tags_by_cluster: dict[int, list[str]] = {}
    for row in sorted(clusters.collect(), key=lambda row: row.rank):
        tags_by_cluster.setdefault(row.cluster, []).append(row.tag)

    def has_any_tag(tags: list[str]) -> Column:
        return F.exists("clean_tags", lambda tag: tag.isin(tags))

    counts = [
        F.struct(F.lit(tags[0]), F.lit(sorted(tags)), F.count_if(has_any_tag(tags)))
        for tags in tags_by_cluster.values()
    ]
    element_type = "STRUCT<category: STRING, tags: ARRAY<STRING>, articles: BIGINT>"
    return (
        with_publish_day(corpus)
        .groupBy(F.trunc("day", "week").alias("week"))
        .agg(
            F.count("*").alias("total"),
            F.array(*counts).cast(f"ARRAY<{element_type}>").alias("counts"),
        )
        .select("week", "total", F.inline("counts"))
        .withColumn("share", F.col("articles") / F.col("total"))
        .drop("total")
    )


def _with_growth(periods: DataFrame, min_count: int) -> DataFrame:
    recent = F.col("recent")
    earlier = F.col("earlier")
    frequent = periods.filter(recent + earlier >= min_count)
    return frequent.withColumn("growth", (recent + 1) / (earlier + 1))
