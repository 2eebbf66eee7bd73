"""Build the tag corpus used by all trends and models, and rank its tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.functions.times import parse_utc_date
from tagtide.operators.ranking import top_n
from tagtide.operators.skew import salted_join
from tagtide.sources.scratch import to_local_relation

MIN_TAGS = 2
TREND_SIZE = 30
POPULAR_SIZE = 100
MAX_INLINE_STOP_TAGS = 10_000

# Default starting tags for neighbor lists and study paths.
STARTER_TAGS = ("react", "typescript", "docker", "python", "node", "aws")


def with_clean_tags(articles: DataFrame, stop_tags: DataFrame) -> DataFrame:
    """Add ``clean_tags``: ``tags`` without nulls and stop tags (matched case-insensitively).

    Order, case and duplicates are preserved. A small stop list is inlined into the expression to
    avoid a shuffle; a larger one is joined.
    """
    normalized_stop_tags = _normalize_stop_tags(stop_tags)
    stop_list = [
        row.stop
        for row in normalized_stop_tags.coalesce(1).take(MAX_INLINE_STOP_TAGS + 1)
    ]
    if len(stop_list) <= MAX_INLINE_STOP_TAGS:
        clean_tags = F.filter(
            "tags", lambda tag: tag.isNotNull() & ~F.lower(tag).isin(stop_list)
        )
        return articles.withColumn("clean_tags", with_pushdown_barrier(clean_tags))
    allowed = (
        articles.select("tags")
        .distinct()
        .select("tags", F.explode("tags").alias("tag"))
        .withColumn("stop", F.lower("tag"))
        .transform(salted_join, normalized_stop_tags, ["stop"], "left_anti")
        .groupBy("tags")
        .agg(F.collect_set("tag").alias("allowed"))
    )
    clean_tags = F.filter("tags", lambda tag: F.array_contains("allowed", tag))
    joined = salted_join(articles, allowed, ["tags"], "left").select(
        *articles.columns, "allowed"
    )
    return joined.withColumn("clean_tags", clean_tags).drop("allowed")


def build_corpus(
    articles: DataFrame, stop_tags: DataFrame, min_tags: int = MIN_TAGS
) -> DataFrame:
    """Return the article rows with at least ``min_tags`` tags in ``clean_tags``."""
    return with_clean_tags(articles, stop_tags).filter(
        F.array_size("clean_tags") >= min_tags
    )


def with_publish_day(corpus: DataFrame) -> DataFrame:
    """Add the UTC publication ``day``, dropping rows without a valid timestamp."""
    day = with_pushdown_barrier(parse_utc_date(F.col("published_at")))
    return corpus.withColumn("day", day).filter(F.col("day").isNotNull())


def explode_tags(corpus: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``clean_tags`` to one row per ``tag``, duplicates included, with ``keep_cols``."""
    return corpus.select(*keep_cols, F.explode("clean_tags").alias("tag"))


def explode_distinct_tags(corpus: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each ``clean_tags`` array to one row per distinct ``tag``, with ``keep_cols``."""
    return corpus.select(
        *keep_cols, F.explode(F.array_distinct("clean_tags")).alias("tag")
    )


def tag_frequency(corpus: DataFrame) -> DataFrame:
    """Count the occurrences of each corpus tag, as ``(tag, count)``."""
    return explode_tags(corpus).groupBy("tag").count()


def rank_tags(frequency: DataFrame, n: int = TREND_SIZE) -> DataFrame:
    """Return ``(tag, count, rank)`` for the top ``n`` tags by count, breaking ties by code point."""
    return top_n(frequency, [F.desc("count"), "tag"], n)


def popular_tags(frequency: DataFrame, n: int = POPULAR_SIZE) -> DataFrame:
    """Return the result of :func:`rank_tags` as a local relation for reuse and broadcasting."""
    return to_local_relation(rank_tags(frequency, n), n)


def collect_tag_names(popular: DataFrame) -> Sequence[str]:
    """Collect the tag names from a local relation of ranked tags, in rank order."""
    return [row.tag for row in sorted(popular.collect(), key=lambda row: row.rank)]


def raw_and_clean_counts(
    articles: DataFrame, stop_tags: DataFrame, min_tags: int = MIN_TAGS
) -> DataFrame:
    """Count each tag's occurrences before and after cleaning, in one pass over the articles."""
    in_corpus = (F.array_size("clean_tags") >= min_tags).alias("in_corpus")
    counts = (
        with_clean_tags(articles, stop_tags)
        .select(in_corpus, F.explode("tags").alias("tag"))
        .filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(
            F.count("*").alias("raw_count"), F.count_if("in_corpus").alias("in_corpus")
        )
    )
    clean_count = (
        F.when(F.col("is_stop"), 0).otherwise(F.col("in_corpus")).alias("clean_count")
    )
    return with_is_stop(counts, stop_tags).select(
        "tag", "raw_count", clean_count, "is_stop"
    )


def with_is_stop(per_tag: DataFrame, stop_tags: DataFrame) -> DataFrame:
    """Add ``is_stop`` to a table that has one row per ``tag``."""
    joined = per_tag.join(
        _normalize_stop_tags(stop_tags).distinct(),
        F.lower("tag") == F.col("stop"),
        "left",
    )
    return joined.withColumn("is_stop", F.col("stop").isNotNull()).drop("stop")


def _normalize_stop_tags(stop_tags: DataFrame) -> DataFrame:
    return stop_tags.select(F.lower("tag").alias("stop")).dropna()
