"""Top-n leaderboards for each source, computed without cleaning the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.functions.text import extract_site
from tagtide.operators.ranking import top_n

LEADERBOARD_SIZE = 20


def most_used_tags(articles: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` tags as ``(tag, cnt, rank)``, counting every tag array element."""
    tags = articles.select(F.explode("tags").alias("tag"))
    counts = tags.groupBy("tag").agg(F.count("*").alias("cnt"))
    return top_n(counts, [F.desc("cnt"), F.asc_nulls_last("tag")], n)


def highest_scoring_stories(stories: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` stories as ``(title, score, rank)``, keeping duplicate titles and rows."""
    order_by = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("id"),
        F.asc_nulls_last("title"),
    ]
    return top_n(stories.select("id", "title", "score"), order_by, n).drop("id")


def most_starred_repos(stars: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` repos as ``(repo, stars, rank)``, counting every row as one star."""
    counts = stars.groupBy("repo").agg(F.count("*").alias("stars"))
    return top_n(counts, [F.desc("stars"), F.asc_nulls_last("repo")], n)


def rank_sites_by_score(stories: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` linked sites by total story score."""
    totals = (
        stories.withColumn("site", with_pushdown_barrier(extract_site(F.col("url"))))
        .filter(F.col("site").isNotNull())
        .groupBy("site")
        .agg(
            F.count("*").alias("stories"),
            F.coalesce(F.sum("score"), F.lit(0)).alias("points"),
            F.coalesce(F.sum("comments"), F.lit(0)).alias("comments"),
        )
    )
    ranked = top_n(totals, [F.desc("points"), "site"], n)
    return ranked.select("site", "rank", "stories", "points", "comments")
