"""Cross-source analysis of articles, stories and stars: tag mentions, shared URLs and star lift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.functions.text import (
    CODE_HOST,
    tag_to_word,
    distinct_words,
    extract_repo,
    normalize_url,
    extract_project_name,
)
from tagtide.functions.times import DAY, END_OF_YEAR_9999, period_start
from tagtide.operators.skew import HotKeys, skip_skew_detection_if_small, salted_join
from tagtide.operators.stars import extract_star_times
from tagtide.sources.scratch import materialize_with_metrics


def find_tag_mentions(
    df: DataFrame, text: Column, top_tags: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return a row for each ``tag`` in ``top_tags`` that appears as a word in a row's ``text``."""
    tag_words = top_tags.select("tag", tag_to_word(F.col("tag")).alias("word"))
    words = df.select(*keep_cols, F.explode(distinct_words(text)).alias("word"))
    return words.join(F.broadcast(tag_words), "word").drop("word")


def compute_attention_share(
    top_tags: DataFrame, stories: DataFrame, stars: DataFrame
) -> DataFrame:
    """Count each top tag in articles, story titles and starred repo names, and average its shares."""
    counts = top_tags.select("tag", F.col("count").alias("article_count"))
    for name, df, text in (
        ("story_count", stories, F.col("title")),
        ("star_count", stars, extract_project_name(F.col("repo"))),
    ):
        mentions = (
            find_tag_mentions(df, text, top_tags)
            .groupBy("tag")
            .agg(F.count("*").alias(name))
        )
        counts = counts.join(F.broadcast(mentions), "tag", "left").fillna({name: 0})
    shares = [
        F.coalesce(
            F.try_divide(name, F.sum(name).over(Window.partitionBy())), F.lit(0.0)
        )
        for name in counts.columns[1:]
    ]
    return counts.withColumn("attention", sum(shares) / len(shares))


def compute_star_lift(
    stories: DataFrame, stars: DataFrame, host: str = CODE_HOST
) -> DataFrame:
    """Count the stars a linked repository received in the 24 hours before and after each story.

    To avoid a range join with stars, each story emits probe rows for its own day and both adjacent
    days. A running sum then gives each probe that day's star count before the story's time of day.
    """
    story_repos = stories.select(
        "id",
        with_pushdown_barrier(extract_repo(F.col("url"), host)).alias("repo"),
        "time",
    )
    links, metrics = materialize_with_metrics(
        story_repos.dropna().distinct(), rows=F.count("*")
    )
    # No star falls outside this range, and excluding such times prevents arithmetic overflow.
    max_time = END_OF_YEAR_9999 + DAY
    probes = (
        links.filter(F.col("time").between(-max_time, max_time))
        .select("repo", "time")
        .distinct()
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .withColumn("second", F.col("time") + F.col("shift") * DAY)
        .withColumn("count", F.lit(0))
    )
    stars_per_second = extract_star_times(stars).groupBy("repo", "second").count()
    repo_day_window = Window.partitionBy("repo", period_start(F.col("second"), DAY))
    running_totals = (
        probes.unionByName(stars_per_second, allowMissingColumns=True)
        .select(
            "*",
            F.sum("count")
            .over(repo_day_window.orderBy("second", "count"))
            .alias("early"),
            F.sum("count").over(repo_day_window).alias("all_day"),
        )
        .filter(F.col("shift").isNotNull())
    )
    shift = F.col("shift")
    early = F.col("early")
    late = F.col("all_day") - F.col("early")
    counts = running_totals.groupBy("repo", "time").agg(
        F.sum(F.when(shift == -1, late).when(shift == 0, early)).alias("stars_before"),
        F.sum(F.when(shift == 0, late).when(shift == 1, early)).alias("stars_after"),
    )
    return (
        salted_join(
            links,
            counts,
            ["repo", "time"],
            "left",
            skip_skew_detection_if_small(metrics["rows"]),
        )
        .fillna({"stars_before": 0, "stars_after": 0})
        .select("id", "repo", "time", "stars_before", "stars_after")
        .withColumn("lift", F.col("stars_after") - F.col("stars_before"))
    )


def match_articles_to_stories(articles: DataFrame, stories: DataFrame) -> DataFrame:
    """Return articles whose URL was also posted as a story, with engagement from both sources.

    Stories are pre-aggregated by URL to avoid a many-to-many join. Only an article's secondary
    URLs are joined to individual stories.
    """
    normalized_url = normalize_url(F.col("url")).alias("address")
    story_urls = _explode_story_urls(stories)
    story_aggs = [
        F.max("best_score").alias("best_score"),
        F.min("first_time").alias("first_time"),
    ]
    url_stats = story_urls.groupBy("address").agg(
        F.count("*").alias("stories"), *story_aggs
    )
    article_urls, url_metrics = materialize_with_metrics(
        articles.groupBy(F.col("id").alias("article_id"), normalized_url).agg(
            F.max("reactions").alias("reactions")
        ),
        rows=F.count("*"),
    )
    hot_keys = skip_skew_detection_if_small(url_metrics["rows"])
    url_matches = salted_join(article_urls, url_stats, ["address"], "left", hot_keys)
    matched, match_metrics = materialize_with_metrics(
        url_matches.groupBy("article_id")
        .agg(
            F.max("stories").alias("stories"),
            *story_aggs,
            F.max("reactions").alias("reactions"),
            F.max(F.struct("stories", "address"))["address"].alias("main_address"),
            F.count("stories").alias("addresses"),
        )
        .filter(F.col("addresses") > 0),
        several=F.count_if(F.col("addresses") > 1),
    )
    if match_metrics["several"]:
        extra_counts = _count_additional_stories(
            matched, article_urls, story_urls.select("address", "story_id"), hot_keys
        )
        matched = matched.join(extra_counts, "article_id", "left").withColumn(
            "stories", F.col("stories") + F.coalesce("count", F.lit(0))
        )
    return matched.select(
        "article_id", "stories", "best_score", "first_time", "reactions"
    )


def find_reposts(stories: DataFrame) -> DataFrame:
    """Return URLs linked by multiple stories, with the first post's score and the highest score."""
    posting_order = F.struct(F.col("first_time").isNull(), "first_time", "story_id")
    return (
        _explode_story_urls(stories)
        .groupBy("address")
        .agg(
            F.count("*").alias("posts"),
            F.min("first_time").alias("first_time"),
            F.max("first_time").alias("last_time"),
            F.min_by("best_score", posting_order).alias("first_score"),
            F.max("best_score").alias("best_score"),
        )
        .filter(F.col("posts") > 1)
    )


def _explode_story_urls(stories: DataFrame) -> DataFrame:
    """Return ``(address, story_id, best_score, first_time)`` per story and normalized URL."""
    return (
        stories.withColumn(
            "address", with_pushdown_barrier(normalize_url(F.col("url")))
        )
        .dropna(subset=["address", "id"])
        .groupBy("address", F.col("id").alias("story_id"))
        .agg(F.max("score").alias("best_score"), F.min("time").alias("first_time"))
    )


def _count_additional_stories(
    matched: DataFrame,
    article_urls: DataFrame,
    story_urls: DataFrame,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Count the stories per article that link to one of its URLs but not to its most posted one."""
    main_urls = matched.filter(F.col("addresses") > 1).select(
        "article_id", "main_address"
    )
    secondary_urls = salted_join(
        article_urls, main_urls, ["article_id"], hot=hot_keys
    ).filter(F.col("address") != F.col("main_address"))
    candidates = salted_join(story_urls, secondary_urls, ["address"])
    candidates = candidates.select("article_id", "main_address", "story_id").distinct()
    join_keys = ["main_address", "story_id"]
    extra_stories = salted_join(
        candidates, story_urls.toDF(*join_keys), join_keys, "left_anti", hot_keys
    )
    return extra_stories.groupBy("article_id").count()
