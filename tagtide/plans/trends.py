"""Technology trend jobs: tag counts overall, over time and across the three sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import trends
from tagtide.operators.crosslinks import (
    compute_attention_share,
    match_articles_to_stories,
)
from tagtide.operators.forecast import forecast_weekly_counts
from tagtide.operators.tags import (
    popular_tags,
    rank_tags,
    raw_and_clean_counts,
    tag_frequency,
)
from tagtide.operators.title_tagger import TitleTagger
from tagtide.plans.inputs import read_corpus, read_popular
from tagtide.sources.tables import read_table, read_tables


def tag_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned tag lists used by all trends and models.

    Nulls and stop tags are removed, and articles with fewer than two remaining tags are dropped.

    Columns: id, clean_tags.
    """
    return read_corpus(spark, folder).select("id", "clean_tags")


def tag_counts_raw_and_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each tag's count in the raw articles with its count in the cleaned corpus.

    The difference explains why a tag ranks differently in ``top_tags`` and in ``tag_trend``.

    Columns: tag, raw_count, clean_count, is_stop.
    """
    return raw_and_clean_counts(*read_tables(spark, folder, "articles", "stop_tags"))


def tag_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 technologies by number of occurrences in the corpus.

    This feeds the dashboard's main chart. It ignores dates and reactions.

    Columns: tag, count, rank.
    """
    return rank_tags(tag_frequency(read_corpus(spark, folder)))


def weekly_tag_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 technologies for each week.

    Weeks start on Monday, UTC. ``share`` is relative to all tag occurrences in the week.
    ``previous_count`` is the previous calendar week's count, even if the tag was not ranked then.

    Columns: week, tag, count, rank, share, previous_count.
    """
    return trends.rank_weekly_tags(read_corpus(spark, folder))


def forecast_tag_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast four weeks of mentions for the top 30 technologies and backtest the method.

    The forecast starts with the latest week, which is still incomplete. The backtest holds out the
    four preceding weeks and reports their forecasts alongside actuals and a last-value baseline.

    Columns: tag, week, actual, forecast, baseline.
    """
    return forecast_weekly_counts(read_corpus(spark, folder))


def rising_tags(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Compare each technology's count in the last 28 days with the previous 28 days.

    A ``growth`` above 1 means the tag is rising; add-one smoothing keeps it finite for new tags.
    Tags with fewer than five occurrences across both periods are excluded.

    Columns: tag, recent, earlier, growth, first_day.
    """
    return trends.tag_growth(read_corpus(spark, folder), as_of)


def rising_tag_pairs(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Compare each tag pair's co-occurrence count in the last 28 days with the previous 28 days.

    A pair can grow even when neither of its tags does. ``growth`` and the minimum of five
    occurrences are defined as in ``rising_tags``.

    Columns: tag_a, tag_b, recent, earlier, growth.
    """
    return trends.pair_growth(read_corpus(spark, folder), as_of)


def tag_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate article reactions and comments by technology.

    A frequently used tag is not necessarily widely read. The median is included because a few very
    popular articles skew the mean.

    Columns: tag, articles, reactions, comments, mean_reactions, median_reactions.
    """
    return trends.compute_tag_engagement(read_corpus(spark, folder))


def top_articles_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top six articles by reactions for each technology.

    The result is used as a reading list, so articles are deduplicated within each tag.

    Columns: tag, rank, id, reactions.
    """
    return trends.reading_lists(read_corpus(spark, folder))


def cross_source_tag_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions of each popular technology in articles, stories and stars.

    Stories and stars have no tags, so the tag is matched as a whole word in titles and repository
    names. ``attention`` is the tag's mean share across the three sources.

    Columns: tag, article_count, story_count, star_count, attention.
    """
    return compute_attention_share(
        read_popular(spark, folder), *read_tables(spark, folder, "stories", "stars")
    )


def articles_shared_as_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Join articles to the stories that link to them.

    The join key is the URL without its query string, fragment and trailing slashes. Reactions and
    best score show how the same article performed with each audience.

    Columns: article_id, stories, best_score, first_time, reactions.
    """
    return match_articles_to_stories(*read_tables(spark, folder, "articles", "stories"))


def tag_stories_from_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a popular technology for each distinct story title.

    Stories have no tags of their own, so the model is trained on the titles and tags of the
    articles.

    Columns: title, stories, tag, confidence.
    """
    corpus = read_corpus(spark, folder)
    tagger = TitleTagger.learn(corpus, popular_tags(tag_frequency(corpus)))
    return tagger.predict(read_table(spark, folder, "stories"))
