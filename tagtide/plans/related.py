"""Jobs that find related tags using pretrained vectors, and related articles by tag overlap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.cells import near, nearest_for_all
from tagtide.operators.neighbors import add_mutual_flag
from tagtide.operators.recommendations import compute_hit_rates
from tagtide.operators.related_articles import find_related_articles
from tagtide.operators.suggestions import suggest_tags
from tagtide.operators.tag_model import find_tag_neighbors
from tagtide.operators.tags import STARTER_TAGS
from tagtide.plans.inputs import read_corpus, read_model, read_vectors


def similar_tags(
    spark: SparkSession, folder: str, tags: Sequence[str] = STARTER_TAGS
) -> DataFrame:
    """Find the eight nearest neighbors of each query tag using the pretrained vectors.

    The search is exact and covers the whole vocabulary. A query tag without a vector produces no
    rows.

    Columns: tag, neighbor, similarity, rank.
    """
    return find_tag_neighbors(read_vectors(spark, folder), tags)


def all_tag_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact eight nearest neighbors of every tag using the pretrained vectors.

    ``mutual`` flags mutual nearest neighbors. Candidates that are provably too distant are pruned.
    If none can be pruned, the cost is quadratic in the vocabulary size.

    Columns: tag, rank, neighbor, similarity, mutual.
    """
    neighbors = add_mutual_flag(nearest_for_all(read_vectors(spark, folder)))
    return neighbors.select("tag", "rank", "neighbor", "similarity", "mutual")


def approx_tag_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find eight approximate nearest neighbors of every tag using the pretrained vectors.

    Recall is about 95% or higher, and the reported cosine similarities are exact.

    Columns: tag, rank, neighbor, similarity.
    """
    return near(read_vectors(spark, folder)).select(
        "tag", "rank", "neighbor", "similarity"
    )


def recommend_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend related tags for each of the 40 most frequent tags using the pretrained vectors.

    Each tag gets the first six popular tags among its 20 nearest neighbors, so it may get fewer
    than six. A tag with no recommendations gets a single row padded with nulls.

    Columns: tag, neighbor, similarity, rank.
    """
    return read_model(spark, folder).recommendations()


def recommendation_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often a tag's articles also contain one of its recommended tags.

    ``baseline_hits`` is the same count when recommending the six most frequent tags, a baseline
    that a useful model should beat.

    Columns: tag, recommended, articles, hits, hit_rate, baseline_hits.
    """
    corpus = read_corpus(spark, folder)
    return compute_hit_rates(corpus, read_model(spark, folder, corpus))


def suggest_article_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest one additional popular tag for each article.

    The suggestion is the tag nearest to the mean pretrained vector of the article's existing tags.

    Columns: id, known_tags, suggestion, similarity.
    """
    corpus = read_corpus(spark, folder)
    return suggest_tags(corpus, read_model(spark, folder, corpus))


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top six related articles for each article by Jaccard similarity of their tags.

    An article's tags are the union across its corpus rows. At least two shared tags are required,
    and ties are broken by the lower id.

    Columns: id, rank, neighbor, together, jaccard.
    """
    return find_related_articles(read_corpus(spark, folder))
