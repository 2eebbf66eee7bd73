"""Jobs that cluster tags into categories using pretrained vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.vectors import l2_normalize
from tagtide.operators.clustering import (
    NUM_CATEGORIES,
    cluster_from_anchors,
    collect_category_members,
    score_category_counts,
)
from tagtide.operators.tags import popular_tags
from tagtide.operators.trends import weekly_category_shares
from tagtide.plans.inputs import read_corpus, read_model


def popular_unit_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalize the popular tags' imported vectors and explode them to one row per component.

    These are the points that the categories are fitted to.

    Columns: tag, rank, position, value.
    """
    components = F.posexplode(l2_normalize(F.col("vector"))).alias("position", "value")
    exploded = read_model(spark, folder).popular_vectors.select(
        "tag", "rank", components
    )
    return exploded.withColumn("position", F.col("position") + 1)


def cluster_popular_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the popular tags to eight k-means clusters using their imported vectors.

    A large ``distance`` from the centroid indicates a tag that fits its category poorly.

    Columns: tag, rank, cluster, distance.
    """
    return read_model(spark, folder).clusters.select(
        "tag", "rank", "cluster", "distance"
    )


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """List the eight categories of the popular tags, ready for display.

    Categories are numbered from 1, and ``tag_text`` is a comma-separated list of their tags.

    Columns: category, n_tags, tags, tag_text.
    """
    return collect_category_members(read_model(spark, folder).clusters)


def choose_category_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the popular tags for each ``k`` from 2 to 12.

    ``chosen`` marks the ``k`` with the best silhouette score, as a check on the default of eight.

    Columns: k, tag, cluster, silhouette, chosen.
    """
    return score_category_counts(read_model(spark, folder).popular_vectors)


def weekly_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count the articles per week that have at least one tag in each category.

    All weeks use the same clustering, and each category is named after its most frequent tag. An
    article may count toward several categories.

    Columns: week, category, tags, articles, share.
    """
    corpus = read_corpus(spark, folder)
    return weekly_category_shares(corpus, read_model(spark, folder, corpus).clusters)


def vocabulary_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every tag with an imported vector to one of eight categories.

    K-means runs 20 iterations with the eight most frequent tags' vectors as initial centroids, so
    it needs no random seed and cluster IDs are stable across runs.

    Columns: tag, cluster, distance.
    """
    model = read_model(spark, folder)
    anchors = popular_tags(model.frequency.join(model.vectors, "tag"), NUM_CATEGORIES)
    return cluster_from_anchors(model.vectors, anchors)
