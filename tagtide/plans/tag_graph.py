"""Jobs that analyze tag relationships using only co-occurrence in articles, without vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators import cooccurrence
from tagtide.operators.communities import detect_communities
from tagtide.operators.components import connected_components, name_groups
from tagtide.operators.stacks import find_frequent_stacks
from tagtide.operators.tags import (
    STARTER_TAGS,
    explode_tags,
    popular_tags,
    tag_frequency,
)
from tagtide.operators.walks import pagerank, shortest_paths
from tagtide.plans.inputs import read_corpus
from tagtide.sources.tables import read_tables


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence metrics for every pair of tags that share an article.

    ``jaccard`` is the ratio of articles with both tags to articles with either. ``lift`` is the
    ratio of observed co-occurrences to those expected under independence.

    Columns: tag_a, tag_b, together, jaccard, lift.
    """
    return cooccurrence.compute_pair_metrics(read_corpus(spark, folder))


def cooccurrence_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the six popular tags with the highest Jaccard similarity to each tag.

    No model is required, so this also covers rare tags that have no vector.

    Columns: tag, rank, neighbor, together, jaccard.
    """
    corpus = read_corpus(spark, folder)
    return cooccurrence.rank_cooccurring_popular_tags(
        corpus, popular_tags(tag_frequency(corpus))
    )


def stop_tag_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Identify candidate tags for the stop list.

    Generic tags co-occur with every topic, so they have a high co-occurrence ``entropy``. Tags are
    lowercased here and must appear in at least five articles.

    Columns: tag, articles, partners, entropy, is_stop.
    """
    return cooccurrence.compute_cooccurrence_entropy(
        *read_tables(spark, folder, "articles", "stop_tags")
    )


def frequent_tag_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four tags with a minimum support of five articles.

    ``confidence`` is the maximum over the association rules that predict one tag from the rest.

    Columns: tags, size, articles, confidence.
    """
    return find_frequent_stacks(read_corpus(spark, folder))


def tag_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Score tags by PageRank on the co-occurrence graph.

    A high score means that a tag co-occurs with many other tags, especially high-scoring ones.
    Scores sum to 1 and are accurate to 0.1%.

    Columns: tag, degree, score.
    """
    graph = cooccurrence.build_tag_graph(read_corpus(spark, folder))
    return pagerank(graph).withColumnRenamed("node", "tag")


def tag_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group all tags into families: the connected components of the pruned co-occurrence graph.

    An edge requires at least two shared articles and a Jaccard similarity of at least 0.1. Each
    family is named after its first tag, and the number of families is not set in advance.

    Columns: tag, family, size.
    """
    corpus = read_corpus(spark, folder)
    components = connected_components(cooccurrence.build_pruned_tag_graph(corpus))
    tags = explode_tags(corpus).toDF("node").distinct()
    labels = tags.join(components, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    return name_groups(labels).toDF("tag", "family", "size")


def tag_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the tag graph into connected communities with high modularity.

    No vectors are used, so this serves as an independent check on the k-means clusters. Each
    community is named after its first tag.

    Columns: tag, strength, community, size.
    """
    graph = cooccurrence.build_tag_graph(read_corpus(spark, folder))
    communities = name_groups(detect_communities(graph))
    members = graph.nodes().select("node", "strength").join(communities, "node")
    return members.toDF("tag", "strength", "community", "size")


def study_path_distances(
    spark: SparkSession, folder: str, tags: Sequence[str] = STARTER_TAGS
) -> DataFrame:
    """Compute shortest path lengths from each given tag to the others in the co-occurrence graph.

    Following ``via`` back from a tag reconstructs the path, which suggests a learning order.

    Columns: start, tag, hops, via.
    """
    corpus = read_corpus(spark, folder)
    start_tags = explode_tags(corpus).filter(F.col("tag").isin(list(tags))).distinct()
    paths = shortest_paths(
        cooccurrence.build_tag_graph(corpus), [row.tag for row in start_tags.collect()]
    )
    return paths.withColumnRenamed("node", "tag")
