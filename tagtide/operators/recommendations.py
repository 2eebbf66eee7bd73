"""Serve tag recommendations and evaluate them against the tags authors actually use."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.neighbors import NUM_NEIGHBORS, find_nearest
from tagtide.operators.ranking import collect_ranked_list
from tagtide.operators.tag_model import NUM_RECOMMENDATIONS, NUM_QUERY_TAGS, TagModel
from tagtide.operators.tags import (
    with_publish_day,
    explode_distinct_tags,
    collect_tag_names,
)
from tagtide.sources.scratch import to_local_relation


def build_tag_picker(recommendations: DataFrame) -> DataFrame:
    """Return one row per tag with its ranked neighbors and its menu position in code point order."""
    neighbor_lists = recommendations.groupBy("tag").agg(
        collect_ranked_list("neighbor").alias("neighbors"),
        F.min_by("similarity", "rank").alias("best_similarity"),
    )
    position = F.row_number().over(Window.orderBy("tag")).alias("menu_position")
    return neighbor_lists.select("tag", position, "neighbors", "best_similarity")


def get_tag_recommendations(recommendations: DataFrame, tag: str) -> DataFrame:
    """Return a tag's ``(neighbor, similarity)`` rows by rank; empty if it is unknown or has none."""
    matches = recommendations.filter(
        (F.col("tag") == tag) & F.col("neighbor").isNotNull()
    )
    return matches.orderBy("rank").select("neighbor", "similarity")


def compute_hit_rates(corpus: DataFrame, model: TagModel) -> DataFrame:
    """Compute how often a tag's articles contain a recommended tag, with a popularity baseline."""
    top_tags = F.lit(collect_tag_names(model.popular)[: NUM_RECOMMENDATIONS + 1]).cast(
        "array<string>"
    )
    neighbor_lists = (
        model.recommendations()
        .groupBy("tag")
        .agg(collect_ranked_list("neighbor").alias("neighbors"))
    )
    baseline = F.slice(F.array_remove(top_tags, F.col("tag")), 1, NUM_RECOMMENDATIONS)
    hits = F.count_if(F.arrays_overlap("clean_tags", "neighbors"))
    return (
        _explode_by_listed_tags(corpus, neighbor_lists.withColumn("baseline", baseline))
        .groupBy("tag", F.array_size("neighbors").alias("recommended"))
        .agg(
            F.count("*").alias("articles"),
            hits.alias("hits"),
            (hits / F.count("*")).alias("hit_rate"),
            F.count_if(F.arrays_overlap("clean_tags", "baseline")).alias(
                "baseline_hits"
            ),
        )
    )


def split_by_time(
    corpus: DataFrame, test_days: int = 28
) -> tuple[DataFrame, DataFrame]:
    """Split the dated corpus rows into train and test, holding out the last ``test_days`` days."""
    dated = with_publish_day(corpus)
    last_day = F.lit(dated.agg(F.max("day")).first()[0]).cast("date")
    is_test = F.datediff(last_day, "day") < test_days
    return dated.filter(~is_test), dated.filter(is_test)


def count_holdout_hits(model: TagModel, holdout: DataFrame) -> DataFrame:
    """Return each frequent tag's nearest popular tags and their hit count on ``holdout``."""
    vectors = model.popular_vectors
    queries = vectors.filter(F.col("rank") <= NUM_QUERY_TAGS)
    neighbor_lists = to_local_relation(
        _collect_neighbor_lists(queries, vectors, NUM_RECOMMENDATIONS), NUM_QUERY_TAGS
    )
    counts = (
        _explode_by_listed_tags(holdout, neighbor_lists)
        .groupBy("tag")
        .agg(
            F.count("*").alias("test_articles"),
            F.count_if(F.arrays_overlap("clean_tags", "neighbors")).alias("hits"),
        )
    )
    return neighbor_lists.join(F.broadcast(counts), "tag", "left").fillna(0)


def compute_neighbor_drift(
    old: TagModel, new: TagModel, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Compare two models' nearest-neighbor lists, restricted to the popular tags common to both."""
    neighbor_lists = []
    for name, model, other in (
        ("old_neighbors", old, new),
        ("new_neighbors", new, old),
    ):
        common = model.popular_vectors.join(
            F.broadcast(other.popular_vectors), "tag", "left_semi"
        )
        neighbor_lists.append(
            _collect_neighbor_lists(common, common, k).toDF("tag", name)
        )
    overlap = F.array_size(F.array_intersect("old_neighbors", "new_neighbors"))
    return (
        neighbor_lists[0].join(neighbor_lists[1], "tag").withColumn("overlap", overlap)
    )


def _collect_neighbor_lists(
    queries: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    neighbors = queries.select("tag").join(
        F.broadcast(find_nearest(queries, vectors, k)), "tag", "left"
    )
    return neighbors.groupBy("tag").agg(
        collect_ranked_list("neighbor").alias("neighbors")
    )


def _explode_by_listed_tags(corpus: DataFrame, neighbor_lists: DataFrame) -> DataFrame:
    """Explode the corpus by distinct tag and join ``neighbor_lists`` (one row per popular tag)."""
    return explode_distinct_tags(corpus, "clean_tags").join(
        F.broadcast(neighbor_lists), "tag"
    )
