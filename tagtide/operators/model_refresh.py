"""Incrementally update tag vectors from new articles within the existing embedding space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.vectors import euclidean_distance, l2_normalize, vector_sum
from tagtide.operators.cooccurrence import build_tag_graph
from tagtide.operators.skew import salted_join
from tagtide.operators.skipgram import MIN_COUNT
from tagtide.operators.tags import explode_tags
from tagtide.sources.scratch import materialize


def merge_versions(applied: DataFrame, crawled: DataFrame) -> DataFrame:
    """Return the latest ``(id, seen, tags)`` per ``id``; ``is_new`` flags rows from ``crawled``."""
    is_new = F.col("applied_seen").isNull() | (F.col("seen") > F.col("applied_seen"))
    joined = crawled.join(
        applied.toDF("id", "applied_seen", "applied_tags"), "id", "full"
    )
    latest_cols = {
        name: F.when(is_new, F.col(name)).otherwise(F.col(f"applied_{name}"))
        for name in ("seen", "tags")
    }
    flagged = joined.withColumn("is_new", F.coalesce(is_new, F.lit(False)))
    return flagged.withColumns(latest_cols).select("id", "seen", "tags", "is_new")


def get_current_articles(articles: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``(tags, is_new)`` for the crawled ``versions`` and for stored articles without one."""
    unmatched = salted_join(
        articles.select("id", "tags"), versions.select("id"), ["id"], "left_anti"
    )
    return versions.select("tags", "is_new").union(
        unmatched.select("tags", F.lit(False))
    )


def update_tag_vectors(
    vectors: DataFrame,
    corpus: DataFrame,
    learning_rate: float = 0.25,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return ``(tag, count, change, shift, vector)`` for every existing or newly added tag.

    ``corpus`` flags its new rows in ``is_new``. A tag's context vector is the normalized weighted
    sum of the existing vectors of its co-occurring tags, with frequent tags down-weighted. A tag
    with no vector and at least ``min_count`` occurrences is initialized to its context (added). An
    existing tag is interpolated towards its context by ``learning_rate`` times the fraction of its
    occurrences that are new (moved), or left unchanged (kept). Output vectors are L2-normalized,
    and ``shift`` is the Euclidean distance each has moved.
    """
    tag_stats = (
        explode_tags(corpus, "is_new")
        .groupBy("tag")
        .agg(
            F.count("*").alias("count"),
            F.avg(F.col("is_new").cast("int")).alias("new_share"),
        )
    )
    nonzero_vectors = vectors.filter(F.exists("vector", lambda x: x != 0))
    old_vectors = nonzero_vectors.select(
        "tag", l2_normalize(F.col("vector")).alias("old")
    )
    tags = materialize(old_vectors.join(tag_stats, "tag", "full").fillna(0))
    node_values = tags.dropna().select(F.col("tag").alias("node"), "old", "count")
    weighted_sum = vector_sum(F.col("old"), F.col("weight") / F.sqrt("count"))
    contexts = (
        build_tag_graph(corpus)
        .send(node_values)
        .groupBy(F.col("dst").alias("tag"))
        .agg(weighted_sum.alias("pull"))
        .select("tag", l2_normalize(F.col("pull")).alias("context"))
    )
    step = learning_rate * F.col("new_share")
    interpolated = F.zip_with(
        "old", "context", lambda old, context: old + step * (context - old)
    )
    is_added = F.col("old").isNull()
    is_moved = F.col("context").isNotNull() & (F.col("new_share") > 0)
    vector = (
        F.when(is_added, F.col("context"))
        .when(is_moved, l2_normalize(interpolated))
        .otherwise(F.col("old"))
    )
    return (
        tags.join(contexts, "tag", "left")
        .filter(
            ~is_added | (F.col("context").isNotNull() & (F.col("count") >= min_count))
        )
        .withColumn(
            "change",
            F.when(is_added, "added").when(is_moved, "moved").otherwise("kept"),
        )
        .withColumn("vector", vector)
        .withColumn("shift", euclidean_distance(F.col("old"), F.col("vector")))
        .select("tag", "count", "change", "shift", "vector")
    )
