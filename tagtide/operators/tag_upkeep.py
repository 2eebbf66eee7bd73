"""Detect sources of noise in tag counts: spelling variants and later edits by authors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.skew import skip_skew_detection_if_small, salted_join
from tagtide.sources.scratch import materialize_with_metrics


def spelling_variants(articles: DataFrame) -> DataFrame:
    """Return ``(variant, count, usual, usual_count)`` for each non-canonical tag spelling.

    Spellings are grouped ignoring case and surrounding spaces; the most frequent one is canonical.
    """
    tags = articles.select(F.explode("tags").alias("variant")).dropna()
    counts, metrics = materialize_with_metrics(
        tags.groupBy("variant").count().withColumn("form", F.lower(F.trim("variant"))),
        tags=F.count("*"),
    )
    canonical = counts.groupBy("form").agg(
        F.min(F.struct(-F.col("count"), "variant"))["variant"].alias("usual"),
        F.max("count").alias("usual_count"),
    )
    return (
        salted_join(
            counts,
            canonical,
            ["form"],
            hot=skip_skew_detection_if_small(metrics["tags"]),
        )
        .filter(F.col("variant") != F.col("usual"))
        .select("variant", "count", "usual", "usual_count")
    )


def tag_edits(versions: DataFrame) -> DataFrame:
    """Count the articles that gained or lost each tag between crawls, as ``(tag, added, removed)``.

    Compares each article's first and last versions with non-null tags.
    """

    def tag_difference(left_col: str, right_col: str) -> Column:
        return F.array_compact(F.array_except(left_col, right_col))

    edits = F.create_map(
        F.lit("added"),
        tag_difference("last", "first"),
        F.lit("removed"),
        tag_difference("first", "last"),
    )
    return (
        versions.dropna(subset=["id", "tags"])
        .groupBy("id")
        .agg(
            F.min_by("tags", "seen").alias("first"),
            F.max_by("tags", "seen").alias("last"),
        )
        .select(F.explode(edits).alias("edit", "tags"))
        .select("edit", F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(
            *[
                F.count_if(F.col("edit") == edit).alias(edit)
                for edit in ("added", "removed")
            ]
        )
    )
