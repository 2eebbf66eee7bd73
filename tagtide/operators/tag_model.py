"""The popular tags together with tag vectors: all that the dashboard's answers are made from."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.clustering import NUM_CATEGORIES, cluster_vectors
from tagtide.operators.neighbors import NUM_NEIGHBORS, find_nearest
from tagtide.operators.ranking import top_n_per_key
from tagtide.operators.skipgram import train_tag_vectors
from tagtide.operators.tags import (
    POPULAR_SIZE,
    STARTER_TAGS,
    TREND_SIZE,
    popular_tags,
    tag_frequency,
)
from tagtide.sources.report import Report
from tagtide.sources.scratch import materialize, to_local_relation

NUM_QUERY_TAGS = 40
NUM_CANDIDATES = 20
NUM_RECOMMENDATIONS = 6


@dataclass(frozen=True)
class TagModel:
    """``frequency`` is ``(tag, count)`` of a corpus and ``vectors`` is ``(tag, vector)``.

    Both may be of any size. What is derived for the popular tags is computed once and pinned.
    """

    frequency: DataFrame
    vectors: DataFrame
    popular_size: int = POPULAR_SIZE
    categories: int = NUM_CATEGORIES

    @classmethod
    def learn(cls, corpus: DataFrame, **training) -> "TagModel":
        """Train vectors on ``corpus``; ``training`` holds options of :func:`learn_vectors`."""
        frequency = materialize(tag_frequency(corpus))
        return cls(frequency, train_tag_vectors(corpus, frequency, **training))

    @cached_property
    def popular(self) -> DataFrame:
        """``(tag, count, rank)`` of the most frequent tags."""
        return popular_tags(self.frequency, self.popular_size)

    @cached_property
    def popular_vectors(self) -> DataFrame:
        """``(tag, vector, count, rank)`` of the popular tags that have a vector, in rank order."""
        known = self.vectors.join(F.broadcast(self.popular), "tag").orderBy("rank")
        # In one partition, these few rows cluster the same way on a cluster of any size.
        return to_local_relation(known, self.popular_size).coalesce(1)

    @cached_property
    def clusters(self) -> DataFrame:
        """``(tag, count, rank, cluster, distance)`` of the popular tags that have a vector."""
        clustered = cluster_vectors(self.popular_vectors, self.categories)
        return to_local_relation(clustered.drop("vector"), self.popular_size)

    def recommendations(
        self,
        tags: int = NUM_QUERY_TAGS,
        candidates: int = NUM_CANDIDATES,
        n: int = NUM_RECOMMENDATIONS,
    ) -> DataFrame:
        """What to study with each of the most frequent ``tags`` that has a vector.

        Of its nearest ``candidates`` in the whole vocabulary the first ``n`` popular ones stay, so
        a list may be short. An empty list is one row with null neighbor, similarity and rank.
        """
        asking = self.popular_vectors.filter(F.col("rank") <= tags)
        popular = F.broadcast(self.popular.select(F.col("tag").alias("neighbor")))
        close = find_nearest(asking, self.vectors, candidates).withColumnRenamed(
            "rank", "closeness"
        )
        kept = top_n_per_key(
            close.join(popular, "neighbor", "left_semi"), "tag", ["closeness"], n
        )
        lists = asking.select("tag").join(F.broadcast(kept), "tag", "left")
        return lists.select(
            "tag", "neighbor", F.round("similarity", 3).alias("similarity"), "rank"
        )

    def report(self) -> Report:
        """The dashboard's trend, categories and recommendations."""
        trend = self.popular.filter(F.col("rank") <= TREND_SIZE)
        lists = to_local_relation(
            self.recommendations(), NUM_QUERY_TAGS * NUM_RECOMMENDATIONS
        )
        return Report(trend, self.clusters.select("tag", "cluster"), lists)

    def analysis(
        self, starters: Sequence[str] = STARTER_TAGS, trend_size: int = 20
    ) -> DataFrame:
        """The trend, the categories and the starters' neighbors, as sections of one table."""
        counts = self.frequency.filter(F.col("tag").isin(list(starters)))
        sections = {
            "trend": self.popular.filter(F.col("rank") <= trend_size),
            "cluster": self.clusters,
            "neighbor": find_tag_neighbors(self.vectors, starters).join(
                F.broadcast(counts), "tag"
            ),
        }
        return union_sections(sections).select(
            "section", "tag", "rank", "count", "cluster", "neighbor", "similarity"
        )


def find_tag_neighbors(
    vectors: DataFrame, tags: Sequence[str] = STARTER_TAGS, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """The ``k`` nearest tags to each of the named ones; a tag without a vector is passed over."""
    return find_nearest(vectors.filter(F.col("tag").isin(list(tags))), vectors, k)


def union_sections(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack tables under their names in ``section``; columns that one lacks are null."""
    first, *rest = (
        table.withColumn("section", F.lit(name)) for name, table in tables.items()
    )
    for table in rest:
        first = first.unionByName(table, allowMissingColumns=True)
    return first
