"""Find related articles by Jaccard similarity of their technology tags."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.overlaps import find_overlap_candidates, rank_by_jaccard, jaccard
from tagtide.operators.ranking import top_n_per_key
from tagtide.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_hot,
    skip_skew_detection_if_small,
    salted_join,
)
from tagtide.operators.tags import explode_distinct_tags
from tagtide.session import parallelism
from tagtide.sources.scratch import materialize, materialize_with_count

MAX_SHORT_TAGS = 6
# An article can have a few hundred candidates, which a task buffers during ranking.
ARTICLES_PER_TASK = 10_000


def find_related_articles(
    corpus: DataFrame, n: int = 6, min_shared: int = 2
) -> DataFrame:
    """Return ``(id, rank, neighbor, together, jaccard)`` for each article's exact top ``n`` neighbors.

    Avoids an all-pairs comparison. Among articles that share a tag subset, the best matches are
    those with the fewest tags, with ties broken by lowest id. Each subset keeps its top ``n + 1``
    articles, and an article is compared only with the top articles of its own subsets, so the cost
    is linear regardless of tag frequency. The rare long tag lists have too many subsets to
    enumerate and are compared with all other lists in tiles.
    """
    tags = F.sort_array(F.collect_set("tag")).alias("elements")
    tag_sets = (
        explode_distinct_tags(corpus, "id")
        .groupBy(F.col("id").alias("owner"))
        .agg(tags)
    )
    tag_sets, n_sets = materialize_with_count(
        tag_sets.withColumn("size", F.size("elements"))
    )
    is_short = F.col("size") <= MAX_SHORT_TAGS
    short_sets = tag_sets.filter(is_short)
    long_sets = tag_sets.filter(~is_short)

    # Among articles with identical tags, only the first n + 1 can be selected as neighbors.
    # The rest find all their neighbors among those, so they need no further search.
    eligible_sets = materialize(top_n_per_key(tag_sets, "elements", ["owner"], n + 1))
    short_candidates = _find_subset_candidates(
        short_sets, eligible_sets.filter(is_short), n_sets, n, min_shared
    )
    long_candidates = find_overlap_candidates(
        long_sets, eligible_sets, n, min_shared, both_ways=True
    )
    # A single shuffle by article covers both pair deduplication and ranking.
    n_partitions = max(
        parallelism(corpus.sparkSession), ceil(n_sets / ARTICLES_PER_TASK)
    )
    ranked = rank_by_jaccard(
        short_candidates.union(long_candidates).repartition(n_partitions, "owner"), n
    )
    return ranked.withColumnRenamed("owner", "id").withColumn(
        "together", ranked.together.cast("int")
    )


def _find_subset_candidates(
    tag_sets: DataFrame, eligible_sets: DataFrame, n_sets: int, n: int, min_shared: int
) -> DataFrame:
    """Pair each tag set with the top ``n`` other articles of each of its subsets.

    A true neighbor is a top article of the pair's full intersection, so the pair's highest-scoring
    row has the exact overlap. Proper subsets are only needed for ``eligible_sets``.
    """
    full_sets = tag_sets.filter(F.col("size") >= min_shared).withColumnRenamed(
        "elements", "subset"
    )
    subsets = eligible_sets.withColumn(
        "subset", F.explode(_enumerate_subsets(min_shared))
    )
    article_subsets = _encode_subset_keys(full_sets).union(
        _encode_subset_keys(subsets).filter(F.col("together") < F.col("size"))
    )
    hot = (
        _find_hot_subsets(tag_sets, min_shared)
        if skip_skew_detection_if_small(n_sets) is None
        else {}
    )
    other_leaders = F.filter(
        "leaders", lambda leader: leader["owner"] != F.col("owner")
    )
    return (
        _add_subset_leaders(article_subsets, n + 1, hot)
        .withColumn("other", F.explode(F.slice(other_leaders, 1, n)))
        .select(
            "owner",
            F.col("other.owner").alias("neighbor"),
            "together",
            jaccard(F.col("together"), F.col("size"), F.col("other.size")).alias(
                "jaccard"
            ),
        )
    )


def _add_subset_leaders(article_subsets: DataFrame, n: int, hot: HotKeys) -> DataFrame:
    """Add ``leaders``: the top ``n`` articles containing the row's subset, ordered by size and id.

    Non-hot subsets use a window, which needs a single shuffle. Hot subsets have too many rows for
    one task, so their top articles are computed separately and joined back.
    """
    sort_cols = ["size", "owner"]
    rank_window = Window.partitionBy("subset").orderBy(*sort_cols)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    leader = F.when(F.col("rank") <= n, F.struct(*sort_cols))
    non_hot_rows = (
        article_subsets.filter(~is_hot(["subset"], hot))
        .withColumn("rank", F.row_number().over(rank_window))
        .withColumn("leaders", F.collect_list(leader).over(full_window))
        .drop("rank")
    )
    hot_rows = article_subsets.filter(is_hot(["subset"], hot))
    leaders = (
        top_n_per_key(hot_rows, "subset", sort_cols, n)
        .groupBy("subset")
        .agg(F.sort_array(F.collect_list(leader)).alias("leaders"))
    )
    return non_hot_rows.unionByName(salted_join(hot_rows, leaders, ["subset"], hot=hot))


def _find_hot_subsets(tag_sets: DataFrame, min_size: int) -> HotKeys:
    """Find the tag subsets that are hot keys.

    A subset cannot be more frequent than any of its tags, so only subsets of hot tags are counted.
    """
    hot_tags = find_hot_keys(
        tag_sets.select(F.explode("elements").alias("tag")), ["tag"]
    )
    if len(hot_tags) < min_size:
        return {}
    hot_tag_sets = tag_sets.withColumn(
        "elements", F.filter("elements", lambda tag: is_hot([tag], hot_tags))
    )
    return find_hot_keys(
        _encode_subset_keys(
            hot_tag_sets.withColumn("subset", F.explode(_enumerate_subsets(min_size)))
        ),
        ["subset"],
    )


def _encode_subset_keys(subsets: DataFrame) -> DataFrame:
    """Return ``(owner, size, together, subset)`` with each subset encoded as a string key.

    A string key is smaller than an array. Tags are length-prefixed to prevent collisions.
    """
    encoded_tags = F.transform(
        "subset", lambda tag: F.concat_ws(":", F.octet_length(tag), tag)
    )
    subset_size = F.size("subset").alias("together")
    return subsets.select(
        "owner", "size", subset_size, F.concat_ws("", encoded_tags).alias("subset")
    )


def _enumerate_subsets(min_size: int) -> Column:
    """Return all subsets of a short ``elements`` array with at least ``min_size`` members."""

    def select_by_mask(mask: Column) -> Column:
        return F.filter("elements", lambda _, index: F.getbit(mask, index) == 1)

    masks = F.sequence(F.lit(1), F.pow(2, F.size("elements")).cast("int") - 1)
    return F.transform(
        F.filter(masks, lambda mask: F.bit_count(mask) >= min_size), select_by_mask
    )
