"""Tag co-occurrence statistics. Pairs are generated only within each article's tag list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.operators.graph import Graph
from tagtide.operators.ranking import top_n_per_key
from tagtide.operators.skew import skip_skew_detection_if_small, salted_join
from tagtide.operators.tags import (
    explode_distinct_tags,
    collect_tag_names,
    with_is_stop,
)
from tagtide.session import parallelism
from tagtide.sources.scratch import materialize_with_metrics

SHORT_LIST = 32


def select_tag_sets(corpus: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and each row's distinct ``tags``, sorted by code point."""
    return corpus.select(
        *extra_cols,
        with_pushdown_barrier(F.sort_array(F.array_distinct("clean_tags"))).alias(
            "tags"
        )
    )


def count_tag_pairs(corpus: DataFrame, *group_cols: str) -> DataFrame:
    """Count co-occurrences as ``(*group_cols, tag_a, tag_b, together)``, with ``tag_a <= tag_b``.

    A self-pair counts the rows that contain the tag. Short lists are paired and pre-aggregated
    map-side, before the shuffle. Long lists are first deduplicated with counts, then split into
    tiles that are repartitioned across the cluster.
    """
    # Filtering on the raw list, when available, lets each branch clean only its own rows.
    is_short = (
        F.array_size("tags" if "tags" in corpus.columns else "clean_tags") <= SHORT_LIST
    )
    short_lists = select_tag_sets(corpus.filter(is_short), *group_cols).select(
        *group_cols,
        F.col("tags").alias("left"),
        F.col("tags").alias("right"),
        F.lit(1).alias("count")
    )
    n_tags = F.array_size("tags")
    tile_size = F.lit(SHORT_LIST)
    tiles = (
        select_tag_sets(corpus.filter(~is_short), *group_cols)
        .filter(n_tags > 0)
        .groupBy(*group_cols, "tags")
        .count()
        .withColumn("a", F.explode(F.sequence(F.lit(1), n_tags, tile_size)))
        .withColumn("b", F.explode(F.sequence("a", n_tags, tile_size)))
        .select(
            *group_cols,
            F.slice("tags", "a", tile_size),
            F.slice("tags", "b", tile_size),
            "count"
        )
        .toDF(*group_cols, "left", "right", "count")
        .repartition(parallelism(corpus.sparkSession), "left", "right")
    )
    return (
        short_lists.unionByName(tiles)
        .select(*group_cols, F.explode("left").alias("tag_a"), "right", "count")
        .select(*group_cols, "tag_a", F.explode("right").alias("tag_b"), "count")
        .filter(F.col("tag_a") <= F.col("tag_b"))
        .groupBy(*group_cols, "tag_a", "tag_b")
        .agg(F.sum("count").alias("together"))
    )


def compute_pair_metrics(corpus: DataFrame) -> DataFrame:
    """Compute the count (``together``), ``jaccard`` and ``lift`` of each co-occurring tag pair."""
    pair_count = F.col("together")
    rows_a = F.col("rows_a")
    rows_b = F.col("rows_b")
    corpus_rows = corpus.agg(F.count("*")).scalar()
    return _pairs_with_tag_counts(corpus).select(
        "tag_a",
        "tag_b",
        pair_count,
        (pair_count / (rows_a + rows_b - pair_count)).alias("jaccard"),
        (
            pair_count.cast("double") * corpus_rows / (rows_a.cast("double") * rows_b)
        ).alias("lift"),
    )


def build_tag_graph(corpus: DataFrame) -> Graph:
    """Build a graph with edges between different tags, weighted by co-occurrence count."""
    return Graph.from_edges(
        count_tag_pairs(corpus).filter(F.col("tag_a") != F.col("tag_b"))
    )


def build_pruned_tag_graph(
    corpus: DataFrame, min_pair_count: int = 2, min_jaccard: float = 0.1
) -> Graph:
    """Build the tag graph, keeping only edges that meet the count and Jaccard thresholds."""
    pair_count = F.col("together")
    jaccard = pair_count / (F.col("rows_a") + F.col("rows_b") - pair_count)
    strong_pairs = _pairs_with_tag_counts(corpus, min_pair_count).filter(
        jaccard >= min_jaccard
    )
    return Graph.from_edges(strong_pairs.select("tag_a", "tag_b", pair_count))


def rank_cooccurring_popular_tags(
    corpus: DataFrame, popular_tags: DataFrame, n: int = 6
) -> DataFrame:
    """Return the top ``n`` popular tags for each tag, ranked by Jaccard similarity.

    A tag is paired only with the popular tags in its row, so the cost is linear in list length.
    """
    popular_names = collect_tag_names(popular_tags)
    popular_in_row = F.filter(
        F.array_distinct("clean_tags"), lambda tag: tag.isin(popular_names)
    )
    with_neighbors = corpus.withColumn(
        "neighbors", F.array_append(popular_in_row, F.lit(None))
    )
    # The null neighbor counts all rows with the tag. Beyond that row, each window partition has at
    # most one row per popular tag.
    pair_counts = (
        explode_distinct_tags(with_neighbors, "neighbors")
        .select("tag", F.explode("neighbors").alias("neighbor"))
        .groupBy("tag", "neighbor")
        .agg(F.count("*").alias("together"))
        .withColumn("tag_rows", F.max("together").over(Window.partitionBy("tag")))
        .filter(F.col("tag") != F.col("neighbor"))
    )
    neighbor_counts = (
        corpus.select(F.explode(popular_in_row).alias("neighbor"))
        .groupBy("neighbor")
        .count()
    )
    union_size = F.col("tag_rows") + F.col("count") - F.col("together")
    scored = pair_counts.join(F.broadcast(neighbor_counts), "neighbor").withColumn(
        "jaccard", F.col("together") / union_size
    )
    top_neighbors = top_n_per_key(scored, "tag", [F.desc("jaccard"), "neighbor"], n)
    return top_neighbors.select("tag", "rank", "neighbor", "together", "jaccard")


def compute_cooccurrence_entropy(
    articles: DataFrame, stop_tags: DataFrame, min_articles: int = 5
) -> DataFrame:
    """Compute the Shannon entropy, in bits, of each lowercased tag's co-occurrence distribution."""
    lowercase_tags = F.array_compact(F.transform("tags", lambda tag: F.lower(tag)))
    pairs = count_tag_pairs(
        articles.withColumn("clean_tags", with_pushdown_barrier(lowercase_tags))
    )
    is_self_pair = F.col("tag_a") == F.col("tag_b")
    exploded_pairs = pairs.select(
        F.explode(F.array_distinct(F.array("tag_a", "tag_b"))).alias("tag"),
        F.when(is_self_pair, F.col("together")).alias("held"),
        F.when(~is_self_pair, F.col("together")).alias("shared"),
    )
    pair_count = F.col("shared")
    entropy = F.log2(F.sum(pair_count)) - F.sum(
        pair_count * F.log2(pair_count)
    ) / F.sum(pair_count)
    tag_stats = exploded_pairs.groupBy("tag").agg(
        F.max("held").alias("articles"),
        F.count(pair_count).alias("partners"),
        F.when(F.count(pair_count) > 1, entropy).otherwise(0.0).alias("entropy"),
    )
    return with_is_stop(tag_stats.filter(F.col("articles") >= min_articles), stop_tags)


def _pairs_with_tag_counts(corpus: DataFrame, min_pair_count: int = 1) -> DataFrame:
    pair_counts, metrics = materialize_with_metrics(
        count_tag_pairs(corpus).filter(F.col("together") >= min_pair_count),
        tags=F.count_if(F.col("tag_a") == F.col("tag_b")),
    )
    tag_counts = pair_counts.filter(F.col("tag_a") == F.col("tag_b")).select(
        "tag_a", "together"
    )
    pairs = pair_counts.filter(F.col("tag_a") != F.col("tag_b"))
    hot_keys = skip_skew_detection_if_small(metrics["tags"])
    for tag_col, count_col in (("tag_a", "rows_a"), ("tag_b", "rows_b")):
        pairs = salted_join(
            pairs, tag_counts.toDF(tag_col, count_col), [tag_col], hot=hot_keys
        )
    return pairs
