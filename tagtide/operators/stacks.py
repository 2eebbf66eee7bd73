"""Mine technology stacks: small frequent itemsets of article tags."""

from functools import reduce
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.cooccurrence import select_tag_sets
from tagtide.operators.skew import skip_skew_detection_if_small, salted_join
from tagtide.session import parallelism
from tagtide.sources.scratch import materialize, materialize_with_metrics

MAX_DIRECT_LENGTH = 32
SUBSETS_PER_TAG = 8


def find_frequent_stacks(
    corpus: DataFrame, min_articles: int = 5, max_size: int = 4
) -> DataFrame:
    """Return ``(tags, size, articles, confidence)`` for frequent sets of 2 to ``max_size`` tags.

    ``confidence`` is the maximum over the association rules that predict one tag from the rest of
    the stack. All subsets of short tag lists are counted in one pass. Long lists have too many
    subsets, so their stacks are mined level by level, extending frequent stacks one tag at a time.
    """
    tag_sets = materialize(
        select_tag_sets(corpus)
        .groupBy("tags")
        .agg(F.count("*").alias("articles"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    length_limit, max_length = _get_length_limits(tag_sets, max_size)
    is_short = F.array_size("tags") <= length_limit
    counts = _sum_stack_counts(_enumerate_subsets(tag_sets.filter(is_short), max_size))
    if max_length > length_limit:
        counts = _grow_frequent_stacks(
            tag_sets.filter(~is_short), materialize(counts), min_articles, max_size
        )
    frequent_stacks, metrics = materialize_with_metrics(
        counts.filter(F.col("articles") >= min_articles), stacks=F.count("*")
    )
    antecedents = frequent_stacks.filter(F.array_size("stack") > 1).withColumn(
        "rest",
        F.explode(F.transform("stack", lambda tag: F.array_remove("stack", tag))),
    )
    antecedent_counts = frequent_stacks.toDF("rest", "rest_articles")
    return (
        salted_join(
            antecedents,
            antecedent_counts,
            ["rest"],
            hot=skip_skew_detection_if_small(metrics["stacks"]),
        )
        .groupBy(
            F.col("stack").alias("tags"),
            F.array_size("stack").alias("size"),
            "articles",
        )
        .agg(F.max(F.col("articles") / F.col("rest_articles")).alias("confidence"))
    )


def _get_length_limits(tag_sets: DataFrame, max_size: int) -> tuple[int, int]:
    """Return the list length limit for subset enumeration and the longest (capped) list length.

    The limit keeps the cost of enumeration linear in the input size.
    """
    capped_length = F.least(F.array_size("tags"), F.lit(MAX_DIRECT_LENGTH + 1))
    counts_by_length = dict(tag_sets.groupBy(capped_length).count().collect())
    budget = SUBSETS_PER_TAG * sum(
        length * count for length, count in counts_by_length.items()
    )
    length_limit = 0
    for length in range(1, MAX_DIRECT_LENGTH + 1):
        budget -= counts_by_length.get(length, 0) * sum(
            comb(length, k + 1) for k in range(max_size)
        )
        if budget < 0:
            break
        length_limit = length
    return length_limit, max(counts_by_length, default=0)


def _sum_stack_counts(stacks: DataFrame) -> DataFrame:
    return stacks.groupBy("stack").agg(F.sum("articles").alias("articles"))


def _slice_after(tags: str, index: Column) -> Column:
    return F.slice(tags, index + 2, F.array_size(tags))


def _enumerate_subsets(tag_sets: DataFrame, max_size: int) -> DataFrame:
    """Return one row per non-empty subset of up to ``max_size`` tags.

    Subsets are built from ascending array positions; a position past the end marks an unused slot.
    """
    n_tags = F.array_size("tags")
    positions = [f"position_{slot}" for slot in range(max_size)]
    combinations = tag_sets.withColumn(
        positions[0], F.explode(F.sequence(F.lit(0), n_tags - 1))
    )
    for previous, position in zip(positions, positions[1:]):
        next_positions = F.sequence(F.least(F.col(previous) + 1, n_tags), n_tags)
        combinations = combinations.withColumn(position, F.explode(next_positions))
    members = F.array(*[F.get("tags", F.col(position)) for position in positions])
    size = sum((F.col(position) < n_tags).cast("int") for position in positions)
    return combinations.select(F.slice(members, 1, size).alias("stack"), "articles")


def _grow_frequent_stacks(
    long_sets: DataFrame, short_counts: DataFrame, min_articles: int, max_size: int
) -> DataFrame:
    """Return all frequent stacks by mining ``long_sets`` level-wise and adding ``short_counts``."""
    n_partitions = parallelism(long_sets.sparkSession)
    levels = []
    projected_sets = long_sets.withColumn("prefix", F.array().cast("array<string>"))
    for size in range(1, max_size + 1):
        candidates = projected_sets.select(
            "set_id", "articles", "prefix", F.explode("tags").alias("tag")
        )
        candidates = candidates.withColumn(
            "stack", F.array_append("prefix", F.col("tag"))
        )
        level_short_counts = short_counts.filter(F.array_size("stack") == size)
        counts = _sum_stack_counts(
            candidates.select("stack", "articles").unionByName(level_short_counts)
        )
        levels.append(materialize(counts.filter(F.col("articles") >= min_articles)))
        if size == max_size:
            break
        # Prune the search: extend a prefix only with tags that form a frequent stack with it.
        projected_sets = materialize(
            salted_join(candidates, levels[-1].select("stack"), ["stack"], "left_semi")
            .groupBy("set_id", "articles", "prefix")
            .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
            .select("*", F.posexplode("tags").alias("index", "tag"))
            .select(
                "set_id",
                "articles",
                F.array_append("prefix", F.col("tag")).alias("prefix"),
                _slice_after("tags", F.col("index")).alias("tags"),
            )
            .repartition(n_partitions, "set_id", "prefix")
        )
    return reduce(DataFrame.unionByName, levels)
