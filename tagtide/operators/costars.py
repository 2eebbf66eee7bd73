"""Repository similarity based on shared stargazers.

Stars from ordinary accounts are expanded into repository pairs, which gives a bounded number of
rows per star. Prolific accounts, however many stars they have, are collected into a list per
repository instead, and their overlap is looked up for the pairs generated by ordinary accounts.
Any other pair shares only prolific accounts, so it can reach the top n only if it ranks there on
prolific accounts alone; those candidates come from a tiled search. Repositories whose list would
be too long are flagged ``is_famous`` and paired directly through all their stargazers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.overlaps import find_overlap_candidates, rank_by_jaccard, jaccard
from tagtide.operators.ranking import top_n_per_key
from tagtide.operators.skew import (
    find_hot_keys_from_counts,
    find_hot_keys,
    skip_skew_detection_if_small,
    salted_join,
)
from tagtide.operators.stars import filter_star_events
from tagtide.session import parallelism
from tagtide.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    drop_materialized,
)

PROLIFIC_STARS = 128
MAX_LISTED_ACCOUNTS = 10_000


def find_co_starred_repos(
    events: DataFrame, n: int = 6, min_shared: int = 2
) -> DataFrame:
    """Return each repository's exact top ``n`` neighbors by Jaccard similarity of stargazers."""
    stars, counts = _annotate_stars(events, min_shared)
    co_stars = _pairs_from_ordinary_accounts(stars)
    if counts["famous"]:
        co_stars = co_stars.union(_pairs_with_famous_repos(stars))
    pairs = co_stars.groupBy("a", "b").agg(F.count("*").alias("together"))
    if counts["listed"]:
        stargazer_lists = materialize(_collect_prolific_stargazers(stars))
        queries = stargazer_lists.filter(F.size("elements") >= min_shared)
        # Repositories with identical lists differ only in size, so the n + 1 smallest suffice.
        members = materialize(
            top_n_per_key(queries, "elements", ["size", "owner"], n + 1)
        )
        prolific_candidates = find_overlap_candidates(queries, members, n, min_shared)
        candidates = _symmetrize_pairs(
            _add_prolific_overlap(pairs, stargazer_lists), min_shared
        ).unionByName(prolific_candidates)
    else:
        candidates = _symmetrize_pairs(pairs, min_shared)
    return rank_by_jaccard(candidates, n).withColumnRenamed("owner", "repo")


def _annotate_stars(events: DataFrame, min_shared: int) -> tuple[DataFrame, dict]:
    """Return deduplicated stars as ``(actor_id, is_prolific, is_famous, starred)``, with counts of
    prolific accounts' stars on non-famous (``listed``) and ``famous`` repositories.

    ``starred`` is the repository metadata shuffled with each pair. Repositories with disjoint
    bitmasks share no listed account, and the one with the shorter list sorts first.
    """
    distinct_stars = (
        filter_star_events(events, "actor_id")
        .select("repo", "actor_id")
        .dropna()
        .distinct()
    )
    stars, n_stars = materialize_with_count(
        distinct_stars.withColumnRenamed("repo", "owner")
    )
    account_counts = stars.groupBy("actor_id").count()
    prolific_accounts = materialize(
        account_counts.filter(F.col("count") > PROLIFIC_STARS)
    )
    hot_keys = find_hot_keys_from_counts(prolific_accounts, ["actor_id"], "count")
    flagged_stars = salted_join(
        stars, prolific_accounts, ["actor_id"], "left", hot_keys
    )
    flagged_stars = flagged_stars.withColumn("is_prolific", F.col("count").isNotNull())

    account_bit = F.call_function(
        "shiftleft", F.col("is_prolific").cast("long"), F.hash("actor_id")
    )
    is_famous = F.count_if("is_prolific") > MAX_LISTED_ACCOUNTS
    repo_metadata = F.struct(
        F.count_if("is_prolific").alias("listed"),
        "owner",
        F.count("*").alias("size"),
        F.when(is_famous, 0).otherwise(F.bit_or(account_bit)).alias("mask"),
    )
    repos = flagged_stars.groupBy("owner").agg(
        is_famous.alias("is_famous"), repo_metadata.alias("starred")
    )
    eligible_repos = repos.filter(F.col("starred.size") >= min_shared)
    joined = salted_join(
        flagged_stars,
        eligible_repos,
        ["owner"],
        hot=skip_skew_detection_if_small(n_stars),
    )
    stars_and_counts = materialize_with_metrics(
        joined.select("actor_id", "is_prolific", "is_famous", "starred"),
        listed=F.count_if(_is_prolific_non_famous()),
        famous=F.count_if(F.col("is_prolific") & F.col("is_famous")),
    )
    drop_materialized(stars, prolific_accounts)
    return stars_and_counts


def _is_prolific_non_famous() -> Column:
    return F.col("is_prolific") & ~F.col("is_famous")


def _pairs_from_ordinary_accounts(stars: DataFrame) -> DataFrame:
    """Return one ``(a, b)`` row per ordinary account that starred both repositories."""
    return (
        stars.filter(~F.col("is_prolific"))
        .repartition(parallelism(stars.sparkSession), "actor_id")
        .groupBy("actor_id")
        .agg(F.collect_list("starred").alias("starred"))
        .select(F.explode("starred").alias("a"), "starred")
        .select("a", F.explode("starred").alias("b"))
        .filter(F.col("a") < F.col("b"))
    )


def _pairs_with_famous_repos(stars: DataFrame) -> DataFrame:
    """Return one ``(a, b)`` row per prolific account that starred both, if either is famous."""
    prolific_stars = stars.filter("is_prolific").select(
        "actor_id", "is_famous", "starred"
    )
    famous_stars = prolific_stars.filter("is_famous").select(
        "actor_id", F.col("starred").alias("famous")
    )
    hot_keys = find_hot_keys(prolific_stars, ["actor_id"], MAX_LISTED_ACCOUNTS)
    co_stars = salted_join(prolific_stars, famous_stars, ["actor_id"], hot=hot_keys)
    deduplicated = co_stars.filter(
        ~F.col("is_famous") | (F.col("starred") < F.col("famous"))
    )
    return deduplicated.select(
        F.least("starred", "famous"), F.greatest("starred", "famous")
    )


def _collect_prolific_stargazers(stars: DataFrame) -> DataFrame:
    by_repo = stars.filter(_is_prolific_non_famous()).groupBy(
        "starred.owner", "starred.size"
    )
    return by_repo.agg(F.sort_array(F.collect_list("actor_id")).alias("elements"))


def _add_prolific_overlap(pairs: DataFrame, stargazer_lists: DataFrame) -> DataFrame:
    """Add the number of shared prolific stargazers to ``together``.

    Only the shorter stargazer list is shuffled with each pair.
    """
    pairs, n_pairs = materialize_with_count(pairs)
    may_overlap = F.col("a.mask").bitwiseAND(F.col("b.mask")) != 0
    enriched = pairs.filter(may_overlap)
    for side in "ab":
        accounts = stargazer_lists.select(
            "owner", F.col("elements").alias(f"of_{side}")
        )
        keyed = enriched.withColumn("owner", F.col(f"{side}.owner"))
        enriched = salted_join(
            keyed, accounts, ["owner"], hot=skip_skew_detection_if_small(n_pairs)
        )
    overlap_count = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.filter(~may_overlap).union(
        enriched.select("a", "b", F.col("together") + overlap_count)
    )


def _symmetrize_pairs(pairs: DataFrame, min_shared: int) -> DataFrame:
    directed_pairs = [
        F.struct(
            F.col(f"{src}.owner").alias("owner"),
            F.col(f"{dst}.owner").alias("neighbor"),
        )
        for src, dst in ("ab", "ba")
    ]
    score = jaccard(F.col("together"), F.col("a.size"), F.col("b.size")).alias(
        "jaccard"
    )
    eligible_pairs = pairs.filter(F.col("together") >= min_shared)
    return eligible_pairs.select(F.inline(F.array(*directed_pairs)), "together", score)
