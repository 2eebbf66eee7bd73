"""Single-pass estimates from fixed-size sketches, with no shuffle by repository or actor."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.functions.times import END_OF_YEAR_9999, epoch_to_date, parse_utc_date
from tagtide.operators.stars import filter_star_events

TRACKED_REPOS = 8_192
SKETCH_GROUPS = 256
HLL_BITS = 14
QUANTILE_ACCURACY = 2_000


def find_heavy_hitter_repos(events: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return repositories whose estimated ``stars`` reach ``min_share`` of the exact ``total``.

    At this size, the frequent-items sketch has an error below 0.03% of the total. Partial
    sketches are merged in two stages so that no single task has to merge all of them.
    """
    top_k = ceil(2 / min_share)
    if top_k > TRACKED_REPOS:
        raise ValueError(f"A share of {min_share} is too small for the sketch")
    sketches = (
        filter_star_events(events)
        .filter(F.col("repo").isNotNull())
        .groupBy(F.spark_partition_id() % SKETCH_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(repo, {TRACKED_REPOS})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to merge, yields no rows.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_REPOS})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total"
    )
    return estimates.toDF("repo", "stars", "total").filter(
        F.col("stars") >= min_share * F.col("total")
    )


def estimate_star_reach(events: DataFrame, days: int = 3) -> DataFrame:
    """Count stars per day and estimate daily and rolling distinct repositories and stargazers."""
    source_cols = {"repos": "repo", "stargazers": "actor_id"}
    # Hash the values first because the HLL sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(source_col), F.xxhash64(source_col)), HLL_BITS
        ).alias(name)
        for name, source_col in source_cols.items()
    ]
    daily = (
        filter_star_events(events, "actor_id")
        .withColumn("day", with_pushdown_barrier(parse_utc_date(F.col("created_at"))))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count("*").alias("stars"), *sketches)
        .withColumn("age", F.explode(F.lit(list(range(days)))))
    )
    is_current_day = F.col("age") == 0
    sketch_cols = {name: F.when(is_current_day, F.col(name)) for name in source_cols}
    sketch_cols |= {f"{name}_{days}d": F.col(name) for name in source_cols}
    return (
        daily.groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.col("stars"))).alias("stars"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(name)
                for name, sketch in sketch_cols.items()
            ],
        )
        .filter(F.col("stars").isNotNull())
    )


def estimate_score_quantiles(
    stories: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Count scored stories and estimate their score percentiles per UTC posting day."""
    quantiles = [percent / 100 for percent in percents]
    percentile_cols = [
        F.col("scores")[i].alias(f"p{percent}") for i, percent in enumerate(percents)
    ]
    return (
        stories.filter(
            F.col("score").isNotNull() & F.col("time").between(0, END_OF_YEAR_9999)
        )
        .groupBy(epoch_to_date(F.col("time")).alias("day"))
        .agg(
            F.count("*").alias("stories"),
            F.percentile_approx("score", quantiles, QUANTILE_ACCURACY).alias("scores"),
        )
        .select("day", "stories", *percentile_cols)
    )
