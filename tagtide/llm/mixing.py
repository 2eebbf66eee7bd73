"""Temperature sampling: rebalance a corpus's source distribution, subject to an epoch limit.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (the original
distribution). The weight determines the source's token budget, which is filled from its document
blocks, reshuffled each epoch. No document repeats until its entire source has been sampled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.rows import add_prefix_sum, unwrap_rows, wrap_rows
from tagtide.sources.scratch import materialize, to_local_relation, drop_materialized

MAX_SOURCES = 100_000


@dataclass(frozen=True)
class MixTarget:
    """Target size, entropy and epoch limit for a source mix.

    ``size`` is the output token count as a multiple of the corpus's. ``entropy`` is the target
    entropy of the weights as a fraction of the maximum. ``max_epochs`` limits the passes over any
    source and takes precedence over the entropy target.
    """

    size: float = 1.0
    entropy: float = 0.95
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        if not (0 < self.size <= self.max_epochs and 0 <= self.entropy <= 1):
            raise ValueError(
                "A mix needs 0 < size <= max_epochs and an entropy from 0 to 1"
            )

    def exponent(self, tokens: np.ndarray) -> float:
        """Return the exponent nearest 1 that meets the entropy target, subject to the epoch cap."""
        shares = tokens / tokens.sum()

        def compute_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent).sum()

        def meets_entropy_target(exponent: float) -> bool:
            weights = compute_weights(exponent)
            return -(weights * np.log(weights)).sum() >= self.entropy * np.log(
                len(weights)
            )

        def is_within_epoch_limit(exponent: float) -> bool:
            return (
                self.size * compute_weights(exponent) / shares
            ).max() <= self.max_epochs

        return _bisect(
            is_within_epoch_limit,
            1.0,
            towards=_bisect(meets_entropy_target, 0.0, towards=1.0),
        )


def estimate_token_count(text: Column) -> Column:
    """Estimate tokens without a tokenizer as the word count plus one end-of-document token."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1


def plan_mix(source_totals: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``weight`` and ``budget`` to a DataFrame with one ``source_tokens`` row per source.

    Sources with no tokens are excluded. Raises an error for more than ``MAX_SOURCES`` sources.
    """
    source_totals = to_local_relation(
        source_totals.filter(F.col("source_tokens") > 0), MAX_SOURCES
    )
    tokens = np.sort(source_totals.toArrow()["source_tokens"].to_numpy()).astype(float)
    exponent = target.exponent(tokens) if len(tokens) else 1.0
    weight = F.pow("source_tokens", F.lit(exponent)) / float((tokens**exponent).sum())
    budget = F.round(weight * float(target.size * tokens.sum())).cast("long")
    return source_totals.withColumns({"weight": weight, "budget": budget})


def mix_sources(
    rows: DataFrame,
    tokens: Column,
    target: MixTarget = MixTarget(),
    *,
    source: str = "source",
    key: str = "doc_id",
    block_size: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled occurrence, with source ``weight``, ``epoch`` and ``progress``.

    ``progress`` is the fraction of the source's budget consumed before the row, so sorting by it
    interleaves sources according to their weights. No source exceeds its budget, and any shortfall
    is less than one document. Blocks contain about ``block_size`` documents. A null source is
    treated as its own source, and null or negative ``tokens`` count as 0. Rows with the same source
    and key are sampled together.
    """
    source_hash = F.xxhash64(F.col(source).cast("string"))
    sample_hash = F.xxhash64(F.lit(seed), source_hash, F.col(key).cast("string"))
    wrapped_df = wrap_rows(
        rows,
        origin=source_hash,
        draw=sample_hash,
        tokens=F.greatest(tokens.cast("long"), F.lit(0)),
    )
    token_counts = materialize(
        wrapped_df.groupBy("origin", "draw").agg(F.sum("tokens").alias("tokens"))
    )
    source_totals = token_counts.groupBy("origin").agg(
        F.sum("tokens").alias("source_tokens"),
        F.ceil(F.count("*") / block_size).alias("blocks"),
    )
    allocations = materialize(
        _allocate_blocks(token_counts, plan_mix(source_totals, target), seed)
    )
    drop_materialized(token_counts)
    sampled_df = wrapped_df.join(allocations.hint("shuffle_hash"), ["origin", "draw"])
    return unwrap_rows(sampled_df, "weight", "epoch", "progress")


def _allocate_blocks(token_counts: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Concatenate each source's shuffled blocks across epochs and truncate at its token budget."""
    members = token_counts.join(F.broadcast(plan), "origin").select(
        *token_counts.columns, F.pmod("draw", "blocks").alias("block")
    )
    last_epoch = F.greatest(
        F.ceil(F.col("budget") / F.col("source_tokens")) - 1, F.lit(0)
    )
    block_schedule = (
        members.groupBy("origin", "block")
        .agg(F.sum("tokens").alias("block_tokens"))
        .join(F.broadcast(plan), "origin")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
        .withColumn("turn", F.xxhash64(F.lit(seed), "origin", "epoch", "block"))
    )
    block_schedule = add_prefix_sum(
        block_schedule, ["origin", "epoch"], "turn", F.col("block_tokens")
    )
    block_running_total = F.sum("tokens").over(
        Window.partitionBy("origin", "block").orderBy("draw")
    )
    cumulative_tokens = (
        F.col("epoch") * F.col("source_tokens")
        + F.col("before")
        + F.col("within_block")
    )
    progress = (cumulative_tokens - F.col("tokens")) / F.greatest("budget", F.lit(1))
    return (
        members.withColumn("within_block", block_running_total)
        .join(block_schedule, ["origin", "block"])
        .filter(cumulative_tokens <= F.col("budget"))
        .select("origin", "draw", "weight", "epoch", progress.alias("progress"))
    )


def _bisect(predicate: Callable[[float], bool], start: float, towards: float) -> float:
    """Find the value nearest ``towards`` satisfying ``predicate``, assumed true at ``start``."""
    if predicate(towards):
        return towards
    while abs(towards - start) > 1e-12:
        midpoint = (start + towards) / 2
        start, towards = (
            (midpoint, towards) if predicate(midpoint) else (start, midpoint)
        )
    return start
