"""Weighted rendezvous hashing: assign each record to the shard with the highest score for its key.

A score depends only on the key, the shard index and the shard weight. Adding a shard or raising its
weight therefore only moves records into it, and retiring one only moves its own records.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.reuse import bind
from tagtide.llm.rows import add_prefix_sum, unwrap_rows, wrap_rows
from tagtide.operators.skew import SALT_COLUMN, salt_hot_keys, find_hot_keys
from tagtide.sources.scratch import materialize


def shard_for_key(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard index for ``key``, distributing keys in proportion to ``weights``.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is
    a valid key. A weight of 0 retires a shard without renumbering the others.
    """
    if not all(0 <= weight < inf for weight in weights) or not any(weights):
        raise ValueError("Shard weights must be finite, not negative and not all 0")

    def score_shards(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return F.struct(
                (weight / -F.log(uniform)).alias("bid"), shard.alias("shard")
            )

        return F.transform(F.lit([float(weight) for weight in weights]), score_shard)

    key_hash = F.xxhash64(F.lit(seed), key.cast("string"))
    return F.array_max(bind(key_hash, score_shards))["shard"]


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Slots are ordered by a seeded hash of the key, so each shard is shuffled for training. Rows with
    equal keys, including null, share a shard and get different slots. Empty input returns no rows.
    """
    sharded = wrap_rows(
        df,
        shard=shard_for_key(F.col(key), weights, seed),
        draw=F.xxhash64(F.col(key).cast("string"), F.lit(seed)),
    )
    if hot_keys := find_hot_keys(sharded, ["draw"]):
        # The salt depends on partitioning, so materialize it before the rows are read twice.
        salted = salt_hot_keys(sharded, ["draw"], hot_keys)
        sort_key = F.when(
            F.col(SALT_COLUMN) > 0, F.xxhash64("draw", SALT_COLUMN)
        ).otherwise(F.col("draw"))
        sharded = materialize(salted.withColumn("draw", sort_key))
    return unwrap_rows(
        add_prefix_sum(sharded, ["shard"], "draw", F.lit(1)),
        "shard",
        slot=F.col("before"),
    )


def write_shards(df: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write the output of :func:`assign_shards` to a new folder as Parquet partitioned by shard.

    Multiple tasks can write the same shard, and each file is sorted by slot.
    """
    file_index = F.floor(F.col("slot") / rows_per_file)
    ordered = df.repartition("shard", file_index).sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(folder)
