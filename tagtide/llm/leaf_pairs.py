"""Generate candidate pairs by comparing sketches within chosen-path leaves.

Only pairs from different components are considered. Small leaves are compared exhaustively. Large
leaves are split into blocks, and two blocks within the leaf's largest component are never compared,
so the cost of a large near-duplicate cluster is linear in its size once it is connected.
"""

from collections.abc import Callable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import binary_to_matrix, split_batches
from tagtide.llm.shingles import MINWISE_TOKENS
from tagtide.operators.ranking import top_n_per_key
from tagtide.operators.skew import find_hot_keys_from_counts, salted_join
from tagtide.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

# At the lowest candidate limit, each block is compared only with itself. This already connects
# most of a large cluster, because every leaf partitions the cluster differently.
CANDIDATES_PER_BLOCK = 2

# For two similar sets, the number of matching MinHash tokens falls this many standard deviations
# below the expected count with probability less than one in a million.
_MAX_STD_DEVIATIONS = 6


def build_unresolved_blocks(
    members: DataFrame, block_size: int, leaf_filter: DataFrame | None
) -> tuple[DataFrame, int]:
    """Assign blocks to the ``(leaf, set, label)`` rows of leaves with multiple labels.

    Returns the rows and the candidate limit needed to cover all block pairs. ``leaf_filter``
    optionally restricts the leaves considered. Each row gets a ``block`` index below its leaf's
    ``blocks`` count. The first ``mixed`` blocks hold the members outside the largest component.
    """
    label_counts = members.groupBy("leaf", "label").count()
    largest_count = F.max("count")
    other_count = F.sum("count") - F.max("count")
    n_mixed = F.ceil(other_count / block_size)
    n_pure = F.when(
        F.sum("count") > block_size, F.ceil(largest_count / block_size)
    ).otherwise(0)
    leaves = label_counts.groupBy("leaf").agg(
        F.sum("count").alias("size"),
        F.max_by("label", "count").alias("largest"),
        n_mixed.alias("mixed"),
        (n_mixed + n_pure).alias("blocks"),
    )
    n_mixed = F.col("mixed")
    n_blocks = F.col("blocks")
    leaves = (
        leaves if leaf_filter is None else leaves.join(leaf_filter, "leaf", "left_semi")
    )
    leaves, metrics = materialize_with_metrics(
        leaves.filter(n_mixed > 0), blocks=F.max(n_blocks)
    )
    member_hash = F.xxhash64("leaf", "set")
    in_pure_block = (F.col("label") == F.col("largest")) & (n_blocks > n_mixed)
    block = F.when(
        in_pure_block, n_mixed + F.pmod(member_hash, n_blocks - n_mixed)
    ).otherwise(F.pmod(member_hash, n_mixed))
    joined_df = salted_join(
        members,
        leaves,
        ["leaf"],
        hot=find_hot_keys_from_counts(leaves, ["leaf"], "size"),
    )
    assigned_df = materialize(
        joined_df.select(
            "leaf", "set", "label", block.alias("block"), n_mixed, n_blocks
        )
    )
    drop_materialized(leaves)
    return assigned_df, CANDIDATES_PER_BLOCK * (metrics["blocks"] or 0)


def generate_candidate_pairs(
    blocks: DataFrame, sets: DataFrame, threshold: float, candidate_limit: int
) -> DataFrame:
    """Return each set's top candidates as ``(set, partner, label, partner_label, rank)``.

    Each set gets up to ``candidate_limit`` partners with a lower label. A mixed block is compared
    with itself and subsequent blocks within a window derived from that limit. If neither the limit
    nor the window is reached, no potentially similar pair is omitted.
    """

    def build_tiles(
        low: Column, high: Column, make_tile: Callable[[Column], Column]
    ) -> Column:
        return F.when(
            low <= high, F.transform(F.sequence(low, high), make_tile)
        ).otherwise(F.array())

    block = F.col("block")
    n_mixed = F.col("mixed")
    window = candidate_limit // CANDIDATES_PER_BLOCK
    last_right = F.when(block < n_mixed, F.least("blocks", block + window) - 1)
    first_left = F.greatest(block - window + 1, F.lit(0))
    last_left = F.least(block, n_mixed) - 1
    tiles_as_left = build_tiles(block, last_right, lambda right: F.array(block, right))
    tiles_as_right = build_tiles(
        first_left, last_left, lambda left: F.array(left, block)
    )
    member = F.struct("set", "label", "block", "size", "signature", "parity")
    tiles_df = (
        blocks.join(sets, "set")
        .withColumn("tile", F.explode(F.concat(tiles_as_left, tiles_as_right)))
        .groupBy("leaf", "tile")
        .agg(F.collect_list(member).alias("members"))
    )

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _select_top_candidates(batch["members"], threshold, candidate_limit)

    schema = "set BIGINT, partner BIGINT, label BIGINT, partner_label BIGINT, distance DOUBLE"
    pairs = tiles_df.select("members").mapInArrow(compare_sketches, schema).distinct()
    return top_n_per_key(pairs, "set", ["distance", "partner"], candidate_limit).drop(
        "distance"
    )


def find_unfinished_leaves(
    blocks: DataFrame, candidates: DataFrame, candidate_limit: int
) -> DataFrame:
    """Return leaves where :func:`generate_candidate_pairs` may have omitted pairs at this limit."""
    at_limit_df = blocks.join(
        candidates.filter(F.col("rank") == candidate_limit), "set", "left_semi"
    )
    exceeds_window_df = blocks.filter(
        F.col("blocks") > candidate_limit // CANDIDATES_PER_BLOCK
    )
    return at_limit_df.select("leaf").union(exceeds_window_df.select("leaf")).distinct()


def _select_top_candidates(
    tiles: pa.ListArray, threshold: float, candidate_limit: int
) -> pa.RecordBatch:
    members = tiles.flatten()
    ids, labels, blocks, sizes = (
        members.field(name).to_numpy() for name in ("set", "label", "block", "size")
    )
    signatures = binary_to_matrix(members.field("signature"), np.uint16)
    parities = binary_to_matrix(members.field("parity"), np.uint64)
    # Upper bound on two similar sets' symmetric difference, relative to the sum of their sizes.
    max_distance = (1 - threshold) / (1 + threshold) + 1e-12
    expected_matches = MINWISE_TOKENS * threshold
    min_matches = expected_matches - _MAX_STD_DEVIATIONS * max(
        sqrt(expected_matches * (1 - threshold)), 2
    )

    set_rows = []
    partner_rows = []
    distances = []
    stop = 0
    for length in tiles.value_lengths().to_pylist():
        tile = np.arange(stop, stop := stop + length)
        is_single_block = blocks[tile].min() == blocks[tile].max()
        for row in tile:
            block_mask = (blocks[tile] != blocks[row]) | is_single_block
            candidates = tile[block_mask & (labels[tile] < labels[row])]
            candidates = candidates[
                (signatures[candidates] == signatures[row]).sum(axis=1) >= min_matches
            ]
            if not len(candidates):
                continue
            hamming_distance = np.bitwise_count(
                parities[candidates] ^ parities[row]
            ).sum(axis=1, dtype=np.int64)
            min_difference = np.maximum(
                hamming_distance, abs(sizes[candidates] - sizes[row])
            )
            distance = min_difference / (sizes[candidates] + sizes[row])
            nearest = np.lexsort((ids[candidates], distance))[:candidate_limit]
            nearest = nearest[distance[nearest] <= max_distance]
            set_rows += [row] * len(nearest)
            partner_rows += candidates[nearest].tolist()
            distances += distance[nearest].tolist()
    columns = [
        ids[set_rows],
        ids[partner_rows],
        labels[set_rows],
        labels[partner_rows],
        np.array(distances, float),
    ]
    return pa.record_batch(
        columns, ["set", "partner", "label", "partner_label", "distance"]
    )
