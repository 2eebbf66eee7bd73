"""Chosen-path trees for grouping similar sets into small leaves.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
branch of a node samples a few MinHash signature positions, and a set is routed to the child keyed
by its tokens at those positions. The branching factor is chosen so that two similar sets are
expected to collide in more than one child. Nodes are split until they are small or stop shrinking,
which indicates that their members are similar to each other.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil, comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.rows import hint_text_join
from tagtide.llm.shingles import MINWISE_TOKENS, TOKEN_BYTES
from tagtide.operators.skew import find_hot_keys_from_counts, salted_join
from tagtide.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

EXPECTED_DEPTH = 4


@dataclass(frozen=True)
class Branching:
    """Node split parameters: ``branches`` branches, each keyed by ``tokens`` MinHash tokens."""

    threshold: float
    tokens: int
    branches: int

    @classmethod
    def for_threshold(cls, threshold: float) -> "Branching":
        """Choose the most selective split with a 60%+ per-branch collision rate at the threshold."""
        n_tokens = max((n for n in range(1, 9) if threshold**n >= 0.6), default=1)
        return cls(threshold, n_tokens, ceil(1.2 / threshold**n_tokens))

    def trees_for(self, recall: float, depth: int) -> int:
        """Return how many trees of ``depth`` achieve ``recall`` for pairs at the threshold.

        All trees share the same signatures, so this averages over the number of matching tokens.
        """
        n_tokens = MINWISE_TOKENS
        n_matches = np.arange(MINWISE_TOKENS + 1)
        coeffs = np.array([float(comb(n_tokens, n)) for n in range(n_tokens + 1)])
        pmf = (
            coeffs
            * self.threshold**n_matches
            * (1 - self.threshold) ** (n_tokens - n_matches)
        )
        if pmf[0] >= 1 - recall:
            raise ValueError(
                f"A recall of {recall} is out of reach at so low a threshold"
            )
        collision_prob, miss_prob = (n_matches / n_tokens) ** self.tokens, 0.0
        for _ in range(depth):
            miss_prob = (
                1 - collision_prob + collision_prob * miss_prob
            ) ** self.branches
        return next(
            n_trees for n_trees in count(1) if pmf @ miss_prob**n_trees <= 1 - recall
        )

    def children(self, node: Column, signature: Column) -> Column:
        """Return the IDs of the children of ``node`` that ``signature`` is routed to."""

        def sample_token(branch: int, step: int) -> Column:
            position = F.pmod(
                F.hash(node, F.lit(branch), F.lit(step)), F.lit(MINWISE_TOKENS)
            )
            return F.substring(signature, position * TOKEN_BYTES + 1, TOKEN_BYTES)

        def compute_child_id(branch: int) -> Column:
            tokens = [sample_token(branch, step) for step in range(self.tokens)]
            return F.xxhash64(node, F.lit(branch), *tokens)

        return F.array(*map(compute_child_id, range(self.branches)))


def build_chosen_path_leaves(
    sets_df: DataFrame, n_sets: int, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Build trees from ``(set, signature)`` rows; return ``(leaf, set)`` for multi-member leaves.

    Two sets at the threshold share a leaf with probability at least ``recall``, and the probability
    increases with similarity. More trees are added if the depth exceeds ``EXPECTED_DEPTH``.
    Leaves with identical members are deduplicated.
    """
    branching = Branching.for_threshold(threshold)
    levels = []
    n_built, depth = 0, EXPECTED_DEPTH
    while n_built < (n_required := branching.trees_for(recall, depth)):
        new_levels = _grow_trees(
            sets_df, n_sets, branching, range(n_built, n_required), leaf_size
        )
        levels = levels + new_levels
        n_built = n_required
        depth = max(depth, len(new_levels))
    members_df = reduce(DataFrame.union, levels).filter(F.col("leaf").isNotNull())
    leaves_df = materialize(members_df.select("leaf", "set").distinct())
    drop_materialized(*levels)
    return leaves_df


def _grow_trees(
    sets_df: DataFrame,
    n_sets: int,
    branching: Branching,
    tree_ids: range,
    leaf_size: int,
) -> list[DataFrame]:
    """Build all trees breadth-first, returning a ``(node, set, size, leaf)`` DataFrame per level.

    A node is split only if it has at most half of its parent's members, so the depth is
    logarithmic. Only the signatures of those nodes' members are carried to the next level.
    """
    roots = F.array(
        *(_node_struct(F.lit(tree_id), F.lit(n_sets)) for tree_id in tree_ids)
    )
    frontier_df = sets_df.select("set", "signature", roots.alias("places"))
    levels = []
    size = F.count("*")
    is_leaf = (size <= leaf_size) | (2 * size > F.max("parent_size"))
    leaf_id = F.when(is_leaf, F.bit_xor(F.xxhash64("set")))
    while True:
        members_df = frontier_df.select("set", "signature", F.inline("places"))
        child_id = F.explode(branching.children(F.col("node"), F.col("signature")))
        children_df = members_df.select(
            child_id.alias("node"), "set", F.col("size").alias("parent_size")
        )
        nodes_df = children_df.groupBy("node").agg(
            size.alias("size"), leaf_id.alias("leaf")
        )
        nodes_df, metrics = materialize_with_metrics(
            nodes_df.filter(F.col("size") > 1),
            going_on=F.sum(F.when(F.col("leaf").isNull(), F.col("size"))),
        )
        hot_keys = find_hot_keys_from_counts(nodes_df, ["node"], "size")
        level_df = materialize(
            salted_join(
                children_df.drop("parent_size"), nodes_df, ["node"], hot=hot_keys
            )
        )
        levels.append(level_df)
        drop_materialized(nodes_df)
        if not metrics["going_on"]:
            drop_materialized(frontier_df)
            return levels
        active_nodes = F.collect_list(_node_struct(F.col("node"), F.col("size"))).alias(
            "places"
        )
        active_df = (
            level_df.filter(F.col("leaf").isNull()).groupBy("set").agg(active_nodes)
        )
        next_df = frontier_df.drop("places").join(
            hint_text_join(active_df, metrics["going_on"]), "set"
        )
        frontier_df, previous_df = materialize(next_df), frontier_df
        drop_materialized(previous_df)


def _node_struct(node: Column, size: Column) -> Column:
    return F.struct(node.alias("node"), size.alias("size"))
