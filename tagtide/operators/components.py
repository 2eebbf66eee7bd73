"""Connected components and helpers for naming groups of labelled nodes."""

from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.graph import Graph
from tagtide.operators.skew import skip_skew_detection_if_small, salted_join
from tagtide.sources.scratch import (
    materialize,
    materialize_with_count,
    drop_materialized,
)

MAX_REMAINING_LINKS = 100_000


def connected_components(graph: Graph) -> DataFrame:
    """Return ``(node, label)`` for every node, labelled with a representative of its component.

    Each node is labelled with the lowest-hash node among itself and its neighbors, and the graph is
    contracted. This shrinks it by a constant factor on average, even if it is one long chain.
    Once few edges remain, a single task finishes with union-find.
    """
    contractions = []
    while not contractions or graph.size > MAX_REMAINING_LINKS:
        src, dst = (
            _with_hash(endpoint, seed=len(contractions)) for endpoint in ("src", "dst")
        )
        min_hash_node = F.min(F.least(src, dst))["node"].alias("label")
        labels = materialize(
            graph.links.groupBy(F.col("src").alias("node")).agg(min_hash_node)
        )
        contractions.append((labels, graph.size))
        graph, prev_graph = graph.contract(labels, keep_loops=False), graph
        if len(contractions) > 1:
            drop_materialized(prev_graph.links)
    remaining_links = graph.links.filter(F.col("src") < F.col("dst")).select(
        "src", "dst"
    )
    root_labels = remaining_links.groupBy().applyInArrow(_union_find, labels.schema)
    components = materialize(
        resolve_final_labels([*contractions, (root_labels, graph.size)])
    )
    drop_materialized(graph.links, *(labels for labels, _ in contractions))
    return components


def resolve_final_labels(contractions: Sequence[tuple[DataFrame, int]]) -> DataFrame:
    """Resolve each node's final label across successive graph contractions.

    Each contraction is given as its ``(node, label)`` table and an upper bound on its row count.
    """
    final_labels = contractions[-1][0]
    for labels, max_rows in reversed(contractions[:-1]):
        label_mapping = final_labels.toDF("label", "later")
        final_labels = salted_join(
            labels,
            label_mapping,
            ["label"],
            "left",
            skip_skew_detection_if_small(max_rows),
        ).select("node", F.coalesce("later", "label").alias("label"))
    return final_labels


def name_groups(labels: DataFrame) -> DataFrame:
    """Replace each node's ``label`` with its group's ``name`` (the minimum node) and ``size``."""
    labels, n_nodes = materialize_with_count(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    return salted_join(
        labels, groups, ["label"], hot=skip_skew_detection_if_small(n_nodes)
    ).drop("label")


def _with_hash(node: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(str(seed)), node).alias("hash"), F.col(node).alias("node")
    )


def _union_find(links: pa.Table) -> pa.Table:
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in zip(links["src"].to_pylist(), links["dst"].to_pylist()):
        parents[find_root(src)] = find_root(dst)
    return pa.table(
        {"node": list(parents), "label": [find_root(node) for node in parents]}
    )
