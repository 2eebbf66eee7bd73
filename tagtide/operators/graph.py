"""A weighted undirected graph stored as a table of links, with primitives for graph algorithms.

Iterations are checkpointed to shared storage, which truncates lineage and limits recomputation
after an executor loss to a few steps. Every join salts high-degree nodes (hubs) to mitigate skew.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    salt_hot_keys,
    find_hot_keys,
    skip_skew_detection_if_small,
    repeat,
    salted_join,
)
from tagtide.session import shuffle_partitions
from tagtide.sources.scratch import cached, materialize_with_metrics, drop_materialized

MIN_LINKS_PER_TASK = 2_000
MAX_LINKS_PER_TASK = 5_000_000

SendFn = Callable[[DataFrame], DataFrame]


def is_self_loop() -> Column:
    """Return whether a link connects a node to itself."""
    return F.col("src") == F.col("dst")


@dataclass(frozen=True)
class Graph:
    """``links`` holds ``(src, dst, weight)`` in both directions; ``size`` is its row count."""

    links: DataFrame
    size: int
    total_weight: int
    hubs: HotKeys

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from one row per undirected edge: two distinct nodes and a weight."""
        undirected = edges.toDF("a", "b", "weight")
        directions = [
            F.struct(F.col(x).alias("src"), F.col(y).alias("dst"))
            for x, y in ("ab", "ba")
        ]
        return cls.from_links(
            undirected.select(F.inline(F.array(*directions)), "weight")
        )

    @classmethod
    def from_links(cls, links: DataFrame) -> "Graph":
        """Build a graph from links that already include both directions."""
        links, metrics = materialize_with_metrics(
            links, size=F.count("*"), weight=F.sum("weight")
        )
        hubs = skip_skew_detection_if_small(metrics["size"])
        if hubs is None:
            hubs = find_hot_keys(links, ["src"])
        return cls(links, metrics["size"], metrics["weight"] or 0, hubs)

    def nodes(self) -> DataFrame:
        """Return ``(node, strength)``, where ``strength`` is the node's weighted degree."""
        by_node = self.links.groupBy(F.col("src").alias("node"))
        return by_node.agg(F.sum("weight").alias("strength"))

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join each link to the row of ``node_values`` whose ``node`` matches its ``src``."""
        src_values = node_values.withColumnRenamed("node", "src")
        return salted_join(self.links, src_values, ["src"], hot=self.hubs)

    @contextmanager
    def sender(self, nodes: DataFrame) -> Iterator[SendFn]:
        """Yield a reusable :meth:`send` that partitions links once and shuffles only node values.

        Each of ``nodes`` gets a zero-weight self-loop so that it also receives its own value.
        """
        links, join_keys = self.links.union(nodes.select("node", "node", F.lit(0))), [
            "src"
        ]
        if self.hubs:
            links, join_keys = salt_hot_keys(links, join_keys, self.hubs), [
                "src",
                SALT_COLUMN,
            ]
        default_partitions = shuffle_partitions(links.sparkSession)
        preferred_partitions = min(
            default_partitions, self.size // MIN_LINKS_PER_TASK + 2
        )
        num_partitions = max(preferred_partitions, self.size // MAX_LINKS_PER_TASK)
        links = links.repartition(num_partitions, *join_keys)

        def send(node_values: DataFrame) -> DataFrame:
            src_values = node_values.withColumnRenamed("node", "src")
            if self.hubs:
                src_values = repeat(src_values, ["src"], self.hubs)
            # Values aggregated by node already have the default shuffle partitioning.
            if num_partitions != default_partitions:
                src_values = src_values.repartition(num_partitions, *join_keys)
            return links.join(src_values.hint("shuffle_hash"), join_keys).drop(
                SALT_COLUMN
            )

        with cached(links):
            yield send

    def iterate(
        self,
        state: DataFrame,
        step_fn: Callable[[DataFrame, int], DataFrame],
        steps_left: Column,
        steps_per_check: int,
    ) -> DataFrame:
        """Update the per-``node`` state until the aggregate ``steps_left`` is no longer positive.

        ``step_fn`` takes the links joined to their source state and the iteration number, and
        returns the next state. The state is checkpointed and tested for termination every
        ``steps_per_check`` steps, or sooner if fewer remain.
        """
        checkpoints, next_check = [], steps_per_check
        with self.sender(state) as send:
            for iteration in count(1):
                state = step_fn(send(state), iteration)
                if iteration == next_check:
                    state, metrics = materialize_with_metrics(state, left=steps_left)
                    drop_materialized(*checkpoints)
                    if (metrics["left"] or 0) <= 0:
                        return state
                    checkpoints, next_check = [state], iteration + min(
                        metrics["left"], steps_per_check
                    )

    def labelled(self, labels: DataFrame) -> DataFrame:
        """Add ``src_label`` and ``dst_label`` to each link from a ``(node, label)`` table."""
        links = self.send(labels.toDF("node", "src_label"))
        return salted_join(
            links, labels.toDF("dst", "dst_label"), ["dst"], hot=self.hubs
        )

    def contract(self, labels: DataFrame, keep_loops: bool) -> "Graph":
        """Return the graph formed by merging all nodes with the same label into a single node."""
        links = self.labelled(labels).select("src_label", "dst_label", "weight")
        links = links.toDF("src", "dst", "weight")
        if not keep_loops:
            links = links.filter(~is_self_loop())
        return Graph.from_links(
            links.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
