"""Iterative graph algorithms: PageRank and shortest paths."""

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.graph import Graph, is_self_loop
from tagtide.sources.scratch import create_local_df, materialize_with_metrics

_PATHS_SCHEMA = "start STRING, node STRING, hops INT, via STRING"


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Return PageRank as ``(node, degree, score)``, each score within relative error ``tolerance``.

    Iterates on each node's ``level``, its score divided by its strength (weighted degree). A step
    is a damped average over the neighbors, so the largest change bounds the remaining error.
    Chebyshev acceleration, which is valid on undirected graphs, saves two thirds of the steps.
    """
    nodes, metrics = materialize_with_metrics(graph.nodes(), count=F.count("*"))
    uniform_score = 1 / max(metrics["count"], 1)
    teleport = (1 - damping) * uniform_score
    score = damping * F.sum(F.col("weight") * F.col("level")) + teleport
    # "averaged" is the next level before extrapolation. Self-loops carry the previous two levels.
    aggregations = [
        (F.count("*") - 1).alias("degree"),
        score.alias("score"),
        (score / F.sum("weight")).alias("averaged"),
        F.max(F.when(is_self_loop(), F.col("level"))).alias("before"),
        F.max(F.when(is_self_loop(), F.col("before"))).alias("older"),
        F.max("next_stretch").alias("stretch"),
    ]
    # The factor is a column, not a per-step literal, so all steps reuse the same generated code.
    chebyshev_factor = F.col("stretch")
    extrapolated = {
        "level": chebyshev_factor * F.col("averaged")
        + (1 - chebyshev_factor) * F.col("older"),
        "next_stretch": 1
        / (
            1
            - damping**2
            / 4
            * F.when(chebyshev_factor == 1, 2).otherwise(chebyshev_factor)
        ),
    }

    def step(edges: DataFrame, _: int) -> DataFrame:
        return (
            edges.groupBy(F.col("dst").alias("node"))
            .agg(*aggregations)
            .withColumns(extrapolated)
        )

    initial_level = uniform_score / F.col("strength")
    initial_state = nodes.withColumns(
        {"level": initial_level, "before": initial_level, "next_stretch": F.lit(1.0)}
    )
    # A change within tolerance / 2 of a node's teleport term adds at most that relative error
    # to any score.
    allowed_change = tolerance / 2 * teleport * F.col("averaged") / F.col("score")
    residual = F.max(F.abs(F.col("averaged") - F.col("before")) - allowed_change)
    error_ratio = (
        residual * damping / (1 - damping) / (tolerance / 2 * F.min("averaged"))
    )
    convergence_rate = (1 + sqrt(1 - damping**2)) / damping
    converged = graph.iterate(
        initial_state,
        step,
        F.ceil(F.log(convergence_rate, error_ratio)),
        steps_per_check=8,
    )
    return converged.select("node", "degree", "score")


def shortest_paths(graph: Graph, start_nodes: Sequence[str]) -> DataFrame:
    """Return ``(start, node, hops, via)`` for all nodes reachable from each of a few start nodes.

    The breadth-first searches run together, one column each. ``via``, the first neighbor in sort
    order that is one hop closer to the start, is looked up once at the end.
    """
    start_rows = create_local_df(
        graph.links.sparkSession, [(s, s, 0, None) for s in start_nodes], _PATHS_SCHEMA
    )
    if not start_nodes:
        return start_rows
    hop_cols = [f"hops_{index}" for index in range(len(start_nodes))]
    min_hops = [
        F.min(F.col(hop_col) + (~is_self_loop()).cast("int")).alias(hop_col)
        for hop_col in hop_cols
    ]
    all_hops = F.array(*hop_cols)

    def step(edges: DataFrame, iteration: int) -> DataFrame:
        active_edges = edges.filter(is_self_loop() | F.col("just_reached"))
        distances = active_edges.groupBy(F.col("dst").alias("node")).agg(*min_hops)
        return distances.withColumn(
            "just_reached", F.array_contains(all_hops, iteration)
        )

    initial_hops = {
        hop_col: F.when(F.col("node") == start, 0)
        for hop_col, start in zip(hop_cols, start_nodes)
    }
    state = graph.nodes().withColumns(
        initial_hops | {"just_reached": F.col("node").isin(*start_nodes)}
    )
    state = graph.iterate(
        state, step, F.when(F.bool_or("just_reached"), 2), steps_per_check=4
    )
    predecessors = (
        graph.labelled(state.select("node", all_hops))
        .select("*", F.posexplode("dst_label").alias("search", "hops"))
        .filter(F.get("src_label", F.col("search")) == F.col("hops") - 1)
        .groupBy("search", "dst", "hops")
        .agg(F.min("src").alias("via"))
    )
    start = F.get(F.lit(list(start_nodes)), F.col("search"))
    return start_rows.union(predecessors.select(start, "dst", "hops", "via"))
