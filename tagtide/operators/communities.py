"""Modularity-based community detection using a parallel variant of the Louvain method."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.components import connected_components, resolve_final_labels
from tagtide.operators.graph import Graph, SendFn, is_self_loop
from tagtide.operators.skew import skip_skew_detection_if_small, salted_join
from tagtide.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

MAX_STALLED_SWEEPS = 4
WARMUP_SWEEPS = 2
MOVE_PERCENT = 60


def detect_communities(graph: Graph, tolerance: float = 0.03) -> DataFrame:
    """Return community assignments as ``(node, label)``. Each community is internally connected.

    In each sweep, nodes move simultaneously to the neighboring community with the highest
    modularity gain. Once the sweeps converge, each community is contracted to a single node. This
    repeats until a level's relative modularity gain falls below ``tolerance``.
    """
    if not graph.size:
        return connected_components(graph)
    contractions = []
    level_graph = graph
    prev_modularity = -1.0
    contracted_links = []
    while True:
        labels, modularity = _optimize_modularity(level_graph, None, tolerance)
        contractions.append((labels, level_graph.size))
        if modularity - prev_modularity <= tolerance * abs(modularity) + 1e-9:
            break
        level_graph = level_graph.contract(labels, keep_loops=True)
        prev_modularity = modularity
        drop_materialized(*contracted_links)
        contracted_links = [level_graph.links]
    merged_labels = labels = materialize(resolve_final_labels(contractions))
    drop_materialized(*contracted_links, *(df for df, _ in contractions))
    if len(contractions) > 2:
        # After large merges, moving individual nodes may improve modularity further.
        labels, _ = _optimize_modularity(graph, merged_labels, tolerance)
    communities = _split_disconnected_communities(graph, labels)
    drop_materialized(merged_labels, labels)
    return communities


def _optimize_modularity(
    graph: Graph, labels: DataFrame | None, tolerance: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the best labels and their modularity.

    Starts from ``labels``, or from singleton communities if it is ``None``. Stops when the
    estimated gain is too small or modularity stops improving.
    """
    nodes = materialize(graph.nodes())
    if labels is None:
        first_sweep = 0
        members = nodes.select("node", "node", "strength").toDF(
            "node", "label", "volume"
        )
    else:
        first_sweep = WARMUP_SWEEPS
        members = _with_volumes(nodes.join(labels, "node"), graph)
    best_df, best_modularity, best_sweep, materialized_dfs = None, -2.0, 0, []
    with graph.sender(nodes) as send:
        for sweep in count(first_sweep):
            candidates = salted_join(
                _find_candidate_moves(send, members), nodes, ["node"], hot=graph.hubs
            )
            sweep_df, metrics = materialize_with_metrics(
                _select_best_moves(candidates, graph.total_weight, sweep),
                quality=F.sum("quality") / graph.total_weight,
                promise=F.sum("promise") / graph.total_weight,
            )
            if metrics["quality"] > best_modularity + 1e-9:
                best_df, best_modularity, best_sweep = (
                    sweep_df,
                    metrics["quality"],
                    sweep,
                )
            drop_materialized(*(df for df in materialized_dfs if df is not best_df))
            materialized_dfs = [best_df, sweep_df]
            may_improve = not sweep or metrics["promise"] > tolerance * max(
                metrics["quality"], 0
            )
            if not may_improve or sweep - best_sweep >= MAX_STALLED_SWEEPS:
                break
            members = _with_volumes(
                sweep_df.withColumn("label", F.col("next_label")), graph
            )
    best_labels = materialize(best_df.select("node", "label"))
    drop_materialized(nodes, *materialized_dfs)
    return best_labels, best_modularity


def _with_volumes(members: DataFrame, graph: Graph) -> DataFrame:
    """Return ``(node, label, volume)``, where volume is the community's total node strength."""
    volumes = members.groupBy("label").agg(F.sum("strength").alias("volume"))
    labels = members.select("node", "label")
    return salted_join(
        labels, volumes, ["label"], hot=skip_skew_detection_if_small(graph.size)
    )


def _find_candidate_moves(send: SendFn, members: DataFrame) -> DataFrame:
    """Sum edge weights per node and adjacent community as ``pull``, excluding self-loops.

    ``loop`` holds the self-loop weight and is non-null only for the node's own community.
    """
    return (
        send(members)
        .groupBy(F.col("dst").alias("node"), "label", "volume")
        .agg(
            F.sum(F.when(is_self_loop(), 0).otherwise(F.col("weight"))).alias("pull"),
            F.sum(F.when(is_self_loop(), F.col("weight"))).alias("loop"),
        )
    )


def _select_best_moves(
    candidates: DataFrame, total_weight: int, sweep: int
) -> DataFrame:
    """Choose each node's ``next_label``.

    ``quality`` is the node's contribution to the current modularity, and ``promise`` is the
    estimated gain of its best move.
    """
    is_current = F.col("loop").isNotNull()
    strength_ratio = F.col("strength") / total_weight
    other_volume = F.col("volume") - F.when(is_current, F.col("strength")).otherwise(0)
    candidate = F.struct(
        (F.col("pull") - other_volume * strength_ratio).alias("gain"),
        is_current.alias("is_home"),
        F.xxhash64("label", F.lit(str(sweep))).alias("luck"),
        "volume",
        "label",
    )
    best_moves = candidates.groupBy("node", "strength").agg(
        F.max(candidate).alias("best"),
        F.max(F.when(is_current, candidate)).alias("home"),
        F.sum(F.col("pull") + F.col("loop") - F.col("volume") * strength_ratio).alias(
            "quality"
        ),
    )
    return best_moves.select(
        "node",
        "strength",
        "home.label",
        F.when(_should_move(sweep), F.col("best"))
        .otherwise(F.col("home"))["label"]
        .alias("next_label"),
        "quality",
        (2 * (F.col("best.gain") - F.col("home.gain"))).alias("promise"),
    )


def _should_move(sweep: int) -> Column:
    """Return whether a node applies its best move. Moving all nodes could oscillate forever.

    During warmup, nodes move towards larger communities, which quickly groups rare tags around
    frequent ones. Later sweeps each move a different pseudorandom subset, in either direction.
    """
    best, current = (
        F.struct(f"{side}.volume", f"{side}.luck") for side in ("best", "home")
    )
    is_sampled = F.pmod(F.hash("node", F.lit(str(sweep))), F.lit(100)) < MOVE_PERCENT
    if sweep >= WARMUP_SWEEPS:
        return is_sampled
    return (best > current) | is_sampled if sweep else best > current


def _split_disconnected_communities(graph: Graph, labels: DataFrame) -> DataFrame:
    """Split communities into their connected components, which can only increase modularity."""
    internal_links = graph.labelled(labels).filter(
        F.col("src_label") == F.col("dst_label")
    )
    subgraph = Graph.from_links(internal_links.select("src", "dst", "weight"))
    components = connected_components(subgraph)
    all_nodes = labels.select("node").join(components, "node", "left")
    split_labels = materialize(
        all_nodes.select("node", F.coalesce("label", "node").alias("label"))
    )
    drop_materialized(subgraph.links, components)
    return split_labels
