import random
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import pytest

from tagtide import plans
from tagtide.operators import components, skew
from tagtide.operators.communities import detect_communities
from tagtide.operators.components import connected_components, name_groups
from tagtide.operators.graph import Graph
from tagtide.operators.walks import pagerank
from tagtide.sources.scratch import create_local_df, shared_folder
from tests.brute_force import (
    Corpus,
    exact_pagerank,
    compute_hop_counts,
    louvain_modularity,
    modularity,
)
from tests.support import collect_dicts, collect_sorted_tuples


def make_graph(spark, edges):
    adjacency = defaultdict(Counter)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    return (
        Graph.from_edges(
            create_local_df(spark, edges, "a STRING, b STRING, weight BIGINT")
        ),
        adjacency,
    )


def test_pagerank_matches_exact_solution_within_tolerance(spark, folder):
    adjacency = Corpus.read(folder).links
    rows = collect_dicts(plans.tag_pagerank(spark, folder))
    assert {r["tag"]: r["score"] for r in rows} == pytest.approx(
        exact_pagerank(adjacency), rel=1e-3
    )
    assert {r["tag"]: r["degree"] for r in rows} == {
        tag: len(adjacency[tag]) for tag in adjacency
    }
    assert sum(r["score"] for r in rows) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("hot_rows", [3, skew.HOT_ROWS])
def test_pagerank_on_star_and_chain_with_skewed_weights(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    star_edges = [("hub", f"leaf{n}", 10**n) for n in range(7)]
    graph, adjacency = make_graph(
        spark, star_edges + [(f"c{n}", f"c{n + 1}", 1) for n in range(30)]
    )
    scores = {node: score for node, _, score in collect_sorted_tuples(pagerank(graph))}
    assert scores == pytest.approx(exact_pagerank(adjacency), rel=1e-3)


def test_study_paths_match_breadth_first_search(spark, folder):
    corpus, expected = Corpus.read(folder), []
    for start in {"react", "typescript", "docker", "python", "node", "aws"} & set(
        corpus.counts
    ):
        hops = compute_hop_counts(start, corpus.links)
        for tag, distance in hops.items():
            predecessors = [
                neighbor
                for neighbor in corpus.links[tag]
                if hops[neighbor] == distance - 1
            ]
            expected.append((start, tag, distance, min(predecessors, default=None)))
    assert collect_sorted_tuples(plans.study_path_distances(spark, folder)) == sorted(
        expected
    )


@pytest.mark.parametrize("max_remaining_links", [0, 50, components.MAX_REMAINING_LINKS])
def test_long_chain_forms_single_connected_component(
    spark, monkeypatch, max_remaining_links
):
    monkeypatch.setattr(components, "MAX_REMAINING_LINKS", max_remaining_links)
    chain_edges = [(f"n{i:03}", f"n{i + 1:03}", 1) for i in range(200)]
    graph, _ = make_graph(spark, [*chain_edges, ("x", "y", 1)])
    component_sizes = Counter(
        collect_sorted_tuples(name_groups(connected_components(graph)).drop("node"))
    )
    assert component_sizes == {("n000", 201): 201, ("x", 2): 2}


def test_communities_are_connected_and_near_louvain_modularity(spark, folder):
    adjacency = Corpus.read(folder).links
    rows = collect_dicts(plans.tag_communities(spark, folder))
    labels = {row["tag"]: row["community"] for row in rows}
    assert len(rows) == len(adjacency)
    for row in rows:
        members = {tag for tag in labels if labels[tag] == row["community"]}
        assert (row["community"], row["size"]) == (min(members), len(members))
        assert row["strength"] == adjacency[row["tag"]].total()
        assert set(compute_hop_counts(row["tag"], adjacency, members)) == members
    assert modularity(adjacency, labels) >= 0.9 * louvain_modularity(adjacency)


@pytest.mark.parametrize("shape", ["ring", "random"])
def test_modularity_is_near_louvain_without_planted_communities(spark, shape):
    rng = random.Random(3)
    edges = {
        "ring": {(n, (n + 1) % 300) for n in range(300)},
        "random": {tuple(sorted(rng.sample(range(200), 2))) for _ in range(1500)},
    }[shape]
    graph, adjacency = make_graph(spark, [(f"n{a}", f"n{b}", 1) for a, b in edges])
    labels = dict(collect_sorted_tuples(detect_communities(graph)))
    assert modularity(adjacency, labels) >= 0.9 * louvain_modularity(adjacency)


@pytest.mark.parametrize("job", ["tag_communities", "study_path_distances"])
def test_salting_hub_nodes_preserves_results(spark, medium, monkeypatch, job):
    unsalted_rows = collect_sorted_tuples(getattr(plans, job)(spark, medium))
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    assert collect_sorted_tuples(getattr(plans, job)(spark, medium)) == unsalted_rows


@pytest.mark.parametrize(
    "job", ["tag_pagerank", "tag_communities", "study_path_distances"]
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert not collect_dicts(getattr(plans, job)(spark, empty))


@pytest.mark.parametrize(
    "job", ["tag_pagerank", "tag_communities", "study_path_distances"]
)
def test_iterative_jobs_clean_up_scratch_tables_and_do_not_set_session_conf(
    spark, medium, job
):
    existing_paths = set(Path(shared_folder(spark)).iterdir())
    with patch.object(type(spark.conf), "set", side_effect=AssertionError):
        assert collect_dicts(getattr(plans, job)(spark, medium))
    assert len(set(Path(shared_folder(spark)).iterdir()) - existing_paths) <= 3
