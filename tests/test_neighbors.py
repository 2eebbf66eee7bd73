from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tagtide import plans
from tagtide.operators import cells, chunks, neighbors
from tagtide.operators.matrices import to_list_array, normalize_rows
from tagtide.operators.recommendations import get_tag_recommendations
from tagtide.operators.suggestions import suggest_tags
from tagtide.operators.tag_model import TagModel
from tagtide.plans.inputs import read_corpus, read_model
from tagtide.sources.scratch import create_local_df
from tests.brute_force import normalize_vector, load_unit_vectors
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    measured_stages,
    collect_dicts,
    table,
    collect_sorted_tuples,
)


def recall(rows, vectors):
    """Validate each neighbor row and return recall@8 against the exact nearest neighbors."""
    matrix = np.array(list(vectors.values()))
    rows_by_tag = defaultdict(list)
    hits = 0
    for row in sorted(rows, key=lambda row: row["rank"]):
        rows_by_tag[row["tag"]].append(row)
    for tag, tag_rows in rows_by_tag.items():
        similarities = [row["similarity"] for row in tag_rows]
        assert [row["rank"] for row in tag_rows] == list(range(1, len(tag_rows) + 1))
        assert len({row["neighbor"] for row in tag_rows} - {tag}) == len(tag_rows) <= 8
        assert similarities == pytest.approx(
            [vectors[tag] @ vectors[r["neighbor"]] for r in tag_rows]
        )
        assert similarities == sorted(similarities, reverse=True)
        hits += sum(np.array(similarities) >= np.sort(matrix @ vectors[tag])[-9] - 1e-6)
    return hits / (8 * len(vectors))


def test_approximate_neighbors_meet_recall_threshold(spark, folder):
    vectors = {
        tag: vector for tag, vector in load_unit_vectors(folder).items() if vector.any()
    }
    assert (
        recall(collect_dicts(plans.approx_tag_neighbors(spark, folder)), vectors)
        >= 0.93
    )


@pytest.mark.parametrize("copies", [0, 700])
def test_approximate_neighbor_recall_on_unclustered_and_duplicate_vectors(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(cells, "BLOCK_ROWS", 400)
    points = np.random.default_rng(0).normal(size=(2000, 50))
    points[:copies] = points[0]
    vectors = {f"t{i}": normalize_vector(point) for i, point in enumerate(points)}
    neighbors_df = cells.near(table(spark, "pretrained_vectors", vectors.items()))
    assert recall(collect_dicts(neighbors_df), vectors) >= 0.93


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_small_vocabulary_returns_all_pairs(spark, count):
    rows = [(f"t{n}", np.eye(50)[n].tolist()) for n in range(count)]
    neighbors_df = cells.near(table(spark, "pretrained_vectors", rows))
    assert len(collect_dicts(neighbors_df)) == count * (count - 1)


def test_tiling_large_query_set_preserves_results(spark, awkward, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_SHIPPED_QUERIES", 3)
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 10)
    actual = collect_dicts(plans.recommend_tags(spark, awkward))
    assert_same_rows(actual, get_expected_rows(awkward, "recommend_tags"))


def test_small_regions_preserve_exact_neighbors(spark, folder, monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_ROWS", 12)
    actual = collect_dicts(plans.all_tag_neighbors(spark, folder))
    assert_same_rows(actual, get_expected_rows(folder, "all_tag_neighbors"))


@pytest.mark.parametrize(
    "search, least_recall", [(cells.nearest_for_all, 1), (cells.near, 0.93)]
)
def test_search_probes_few_regions_for_clustered_vectors(
    spark, monkeypatch, search, least_recall
):
    rng = np.random.default_rng(0)
    probe_counts = []
    original_search = cells.nearest_in_regions
    points = rng.normal(size=(20, 50))[rng.integers(20, size=4000)]
    points += 0.2 * rng.normal(size=points.shape)

    def search_and_count_probes(queries, members, k):
        probe_counts.append(queries.count())
        return original_search(queries, members, k)

    monkeypatch.setattr(cells, "BLOCK_ROWS", 200)
    monkeypatch.setattr(cells, "nearest_in_regions", search_and_count_probes)
    vectors = {f"t{i}": normalize_vector(point) for i, point in enumerate(points)}
    neighbors_df = search(table(spark, "pretrained_vectors", vectors.items()))
    assert recall(collect_dicts(neighbors_df), vectors) >= least_recall
    assert sum(probe_counts) < 5 * 4000


def test_shuffle_scales_linearly_with_unclustered_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_ROWS", 64)
    points = np.random.default_rng(0).normal(size=(2500, 50))
    shuffled_per_tag = []
    for vocab_size in (500, 2500):
        vectors = {
            f"t{i}": normalize_vector(point)
            for i, point in enumerate(points[:vocab_size])
        }
        vectors_df = table(spark, "pretrained_vectors", vectors.items())
        with measured_stages(spark) as metrics:
            actual = collect_dicts(cells.nearest_for_all(vectors_df))
        assert recall(actual, vectors) == 1
        shuffled_per_tag.append(metrics["shuffled"] / vocab_size)
    assert shuffled_per_tag[1] < 1.2 * shuffled_per_tag[0]


def test_oversized_regions_preserve_exact_neighbors(spark, awkward, monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_ROWS", 12)
    monkeypatch.setattr(cells, "BLOCKS_PER_REGION", 1)
    actual = collect_dicts(plans.all_tag_neighbors(spark, awkward))
    assert_same_rows(actual, get_expected_rows(awkward, "all_tag_neighbors"))


@pytest.mark.parametrize("spread", [0, 1e-4, 0.3])
def test_chunk_pruning_preserves_neighbors_and_ties(monkeypatch, spread):
    monkeypatch.setattr(chunks, "CHUNK_ROWS", 5)
    rng = np.random.default_rng(0)
    cluster_ids = np.arange(600) % 6
    points = rng.normal(size=(6, 50))[cluster_ids] + spread * rng.normal(size=(600, 50))
    points[::97] = 0
    similarities = normalize_rows(points) @ normalize_rows(points).T
    top_indices = np.argsort(-np.rint(similarities * 1e9), kind="stable")[:, :8]
    batch = pa.record_batch(
        {"tag": [f"t{n:03}" for n in range(600)], "vector": to_list_array(points)}
    )
    vector_chunks = chunks.VectorChunks(
        batch.filter(cluster_ids == i) for i in range(6)
    )
    for thresholds in (
        np.full(600, -1.0),
        similarities[np.arange(600), top_indices[:, -1]],
    ):
        actual = vector_chunks.best_pairs(
            batch.append_column("to_beat", pa.array(thresholds)), 8
        )
        assert actual["neighbor"].equals(batch["tag"].take(top_indices.ravel()))


def test_similarity_is_stable_at_extreme_vector_magnitudes(spark):
    rows = [("a", [3e200, 4e200]), ("b", [4e-200, 3e-200]), ("c", [0.0, 0.0])]
    vectors_df = table(spark, "pretrained_vectors", rows)
    assert collect_sorted_tuples(neighbors.find_nearest(vectors_df, vectors_df, 1)) == [
        ("a", "b", pytest.approx(0.96), 1),
        ("b", "a", pytest.approx(0.96), 1),
        ("c", "a", 0.0, 1),
    ]


def test_candidate_limit_applies_before_popularity_filter(spark):
    rows = [
        ("a", [1.0, 0.0]),
        ("rare", [0.8, 0.6]),
        ("c", [0.6, 0.8]),
        ("d", [0.0, 1.0]),
    ]
    counts = [("a", 9), ("no vector", 8), ("c", 7), ("d", 6)]
    model = TagModel(
        create_local_df(spark, counts, "tag STRING, count BIGINT"),
        table(spark, "pretrained_vectors", rows),
    )
    assert collect_sorted_tuples(model.recommendations(tags=2, candidates=2)) == [
        ("a", "c", 0.6, 1)
    ]
    no_neighbors_df = model.recommendations(tags=2, candidates=1)
    assert collect_sorted_tuples(no_neighbors_df) == [("a", None, None, None)]
    assert not collect_dicts(get_tag_recommendations(no_neighbors_df, "a"))
    recommendations_df = model.recommendations()
    assert get_tag_recommendations(recommendations_df, "d").collect() == [
        ("c", 0.8),
        ("a", 0.0),
    ]
    assert not collect_dicts(get_tag_recommendations(recommendations_df, "unknown"))


def test_joining_rare_tags_preserves_suggestions(spark, folder):
    suggestions_df = suggest_tags(
        read_corpus(spark, folder), read_model(spark, folder), common_tags=100
    )
    assert_same_rows(
        collect_dicts(suggestions_df), get_expected_rows(folder, "suggest_article_tags")
    )
