import numpy as np
import pyarrow as pa
import pytest

from tagtide.llm import jobs
from tagtide.llm.prefix_forest import PrefixForest, find_approximate_neighbors
from tagtide.operators.matrices import to_list_array
from tagtide.sources.scratch import create_local_df
from tests.support import load, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def scattered(chance, n):
    return chance.standard_normal((n, 48))


def clustered(chance, n):
    centroids = 50 + chance.standard_normal((100, 48)) * chance.uniform(
        0.5, 4, (100, 1)
    )
    return centroids[chance.integers(100, size=n)] + 0.2 * chance.standard_normal(
        (n, 48)
    )


def recall(neighbors_df, points, every):
    """Return recall@10 against brute force, asserting that distances are correct and sorted."""
    hits = 0
    rows = collect_sorted_tuples(neighbors_df)
    for query in range(0, len(points), every):
        distances = np.linalg.norm(points - points[query], axis=1)
        distances[query] = np.inf
        _, ranks, ids, scores = zip(*(row for row in rows if row[0] == query))
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(distances.argsort()[:10]))
    return hits / len(rows)


@pytest.mark.parametrize("shape", [scattered, clustered])
@pytest.mark.parametrize("segment_size", [1500, 16_384])
def test_recall_against_brute_force(spark, shape, segment_size):
    points = shape(np.random.default_rng(0), 6000)
    vectors_df = create_local_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    neighbors_df = find_approximate_neighbors(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), segment_size=segment_size
    )
    assert recall(neighbors_df, points, every=20) >= 0.93


def test_clustered_vectors_need_few_candidates():
    points = clustered(np.random.default_rng(0), 6000)
    forest = PrefixForest(
        pa.table({"id": np.arange(6000), "vector": to_list_array(points)}), 32, seed=0
    )
    assert forest.candidates_for(0.97, k=10, probes=64) <= 300


def test_breaks_ties_by_lowest_id_among_many_duplicates(spark):
    rows = [(n, [1.0, 2.0] if n % 3 == 0 else [9.0, float(n)]) for n in range(3000)]
    vectors_df = create_local_df(spark, rows, VECTORS_SCHEMA)
    neighbors_df = find_approximate_neighbors(
        vectors_df, vectors_df.filter("vec_id = 6"), k=3, segment_size=500
    )
    assert collect_sorted_tuples(neighbors_df) == [
        (6, 1, 0, 0.0),
        (6, 2, 3, 0.0),
        (6, 3, 9, 0.0),
    ]


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [3.0, 0.0]), (9, [1.0, 1.0, 1.0])]
    rows += [(10, [3.0, 0.0]), (11, [0.0, 4.0]), (11, [0.0, 4.0]), (11, [0.0, 40.0])]
    vectors_df = create_local_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS id", "'x' AS vector"
    )
    assert collect_sorted_tuples(
        find_approximate_neighbors(vectors_df, vectors_df)
    ) == [(10, 1, 11, 5.0), (11, 1, 10, 5.0)]


def test_job_finds_neighbors_of_every_hundredth_vector(spark, medium):
    rows = sorted(load(medium, "embeddings"), key=lambda row: row["vec_id"])
    points = np.array([row["embedding"] for row in rows])
    assert recall(jobs.embedding_neighbors(spark, medium), points, every=100) >= 0.9
