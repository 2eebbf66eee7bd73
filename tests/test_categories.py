from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tagtide import plans
from tagtide.operators import clustering
from tagtide.plans.inputs import read_vectors
from tests.brute_force import (
    Corpus,
    cluster_distances,
    is_converged,
    run_lloyd_kmeans,
    parse_day,
    silhouette,
    load_unit_vectors,
)
from tests.support import collect_dicts, table, collect_sorted_tuples


def load_popular_vectors(folder):
    corpus = Corpus.read(folder)
    vectors = load_unit_vectors(folder)
    return corpus, {tag: vectors[tag] for tag in corpus.ranking[:100] if tag in vectors}


def test_popular_tags_are_assigned_to_nearest_centroid(spark, folder):
    corpus, vectors = load_popular_vectors(folder)
    rows = collect_sorted_tuples(plans.cluster_popular_tags(spark, folder))
    assignments = {tag: cluster for tag, _, cluster, _ in rows}
    distances = cluster_distances(assignments, vectors)
    assert [row[0] for row in rows] == sorted(vectors)
    assert set(assignments.values()) == set(range(8))
    assert is_converged(assignments, vectors)
    for tag, rank, cluster, distance in rows:
        assert corpus.ranking[rank - 1] == tag
        assert distance == pytest.approx(distances[tag][cluster], abs=1e-9)
    points = np.array(list(vectors.values()))
    rng = np.random.default_rng(0)
    restart_distances = [
        run_lloyd_kmeans(points, rng.choice(points, 8, replace=False), 10)[1]
        for _ in range(100)
    ]
    assert sum(row[3] ** 2 for row in rows) <= 1.5 * min(
        (d**2).sum() for d in restart_distances
    )


def test_category_summary_lists_every_tag_once(spark, folder):
    _, vectors = load_popular_vectors(folder)
    rows = collect_sorted_tuples(plans.category_summary(spark, folder))
    assert sorted(tag for _, _, tags, _ in rows for tag in tags) == sorted(vectors)
    assert is_converged(
        {tag: category_id for category_id, _, tags, _ in rows for tag in tags}, vectors
    )
    for category_id, size, tags, text in rows:
        assert 1 <= category_id <= 8
        assert (size, tags, text) == (len(tags), sorted(tags), ", ".join(tags))


def test_chosen_k_has_highest_silhouette_score(spark, folder):
    _, vectors = load_popular_vectors(folder)
    assignments_by_k = defaultdict(dict)
    actual_scores = set()
    for k, tag, cluster, score, is_chosen in collect_sorted_tuples(
        plans.choose_category_count(spark, folder)
    ):
        assignments_by_k[k][tag] = cluster
        actual_scores.add((k, score, is_chosen))
    expected_scores = {
        k: silhouette(assignments, vectors)
        for k, assignments in assignments_by_k.items()
    }
    best_k = max(expected_scores, key=expected_scores.get)
    assert sorted(actual_scores) == [
        (k, pytest.approx(expected_scores[k]), k == best_k) for k in range(2, 13)
    ]
    assert all(
        is_converged(assignments, vectors) for assignments in assignments_by_k.values()
    )


def test_weekly_category_shares(spark, folder):
    corpus, vectors = load_popular_vectors(folder)
    tag_sets_by_week = defaultdict(list)
    for row in corpus.rows:
        if day := parse_day(row["published_at"]):
            tag_sets_by_week[day - timedelta(days=day.weekday())].append(
                set(row["tags"])
            )
    rows = collect_sorted_tuples(plans.weekly_category_trend(spark, folder))
    assert Counter(week for week, *_ in rows) == dict.fromkeys(tag_sets_by_week, 8)
    assert is_converged(
        {tag: name for _, name, tags, _, _ in rows for tag in tags}, vectors
    )
    for week, name, tags, n_articles, share in rows:
        assert (name, tags) == (min(tags, key=corpus.ranking.index), sorted(tags))
        assert n_articles == sum(
            1 for article_tags in tag_sets_by_week[week] if article_tags & set(tags)
        )
        assert share == pytest.approx(n_articles / len(tag_sets_by_week[week]))


@pytest.mark.parametrize("max_sums", [0, clustering.MAX_COLLECTED_SUMS])
def test_vocabulary_kmeans_matches_twenty_lloyd_iterations(
    spark, folder, monkeypatch, max_sums
):
    monkeypatch.setattr(clustering, "MAX_COLLECTED_SUMS", max_sums)
    vectors = dict(sorted(load_unit_vectors(folder).items()))
    initial_centroids = [
        vectors[tag] for tag in Corpus.read(folder).ranking if tag in vectors
    ][:8]
    labels, distances = run_lloyd_kmeans(
        np.array(list(vectors.values())), np.array(initial_centroids), 20
    )
    expected = [
        (tag, label, pytest.approx(d, abs=1e-9))
        for tag, label, d in zip(vectors, labels, distances)
    ]
    assert collect_sorted_tuples(plans.vocabulary_kmeans(spark, folder)) == expected


@pytest.mark.parametrize("distinct", [1, 3])
def test_cluster_count_is_capped_by_distinct_vector_count(spark, distinct):
    rows = [(f"t{n}", np.eye(50)[n % distinct].tolist()) for n in range(6)]
    vectors_df = table(spark, "pretrained_vectors", rows)
    assert (
        len(
            {
                row["cluster"]
                for row in collect_dicts(clustering.cluster_vectors(vectors_df))
            }
        )
        == distinct
    )
    k_values = {
        row["k"] for row in collect_dicts(clustering.score_category_counts(vectors_df))
    }
    assert k_values == set(range(2, distinct + 1))


@pytest.mark.parametrize(
    "job",
    [
        "cluster_popular_tags",
        "category_summary",
        "choose_category_count",
        "weekly_category_trend",
        "vocabulary_kmeans",
    ],
)
def test_returns_no_rows_without_vectors(spark, empty, job):
    assert not collect_dicts(getattr(plans, job)(spark, empty))


def test_kmeans_raises_when_not_converged(spark, medium, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_STEPS", 1)
    vectors_df = read_vectors(spark, medium)
    with pytest.raises(RuntimeError, match="has not settled"):
        clustering.fit_kmeans(vectors_df)
    with pytest.raises(RuntimeError, match="has not settled"):
        clustering.refine_centres(vectors_df, np.eye(50)[:8])
