import json
import re
import tracemalloc
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagtide import plans
from tagtide.operators import skipgram
from tagtide.operators.matrices import to_list_array, to_matrix
from tagtide.operators.tag_model import TagModel
from tagtide.operators.tags import popular_tags, tag_frequency
from tagtide.operators.title_tagger import TitleTagger
from tagtide.plans.inputs import read_corpus
from tagtide.sources.schemas import TABLE_SCHEMAS
from tests.brute_force import (
    Corpus,
    find_nearest_tags,
    is_converged,
    parse_day,
    normalize_vector,
    load_unit_vectors,
)
from tests.support import (
    at,
    make_corpus_df,
    load,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module", params=["even", "lopsided"])
def sample(request, medium, tmp_path_factory):
    """Return the sample dataset, either as is or skewed so every third article has the same tags."""
    if request.param == "even":
        return medium
    tables = {name: load(medium, name) for name in TABLE_SCHEMAS}
    for article in tables["articles"][::3]:
        article["tags"] = ["react", "docker", "aws"]
    return write_tables(tmp_path_factory.mktemp("lopsided"), **tables)


def nearest_neighbor_association_rate(corpus, vectors):
    top_vectors = {tag: normalize_vector(vectors[tag]) for tag in corpus.ranking[:100]}
    return np.mean(
        [
            corpus.associated(tag, find_nearest_tags(tag, top_vectors, 1)[0])
            for tag in top_vectors
        ]
    )


def test_embeddings_cover_vocabulary_and_reflect_cooccurrence(spark, medium):
    corpus = Corpus.read(medium)
    rows = collect_sorted_tuples(plans.train_tag_embeddings(spark, medium))
    assert [row[:2] for row in rows] == sorted(
        c for c in corpus.counts.items() if c[1] >= 5
    )
    vectors = {tag: np.array(vector) for tag, _, vector in rows}
    assert all(
        v.shape == (50,) and np.isfinite(v).all() and v.any() for v in vectors.values()
    )
    assert nearest_neighbor_association_rate(corpus, vectors) >= 0.75


def test_training_is_deterministic_and_sharding_only_affects_rounding(
    spark, medium, monkeypatch
):
    corpus_df = read_corpus(spark, medium)
    baseline_vectors = dict(collect_sorted_tuples(TagModel.learn(corpus_df).vectors))
    monkeypatch.setattr(skipgram, "PAIRS_PER_SHARD", 40)
    monkeypatch.setattr(skipgram, "PAIRS_PER_BLOCK", 500)
    sharded_vectors = dict(collect_sorted_tuples(TagModel.learn(corpus_df).vectors))
    assert (
        dict(
            collect_sorted_tuples(
                TagModel.learn(corpus_df.repartition(5, "title")).vectors
            )
        )
        == sharded_vectors
    )
    assert all(
        sharded_vectors[tag] == pytest.approx(baseline_vectors[tag], abs=1e-5)
        for tag in baseline_vectors
    )
    assert (
        nearest_neighbor_association_rate(Corpus.read(medium), sharded_vectors) >= 0.75
    )


def measure_peak_memory(func, *args):
    """Return the function's result and peak allocated bytes, warming up first to exclude imports."""
    func(*args)
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_partial_gradients_are_summed_without_allocating_a_vector_per_pair():
    rng = np.random.default_rng(0)
    tags = np.arange(400)
    fixed, free = rng.normal(scale=0.2, size=(2, 400, 50)).astype(np.float32)
    weights = rng.integers(1, 9, size=(400, 400))
    pair_columns = {"tag": tags.repeat(400), "context": np.tile(tags, 400)}
    pairs = pa.table({**pair_columns, "weight": weights.ravel()})
    state = pa.table(
        {
            "tag": tags,
            "count": tags,
            "fixed": to_list_array(fixed),
            "free": to_list_array(free),
        }
    )
    shuffled_tables = (
        table.take(rng.permutation(len(table))) for table in (pairs, state)
    )
    partials, peak_bytes = measure_peak_memory(
        skipgram._compute_partial_gradients, *shuffled_tables
    )
    gradients = (weights / (1 + np.exp(free @ fixed.T))) @ fixed
    expected_sums = np.column_stack([weights.sum(axis=1), weights @ fixed, gradients])
    assert partials.select(state.column_names).equals(state)
    assert np.allclose(to_matrix(partials["sums"]), expected_sums, rtol=0, atol=1e-4)
    assert peak_bytes < len(pairs) * fixed[0].nbytes / 2


def test_optimize_block_does_not_allocate_full_score_matrix(monkeypatch):
    rng = np.random.default_rng(0)
    tags = np.arange(6000) % 5000
    fixed, free = rng.normal(scale=0.2, size=(2, 5000, 50)).astype(np.float32)
    sums = np.column_stack([np.ones(6000), rng.normal(scale=0.2, size=(6000, 100))])
    state = pa.table({"tag": tags, "count": tags, "fixed": to_list_array(fixed[tags])})
    partials = state.append_column("free", to_list_array(free[tags])).append_column(
        "sums", to_list_array(sums)
    )
    negative_samples = state[:500].append_column("noise", [np.ones(500)])
    block = pa.concat_tables([negative_samples, partials], promote_options="default")
    chunked_result, peak_bytes = measure_peak_memory(
        skipgram._optimize_block, block.take(rng.permutation(6500)), [0.5]
    )
    assert peak_bytes < 5000 * 500 * free.itemsize
    monkeypatch.setattr(skipgram, "ROWS_AT_ONCE", 5000)
    unchunked_result = skipgram._optimize_block(block, [0.5])
    assert np.allclose(
        to_matrix(chunked_result["fixed"]),
        to_matrix(unchunked_result["fixed"]),
        rtol=0,
        atol=1e-6,
    )
    assert np.array_equal(to_matrix(chunked_result["free"]), fixed)


def test_any_tag_can_be_a_negative_sample(spark):
    columns = ["id tag", "5 count", "true is_first", "0 fixed", "0 free", "0 sums"]
    partials_df = spark.range(2000).selectExpr(*columns)
    samples_by_seed = []
    for seed in range(2):
        sampled_df = skipgram._with_negative_samples(
            partials_df, 2000, F.lit(0.2), F.xxhash64(F.lit(seed), "tag")
        )
        samples_by_seed.append(
            set(
                collect_sorted_tuples(
                    sampled_df.filter("noise > 0").select("block", "tag")
                )
            )
        )
    assert len({tag for _, tag in samples_by_seed[0]}) == 2000
    assert all(
        330 < size < 470
        for size in Counter(block for block, _ in samples_by_seed[0]).values()
    )
    assert len(samples_by_seed[0] & samples_by_seed[1]) < 0.3 * len(samples_by_seed[0])


def test_embeddings_separate_many_synthetic_topics(spark):
    rng = np.random.default_rng(0)
    tag_lists = [
        [f"{n % 200}/{t}" for t in rng.choice(10, 4, replace=False)]
        for n in range(10_000)
    ]
    tags, vectors = zip(
        *collect_sorted_tuples(
            TagModel.learn(make_corpus_df(spark, tag_lists), passes=5).vectors
        )
    )
    unit_vectors = np.array([normalize_vector(v) for v in vectors])
    topics = np.array([t.split("/")[0] for t in tags])
    assert (
        np.mean(topics[np.argsort(-unit_vectors @ unit_vectors.T)[:, 1]] == topics)
        >= 0.98
    )


def test_tag_cooccurring_only_with_rare_tags_still_gets_a_vector(spark):
    corpus_df = make_corpus_df(spark, [["go", f"rare{n}"] for n in range(5)])
    ((tag, vector),) = collect_sorted_tuples(TagModel.learn(corpus_df).vectors)
    assert tag == "go" and np.isfinite(vector).all() and any(vector)


@pytest.mark.parametrize(
    "job", ["train_tag_embeddings", "analyze_tags", "export_dashboard_report"]
)
def test_training_raises_when_no_tag_meets_min_count(spark, empty, job):
    with pytest.raises(ValueError, match="no tag occurs 5 times"):
        getattr(plans, job)(spark, empty)


def test_analysis_has_trend_cluster_and_neighbor_sections(spark, sample):
    corpus = Corpus.read(sample)
    sections = defaultdict(list)
    for row in collect_dicts(plans.analyze_tags(spark, sample).orderBy("rank")):
        assert row["count"] == corpus.counts[row["tag"]]
        sections[row["section"]].append(row)
    assert [row["tag"] for row in sections["trend"]] == corpus.ranking[:20]
    assert [row["tag"] for row in sections["cluster"]] == corpus.ranking[:100]
    assert (
        corpus.cohesion({row["tag"]: row["cluster"] for row in sections["cluster"]})
        >= 3
    )
    for tag in ("react", "typescript", "docker", "python", "node", "aws"):
        similarities = [
            row["similarity"] for row in sections["neighbor"] if row["tag"] == tag
        ]
        assert len(similarities) == 8 and similarities == sorted(
            similarities, reverse=True
        )


def test_neighbors_beat_random_baseline_on_holdout(spark, sample):
    dated_rows = [
        (parse_day(row["published_at"]), row) for row in Corpus.read(sample).rows
    ]
    last_day = max(day for day, _ in dated_rows if day)
    train_corpus = Corpus(
        [row for day, row in dated_rows if day and (last_day - day).days >= 28]
    )
    holdout_tag_sets = [
        set(row["tags"])
        for day, row in dated_rows
        if day and (last_day - day).days < 28
    ]
    top_tags = set(train_corpus.ranking[:100])
    baseline_hits = 0
    rows = collect_sorted_tuples(plans.evaluate_embeddings_holdout(spark, sample))
    assert [row[0] for row in rows] == sorted(train_corpus.ranking[:40])
    for tag, neighbors, article_count, hits in rows:
        matching_sets = [tags for tags in holdout_tag_sets if tag in tags]
        assert len(neighbors) == 6 and set(neighbors) <= top_tags - {tag}
        assert (article_count, hits) == (
            len(matching_sets),
            sum(1 for t in matching_sets if t & set(neighbors)),
        )
        baseline_hits += sum(
            1 - comb(100 - len(t & top_tags), 6) / comb(99, 6) for t in matching_sets
        )
    assert sum(row[3] for row in rows) >= 3 * baseline_hits


def test_drift_compares_both_models_on_the_same_tags(spark, sample):
    corpus = Corpus.read(sample)
    vectors = load_unit_vectors(sample)
    shared_vectors = {
        tag: vectors[tag] for tag in corpus.ranking[:100] if tag in vectors
    }
    rows = collect_sorted_tuples(plans.embedding_neighbor_drift(spark, sample))
    assert [row[0] for row in rows] == sorted(shared_vectors)
    for tag, old_neighbors, new_neighbors, overlap in rows:
        assert old_neighbors == find_nearest_tags(tag, shared_vectors, 8)
        assert len(
            set(new_neighbors) & set(shared_vectors) - {tag}
        ) == 8 and overlap == len(set(old_neighbors) & set(new_neighbors))
    assert (
        np.mean(
            [
                corpus.associated(tag, new_neighbors[0])
                for tag, _, new_neighbors, _ in rows
            ]
        )
        >= 0.75
    )


def test_refresh_adds_tags_and_preserves_cluster_ids(spark, medium, tmp_path):
    corpus = Corpus.read(medium)
    pretrained_vectors = load_unit_vectors(medium)
    rows_by_tag = {
        r["tag"]: r
        for r in collect_dicts(plans.refresh_tag_model(spark, medium, str(tmp_path)))
    }
    vectors = {tag: np.array(row["vector"]) for tag, row in rows_by_tag.items()}
    assert {tag for tag in pretrained_vectors if pretrained_vectors[tag].any()} <= set(
        rows_by_tag
    )
    assert {row["change"] for row in rows_by_tag.values()} == {"added", "moved", "kept"}
    assert rows_by_tag["node"]["change"] == "added"
    top_vectors = {tag: vectors[tag] for tag in corpus.ranking[:100]}
    assert corpus.associated("node", find_nearest_tags("node", top_vectors, 1)[0])
    existing_rows = [row for row in rows_by_tag.values() if row["change"] != "added"]
    assert (
        np.mean([row["cluster"] == row["previous_cluster"] for row in existing_rows])
        >= 0.9
    )
    for row in existing_rows:
        expected_shift = np.linalg.norm(
            vectors[row["tag"]] - pretrained_vectors[row["tag"]]
        )
        assert (
            row["shift"] == pytest.approx(expected_shift, abs=1e-9)
            and expected_shift < 0.5
        )
    rerun_rows = collect_dicts(plans.refresh_tag_model(spark, medium, str(tmp_path)))
    assert {row["tag"]: row for row in rerun_rows} == rows_by_tag


def test_refresh_updates_previous_model_incrementally(spark, small, tmp_path):
    tables = {
        name: load(small, name)
        for name in ("articles", "stop_tags", "pretrained_vectors")
    }

    def run_refresh(name, crawl_id, tag):
        body = json.dumps(
            [{"id": 10 * crawl_id + n, "tag_list": ["react", tag]} for n in range(5)]
        )
        pages = [(crawl_id, 1, at(crawl_id), body)]
        folder = write_tables(tmp_path / name, article_pages=pages, **tables)
        rows = collect_dicts(plans.refresh_tag_model(spark, folder, str(tmp_path)))
        return {row["tag"]: row for row in rows}

    first_run = run_refresh("monday", 1, "first")
    second_run = run_refresh("tuesday", 2, "second")
    changes = [second_run[tag]["change"] for tag in ("first", "second", "react")]
    assert changes == ["kept", "added", "moved"]
    assert second_run["first"]["vector"] == pytest.approx(first_run["first"]["vector"])
    assert second_run["first"]["count"] == 5
    assert all(
        second_run[tag]["previous_cluster"] == row["cluster"]
        for tag, row in first_run.items()
    )
    assert run_refresh("monday again", 1, "first") == second_run


def test_edge_case_outputs_are_consistent_with_trained_vectors(spark, awkward):
    corpus = Corpus.read(awkward)
    pretrained_vectors = load_unit_vectors(awkward)
    trained_rows = collect_sorted_tuples(plans.train_tag_embeddings(spark, awkward))
    assert [row[:2] for row in trained_rows] == sorted(
        c for c in corpus.counts.items() if c[1] >= 5
    )
    vectors = {tag: normalize_vector(vector) for tag, _, vector in trained_rows}
    top_tags = corpus.ranking[:100]

    analysis_df = plans.analyze_tags(spark, awkward, tags=["react", "", "unknown"])
    clusters = dict(
        collect_sorted_tuples(
            analysis_df.filter("section = 'cluster'").select("tag", "cluster")
        )
    )
    assert set(clusters) == set(top_tags) & set(vectors) and is_converged(
        clusters, vectors
    )
    assert collect_sorted_tuples(
        analysis_df.filter("section = 'neighbor'").select("tag", "rank", "neighbor")
    ) == [
        (tag, *ranked)
        for tag in ("", "react")
        for ranked in enumerate(find_nearest_tags(tag, vectors, 8), 1)
    ]

    for row in collect_dicts(plans.export_dashboard_report(spark, awkward)):
        assert row["cluster"] == clusters.get(row["tag"])
        if row["rank"] <= 40:
            nearest_tags = find_nearest_tags(row["tag"], vectors, 20)
            assert (
                row["neighbors"] == [tag for tag in nearest_tags if tag in top_tags][:6]
            )

    shared_tags = sorted(set(clusters) & set(pretrained_vectors))
    assert [
        row[:3]
        for row in collect_sorted_tuples(plans.embedding_neighbor_drift(spark, awkward))
    ] == [
        (
            tag,
            *(
                find_nearest_tags(tag, {t: model[t] for t in shared_tags}, 8)
                for model in (pretrained_vectors, vectors)
            ),
        )
        for tag in shared_tags
    ]


def test_holdout_rows_do_not_leak_into_training(spark, awkward, tmp_path):
    tables = {name: load(awkward, name) for name in ("articles", "stop_tags")}
    last_day = max(
        filter(
            None, (parse_day(row["published_at"]) for row in Corpus.read(awkward).rows)
        )
    )
    holdout_article = {
        "id": 0,
        "tags": ["react", "brand new"],
        "published_at": f"{last_day}T00:00:00Z",
    }
    tables["articles"] += [holdout_article] * 500
    before, after = (
        {
            row[0]: row[1:]
            for row in collect_sorted_tuples(
                plans.evaluate_embeddings_holdout(spark, folder)
            )
        }
        for folder in (awkward, write_tables(tmp_path, **tables))
    )
    neighbors, article_count, hits = before["react"]
    assert after == before | {"react": (neighbors, article_count + 500, hits)}


def test_refresh_returns_one_unit_vector_per_tag_on_edge_case_data(spark, awkward):
    rows = collect_dicts(plans.refresh_tag_model(spark, awkward))
    nonzero_vector_tags = {
        tag for tag, vector in load_unit_vectors(awkward).items() if vector.any()
    }
    assert sorted(row["tag"] for row in rows if row["change"] != "added") == sorted(
        nonzero_vector_tags
    )
    assert "aws" in {row["tag"] for row in rows if row["change"] == "added"}
    assert [np.linalg.norm(row["vector"]) for row in rows] == pytest.approx(
        [1] * len(rows)
    )


def tokenize_title(title):
    return [word.lower() for word in re.findall(r"[^\W_]+", title or "")]


def test_every_title_with_tokens_gets_one_popular_tag(spark, folder):
    title_counts = Counter(
        row["title"] for row in load(folder, "stories") if tokenize_title(row["title"])
    )
    rows = collect_sorted_tuples(plans.tag_stories_from_titles(spark, folder))
    top_tags = Corpus.read(folder).ranking[:100]
    assert [row[:2] for row in rows] == sorted(title_counts.items())
    assert all(
        tag in top_tags and 0 <= confidence <= 1 for _, _, tag, confidence in rows
    )


def test_title_tagger_predicts_mentioned_or_related_tag(spark, sample):
    corpus, is_correct = Corpus.read(sample), []
    for title, _, tag, _ in collect_sorted_tuples(
        plans.tag_stories_from_titles(spark, sample)
    ):
        mentioned_tags = set(tokenize_title(title)) & set(corpus.ranking[:100])
        if len(mentioned_tags) == 1:
            is_correct.append(
                tag in mentioned_tags or corpus.associated(tag, *mentioned_tags)
            )
    assert np.mean(is_correct) >= 0.9


def test_title_tagger_beats_most_frequent_tag_baseline_on_holdout(spark, medium):
    corpus_df = read_corpus(spark, medium)
    train_df = corpus_df.filter("hash(id) % 5 != 0")
    holdout_df = corpus_df.filter("hash(id) % 5 = 0")
    tagger = TitleTagger.learn(train_df, popular_tags(tag_frequency(train_df)))
    predictions = {
        title: tag
        for title, _, tag, _ in collect_sorted_tuples(tagger.predict(holdout_df))
    }
    rows = collect_dicts(holdout_df)
    most_frequent_tag = Corpus.read(medium).ranking[0]
    baseline = np.mean([most_frequent_tag in row["clean_tags"] for row in rows])
    accuracy = np.mean(
        [predictions.get(row["title"]) in row["clean_tags"] for row in rows]
    )
    assert accuracy > 2 * baseline
