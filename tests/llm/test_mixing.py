from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import jobs
from tagtide.llm.mixing import MixTarget, mix_sources, estimate_token_count
from tagtide.sources.scratch import create_local_df
from tests.llm.corpora import (
    make_documents_df,
    preserves_passthrough_columns,
    with_passthrough_columns,
)
from tests.support import load, collect_sorted_tuples

SOURCES = ["web"] * 1500 + ["books"] * 300 + [None] * 100
ROWS = [(doc_id, source, 5 + doc_id % 11) for doc_id, source in enumerate(SOURCES)]


def run_mix_sources(spark, target, partitions=2, **options):
    docs_df = create_local_df(spark, ROWS, "doc_id BIGINT, source STRING, n BIGINT")
    return mix_sources(
        docs_df.repartition(partitions), F.col("n"), target, block_size=16, **options
    )


def expected_weights(token_counts, target):
    raw_weights = np.array(token_counts, float) ** target.exponent(
        np.array(token_counts, float)
    )
    return raw_weights / raw_weights.sum()


def test_exponent_achieves_target_entropy():
    weights = expected_weights([900, 90, 10], MixTarget(entropy=0.8, max_epochs=100))
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * np.log(3))


def test_max_epochs_takes_precedence_over_entropy():
    assert expected_weights([900, 90, 10], MixTarget(entropy=1, max_epochs=3))[
        2
    ] == pytest.approx(0.03)


def test_proportions_are_unchanged_when_entropy_target_is_met():
    assert expected_weights([55, 45], MixTarget(entropy=0.9)) == pytest.approx(
        [0.55, 0.45]
    )
    assert expected_weights([7], MixTarget(entropy=1)) == pytest.approx([1])
    assert expected_weights([5, 5, 5], MixTarget(entropy=1)) == pytest.approx(
        [1 / 3] * 3
    )


def test_rejects_size_above_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(size=3, max_epochs=2)


@pytest.mark.parametrize("target", [MixTarget(1.5, 0.9, 5.5), MixTarget(0.5, 1.0, 1.0)])
def test_each_source_is_sampled_evenly_up_to_token_budget(spark, target):
    source_tokens = Counter()
    sampled_tokens = Counter()
    epochs_by_doc = defaultdict(list)
    for _, source, tokens in ROWS:
        source_tokens[source] += tokens
    for row in run_mix_sources(spark, target).collect():
        sampled_tokens[row.source] += row.n
        epochs_by_doc[row.doc_id].append(row.epoch)
        assert 0 <= row.progress < 1
    for source, weight in zip(
        source_tokens, expected_weights(list(source_tokens.values()), target)
    ):
        budget = round(weight * target.size * source_tokens.total())
        assert (
            budget - 15
            < sampled_tokens[source]
            <= budget
            <= target.max_epochs * source_tokens[source]
        )
        sample_counts = [
            len(epochs_by_doc[doc_id])
            for doc_id, doc_source, _ in ROWS
            if doc_source == source
        ]
        assert max(sample_counts) - min(sample_counts) <= 1
    assert all(
        sorted(epochs) == list(range(len(epochs))) for epochs in epochs_by_doc.values()
    )


def test_source_proportions_match_weights_within_progress_range(spark):
    first_quarter_df = run_mix_sources(spark, MixTarget()).filter("progress < 0.25")
    source_totals = first_quarter_df.groupBy("source", "weight").sum("n").collect()
    total = sum(tokens for _, _, tokens in source_totals)
    assert all(
        tokens / total == pytest.approx(weight, abs=0.01)
        for _, weight, tokens in source_totals
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    baseline = collect_sorted_tuples(run_mix_sources(spark, MixTarget()))
    assert (
        collect_sorted_tuples(run_mix_sources(spark, MixTarget(), partitions=7))
        == baseline
    )
    assert (
        collect_sorted_tuples(run_mix_sources(spark, MixTarget(), seed=1)) != baseline
    )


def test_single_epoch_preserves_edge_case_rows(spark, any_size):
    edge_cases = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "a b"),
        (3, "word " * 50_000, "en", "web"),
    ]
    docs_df = with_passthrough_columns(make_documents_df(spark, edge_cases))
    result_df = mix_sources(
        docs_df, estimate_token_count(F.col("text")), MixTarget(1, 0, 1)
    )
    assert Counter(row.doc_id for row in result_df.collect()) == {
        1: 1,
        2: 2,
        None: 1,
        3: 1,
    }
    assert preserves_passthrough_columns(result_df)


def test_excludes_sources_without_tokens(spark):
    docs_df = make_documents_df(
        spark, [(1, None, "en", "void"), (2, "ab", "en", "web")]
    )
    assert [row.doc_id for row in mix_sources(docs_df, F.length("text")).collect()] == [
        2
    ]


def test_job_sample_size_approximates_corpus_size(spark, medium):
    token_counts = {
        row["doc_id"]: len(row["text"].split()) + 1 for row in load(medium, "documents")
    }
    sampled_rows = jobs.source_mix(spark, medium).collect()
    assert all(row.n_tokens == token_counts[row.doc_id] for row in sampled_rows)
    assert (
        0.9
        <= sum(row.n_tokens for row in sampled_rows) / sum(token_counts.values())
        <= 1
    )
