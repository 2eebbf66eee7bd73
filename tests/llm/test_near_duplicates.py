import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tagtide.llm import near_duplicates
from tagtide.llm.chosen_path import Branching
from tagtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tests.support import collect_sorted_tuples


def shingles(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def compare_all_pairs(texts, threshold):
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and len(left & right) >= threshold * len(left | right) > 0
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, label == n) for n, label in enumerate(labels)
    ]


def test_edge_case_texts_and_threshold_boundary(spark, any_size):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    long_text = generate_text(3, 30_000)
    texts = [
        *(
            None,
            "",
            " \n\t",
            None,
            "one two",
            "ONE\x0b\ttwo\r\n",
            "two one",
            "one\xa0two",
        ),
        *("Élan vital", "élan vital", "so " * 500, "so " * 5, "so " * 4),
        *(
            " ".join(words_a),
            " ".join(words_a[:89]),
            " ".join(words_b),
            " ".join(words_b[:88]),
        ),
        *(
            long_text,
            replace_words(long_text, 400, 1),
            replace_words(long_text, 700, 2),
            long_text[:100_000] + generate_text(4, 15_000),
        ),
    ]
    actual = collect_sorted_tuples(
        group_near_duplicates(make_documents_df(spark, texts), SimilarityConfig(0.85))
    )
    assert actual == compare_all_pairs(texts, Fraction(85, 100))
    assert [row[0] for row in actual if not row[3]] == [5, 11, 14, 18]


@pytest.mark.parametrize("threshold, leaf_size", [(0.85, 256), (0.85, 8), (0.6, 16)])
def test_transitive_chains_and_dense_clusters_match_brute_force(
    spark, threshold, leaf_size
):
    rng = random.Random(0)
    template = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    texts = [replace_words(template, rng.randint(0, 12), seed) for seed in range(220)]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 7)]
    texts += [
        f"{generate_text(3, 40)} {generate_text(seed, 60)}" for seed in range(100, 160)
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(threshold, leaf_size=leaf_size)
    groups_df = group_near_duplicates(make_documents_df(spark, texts), config)
    assert collect_sorted_tuples(groups_df) == compare_all_pairs(
        texts, Fraction(str(threshold))
    )


@pytest.mark.parametrize("recall", [0.6, 0.999])
def test_meets_target_recall_for_pairs_at_threshold(spark, recall):
    word_lists = [generate_text(seed, 104).split() for seed in range(1000)]
    texts = [" ".join(words[:length]) for words in word_lists for length in (104, 84)]
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(0.8, recall=recall)
    )
    assert groups_df.filter("NOT kept").count() >= recall * 1000


def test_tree_count_increases_with_depth_and_recall():
    trees_for = Branching.for_threshold(0.85).trees_for
    assert trees_for(0.9, 2) < trees_for(0.999, 2) < trees_for(0.999, 9)
    assert Branching.for_threshold(1.0).trees_for(0.999, 9) == 1


def test_large_group_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_fetch = near_duplicates._texts_of_pairs

    def fetch_spy(pairs, n_pairs, *tables):
        pair_counts.append(n_pairs)
        return original_fetch(pairs, n_pairs, *tables)

    monkeypatch.setattr(near_duplicates, "_texts_of_pairs", fetch_spy)
    template = generate_text(1, 200)
    texts = [replace_words(template, 1, seed) for seed in range(3000)] + [
        template
    ] * 3000
    groups_df = group_near_duplicates(make_documents_df(spark, texts))
    assert groups_df.filter("component_id = 0").count() == 6000
    assert sum(pair_counts) <= 3 * 3000


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "x y"),
        (2, "x y"),
        (None, "p q"),
        (3, "p q"),
    ]
    assert collect_sorted_tuples(
        group_near_duplicates(make_documents_df(spark, rows))
    ) == [
        (None, 1, None, True),
        *[(1, 1, 1, True)] * 3,
        (2, 1, 1, False),
        (3, 1, None, False),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark, any_size):
    text = generate_text(1, 200)
    docs = [
        (5, text),
        (5, text),
        (5, replace_words(text, 1, 1)),
        (9, replace_words(text, 2, 2)),
    ]
    docs = with_passthrough_columns(
        make_documents_df(spark, [*docs, (7, "a"), (7, "a"), (1, None), (2, None)])
    )
    deduped_df = drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2, 5, 7]
    assert deduped_df.columns == docs.columns and preserves_passthrough_columns(
        deduped_df
    )
