"""Tests for related articles: edge-case correctness and shuffle volume, using synthetic data."""

import random

import pytest
from pyspark.sql import functions as F

from tagtide import plans
from tagtide.operators import related_articles, skew
from tagtide.operators.related_articles import find_related_articles
from tests.support import (
    assert_same_rows,
    make_corpus_df,
    get_expected_rows,
    measured_stages,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(params=["no hot tags", "hot tags"])
def folder_of(request, tmp_path, monkeypatch):
    if request.param == "hot tags":
        monkeypatch.setattr(skew, "HOT_ROWS", 8)
    return lambda articles: write_tables(
        tmp_path, articles=[(n, None, tags) for n, tags in articles]
    )


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_range_corpus(spark, num_articles, tags_expr):
    return spark.range(num_articles).selectExpr("id", f"{tags_expr} AS clean_tags")


def test_duplicate_tag_lists_and_ids_match_brute_force(spark, folder_of):
    rng = random.Random(3)
    tag_lists = [rng.sample("abcdefghijkl", rng.randrange(10)) for _ in range(40)]
    tag_lists += [None, ["a", None], ["a", "a"], ["b", None, "a", "b"]]
    articles = [(n, rng.choice(tag_lists)) for n in [*range(400), *range(20)]]
    folder = folder_of(articles + articles[:50])
    actual = collect_dicts(plans.related_articles(spark, folder))
    assert_same_rows(actual, get_expected_rows(folder, "related_articles"))


def test_short_tag_list_with_null_id_matches_only_long_lists(spark, folder_of):
    articles = [(n, list("ab")) for n in [None, *range(9)]] + [(20, list("cdefghij"))]
    actual = collect_sorted_tuples(
        plans.related_articles(spark, folder_of([*articles, (None, list("cd"))]))
    )
    exact_matches = [
        (n, rank, neighbor, 2, 1.0)
        for n in range(9)
        for rank, neighbor in enumerate(
            [other for other in range(9) if other != n][:6], 1
        )
    ]
    assert actual == [(None, 1, 20, 2, 0.2), *exact_matches, (20, 1, None, 2, 0.2)]


def test_tag_lists_with_same_concatenation_do_not_collide(spark, folder_of):
    tag_lists = [
        ["ab", "c"],
        ["a", "bc"],
        ["", "abc"],
        ["a:b", "c"],
        ["a", "b:c"],
        ["a1:b", "c"],
    ]
    tag_lists += [["a", "b1:c"], ["a", "b", "c"], ["é", ""], ["", "é"]]
    actual = collect_sorted_tuples(
        plans.related_articles(spark, folder_of(enumerate(tag_lists)))
    )
    assert actual == [(8, 1, 9, 2, 1.0), (9, 1, 8, 2, 1.0)]


def test_candidates_are_shuffled_once_into_bounded_partitions(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(related_articles, "ARTICLES_PER_TASK", 2)
    find_related_articles(make_range_corpus(spark, 2000, "array('a', 'b')")).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    (article_exchange,) = [
        line for line in plan_lines if "Exchange hashpartitioning(owner" in line
    ]
    assert ", 1000)" in article_exchange


def test_non_skewed_subsets_are_shuffled_once(spark, no_broadcasts):
    related_df = find_related_articles(
        make_range_corpus(
            spark, 1000, "transform(sequence(1, 6), n -> concat(id, '-', n))"
        )
    )
    with measured_stages(spark) as metrics:
        assert not collect_dicts(related_df)
    # Six tags produce 57 subsets of size two or more.
    assert metrics["shuffled"] == 57 * 1000


def test_later_duplicate_tag_lists_only_search_exact_matches(spark):
    related_df = find_related_articles(
        make_range_corpus(spark, 1000, "array('a', 'b', 'c', 'd', 'e', 'f')")
    )
    with measured_stages(spark) as metrics:
        assert len(collect_dicts(related_df)) == 6 * 1000
    assert 0 < metrics["shuffled"] < 12 * 1000


def test_hot_subsets_are_salted(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    related_df = find_related_articles(
        make_range_corpus(spark, 1000, "array('a', 'b', string(id))")
    )
    related_df.explain(extended=True)
    assert skew.SALT_COLUMN in capsys.readouterr().out
    assert collect_sorted_tuples(related_df.agg(F.count("*"), F.max("neighbor"))) == [
        (6000, 6)
    ]


def test_hot_subset_detection_skips_subsets_with_rare_tags(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    rare_tags_expr = "transform(sequence(1, 4), n -> concat(id, '-', n))"
    with measured_stages(spark) as metrics:
        find_related_articles(
            make_range_corpus(spark, 1000, f"concat(array('a', 'b'), {rare_tags_expr})")
        )
    # Each article has 56 subsets that appear in no other article.
    assert 0 < metrics["shuffled"] < 10 * 1000


def test_single_cogroup_handles_long_and_short_tag_lists(spark, capsys):
    related_df = find_related_articles(
        make_corpus_df(spark, [list("ab"), list("abcdefgh"), list("gh"), list("xy")])
    )
    related_df.explain()
    assert capsys.readouterr().out.count("FlatMapCoGroupsInArrow") == 1
    assert collect_sorted_tuples(related_df.select("id", "neighbor")) == [
        (0, 1),
        (1, 0),
        (1, 2),
        (2, 1),
    ]
