"""Tests for the physical plan properties that jobs rely on to scale."""

import pytest

from tagtide import plans


@pytest.fixture
def plan_of(spark, small, capsys):
    def explain(job):
        getattr(plans, job)(spark, small).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_tag_cleaning_runs_once_without_shuffle(plan_of):
    plan = plan_of("tag_corpus")
    assert "Exchange" not in plan and plan.count("filter(tags") == 1


def test_tag_trend_prunes_columns_and_avoids_global_sort(plan_of):
    plan = plan_of("tag_trend")
    assert "ReadSchema: struct<tags:array<string>>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_event_type_filter_is_pushed_down(plan_of):
    assert "EqualNullSafe(type,WatchEvent)" in plan_of("approx_daily_star_reach")


def test_each_document_is_parsed_once(plan_of):
    assert plan_of("message_coverage_audit").count("from_json(") == 2


@pytest.mark.parametrize(
    "job", ["top_articles_per_tag", "daily_top_repos", "co_starred_repos"]
)
def test_top_n_per_key_is_limited_before_shuffle(plan_of, job):
    assert "WindowGroupLimit" in (plan := plan_of(job)) and ", Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        "all_tag_neighbors",
        "recommend_tags",
        "suggest_article_tags",
        "story_repo_star_lift",
        "tag_cooccurrence",
        "rising_tags",
        "repo_star_bursts",
        "cross_source_tag_trend",
    ],
)
def test_plan_avoids_cross_joins_and_row_wise_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
