"""Tests for code paths specific to large or skewed data, triggered by lowering their thresholds."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tagtide import plans
from tagtide.operators import (
    cooccurrence,
    costars,
    overlaps,
    related_articles,
    skew,
    stacks,
    tags,
)
from tagtide.sources.scratch import create_local_df
from tests.support import (
    assert_same_rows,
    make_corpus_df,
    get_expected_rows,
    measured_stages,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    monkeypatch.setattr(skew, "BLOCK_BITS", 12)
    monkeypatch.setattr(cooccurrence, "SHORT_LIST", 3)
    monkeypatch.setattr(stacks, "MAX_DIRECT_LENGTH", 3)
    monkeypatch.setattr(costars, "PROLIFIC_STARS", 3)
    monkeypatch.setattr(overlaps, "SETS_PER_BLOCK", 70)
    monkeypatch.setattr(related_articles, "MAX_SHORT_TAGS", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "job",
    [
        "upsert_articles",
        "upsert_stories",
        "validate_snapshots",
        "tag_cooccurrence",
        "stop_tag_candidates",
        "frequent_tag_stacks",
        "tag_families",
        "co_starred_repos",
        "related_articles",
        "story_repo_star_lift",
        "articles_shared_as_stories",
        "late_message_audit",
        "stream_new_to_top",
    ],
)
def test_salting_and_tiling_preserve_results(spark, awkward, as_if_large, job):
    assert_same_rows(
        collect_dicts(getattr(plans, job)(spark, awkward)),
        get_expected_rows(awkward, job),
    )


@pytest.mark.parametrize("job", ["tag_corpus", "tag_counts_raw_and_clean"])
def test_joining_large_stop_tag_list_preserves_results(
    spark, awkward, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(tags, "MAX_INLINE_STOP_TAGS", 1)
    assert_same_rows(
        collect_dicts(getattr(plans, job)(spark, awkward)),
        get_expected_rows(awkward, job),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, hot_key):
    skewed_df = spark.range(9000).selectExpr(
        f"IF(id % 3 = 0, id, {hot_key}) AS key", "id"
    )
    joined_df = skew.salted_join(
        skewed_df, spark.range(9000).toDF("key"), ["key"], "left"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2500


def test_highest_before_propagates_running_max_across_block_levels(spark, monkeypatch):
    monkeypatch.setattr(skew, "BLOCK_BITS", 3)
    rng = random.Random(2)
    positions = sorted(rng.sample(range(-300, 300), 200))
    values = [position + rng.randrange(60) for position in positions]
    input_df = create_local_df(
        spark, zip([1] * 200, positions, values), "key INT, at BIGINT, value INT"
    )
    running_max_df = skew.highest_before(input_df, "key", "at", "value", 600).select(
        "at", "highest_before"
    )
    assert collect_sorted_tuples(running_max_df) == list(
        zip(positions, [None, *accumulate(values, max)])
    )


@pytest.mark.parametrize("bots, listed", [(1, 99), (4, 99), (4, 2), (110, 80)])
def test_co_starred_repos_are_exact_with_bot_accounts(
    spark, tmp_path, as_if_large, monkeypatch, bots, listed
):
    monkeypatch.setattr(costars, "MAX_LISTED_ACCOUNTS", listed)
    monkeypatch.setattr(costars, "PROLIFIC_STARS", 50)
    rng = random.Random(4)
    stars = [
        (~bot, repo) for bot in range(bots) for repo in rng.sample(range(300), 200)
    ]
    stars += [(rng.randrange(60), rng.randrange(300)) for _ in range(400)]
    events = [
        (1, "file", "WatchEvent", actor, {"name": f"r{repo}"}) for actor, repo in stars
    ]
    folder = write_tables(tmp_path, archive_events=events)
    actual = collect_dicts(plans.co_starred_repos(spark, folder))
    assert_same_rows(actual, get_expected_rows(folder, "co_starred_repos"))


def test_many_prolific_accounts_do_not_cause_pair_explosion(spark):
    events_df = (
        spark.range(120 * 1200)
        .filter("hash(id) % 2 = 0")
        .selectExpr(
            "'WatchEvent' AS type",
            "id % 120 AS actor_id",
            "struct(string(id DIV 120) AS name) AS repo",
            "'' AS created_at",
        )
    )
    with measured_stages(spark) as metrics:
        assert len(collect_dicts(costars.find_co_starred_repos(events_df))) == 6 * 1200
    # Self-joining these 72,000 stars by account would produce 21 million pairs.
    assert 0 < metrics["shuffled"] < 5 * 72_000


def test_related_articles_scale_linearly_with_hot_tag_subset(spark):
    corpus_df = spark.range(30_000).selectExpr(
        "id", "array('a', 'b', string(id DIV 2)) AS clean_tags"
    )
    with measured_stages(spark) as metrics:
        actual = related_articles.find_related_articles(corpus_df).toArrow()
    assert actual.num_rows == 6 * 30_000 and 0 < metrics["shuffled"] < 40 * 30_000


def test_co_starred_repos_scale_linearly_when_two_accounts_star_all_repos(spark):
    events_df = spark.range(100_000).selectExpr(
        "'WatchEvent' AS type",
        "id % 2 AS actor_id",
        "struct(format_string('r%05d', id DIV 2) AS name) AS repo",
        "'' AS created_at",
    )
    co_starred_df = costars.find_co_starred_repos(events_df)
    assert collect_sorted_tuples(
        co_starred_df.agg(F.count("*"), F.max("neighbor"))
    ) == [(300_000, "r00006")]


def test_long_tag_list_contributes_only_to_frequent_stacks(spark):
    tag_lists = [["a", "b", "c"]] * 4 + [["a", "b", "c", *map(str, range(5000))]]
    actual = collect_sorted_tuples(
        stacks.find_frequent_stacks(make_corpus_df(spark, tag_lists))
    )
    assert ["".join(row[0]) for row in actual] == ["ab", "abc", "ac", "bc"]
