"""Test the activity profile's edge-case correctness and shuffle volume on synthetic events."""

import random

import pytest

from tagtide import plans
from tagtide.operators import skew, stars
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    measured_stages,
    collect_dicts,
    table,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize("hot_rows", [1, 500, 10_000])
def test_nulls_and_duplicates_match_sql_with_and_without_salting(
    spark, tmp_path, monkeypatch, hot_rows
):
    monkeypatch.setattr(stars, "HOT_EVENTS", hot_rows)
    choice = random.Random(5).choice
    ids = [None, *range(200)]
    actors = [None] * 20 + [*range(150)]
    event_types = ["WatchEvent", "watchevent", "PushEvent", None]
    repos = [
        None,
        *({"name": name} for name in [None, "", "o/r", "O/R", *["o/hot"] * 5]),
    ]
    events = [
        (choice(ids), "file", choice(event_types), choice(actors), choice(repos))
        for _ in range(1500)
    ]
    events += [*events[:300], (None, "file", None, None, {"name": "o/nulls"})]
    folder = write_tables(tmp_path, archive_events=events)
    actual = collect_dicts(plans.repo_activity_profile(spark, folder))
    assert_same_rows(actual, get_expected_rows(folder, "repo_activity_profile"))


@pytest.mark.parametrize("events", [[], [(1, "file", "WatchEvent", 1, None)]])
def test_returns_no_rows_without_named_repositories(spark, events):
    assert not collect_dicts(
        stars.activity_profile(table(spark, "archive_events", events))
    )


def test_each_event_is_shuffled_once(spark, tmp_path):
    events = [
        (n, "file", "WatchEvent", n, {"name": f"o/{n % 50}"}) for n in range(10_000)
    ]
    folder = write_tables(tmp_path, archive_events=events)
    with measured_stages(spark) as totals:
        actual = collect_sorted_tuples(plans.repo_activity_profile(spark, folder))
    assert [row[1:] for row in actual] == [(200, 200, 200, 200)] * 50
    assert 0 < totals["shuffled"] < 1.1 * 10_000


def test_no_sort_or_aggregate_between_scan_and_shuffle(spark, small, capsys):
    plans.repo_activity_profile(spark, small).explain()
    scan_stage_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert (
        "FileScan" in scan_stage_plan
        and "Sort" not in scan_stage_plan
        and "Aggregate" not in scan_stage_plan
    )


def test_salting_splits_hot_key_and_colocates_duplicate_events(spark):
    events_df = spark.range(9000).selectExpr(
        "IF(id < 500, 'cool', 'hot') AS repo", "id % 3000 AS event"
    )
    hot_keys, n_rows = skew.find_hot_keys_with_row_count(events_df, ["repo"], 1000)
    salted_groups = (
        skew.deal_out_by(events_df, ["repo"], hot_keys, "event")
        .distinct()
        .groupBy("repo", skew.SALT_COLUMN)
    )
    unsalted_size, *salted_sizes = [
        size for _, _, size in collect_sorted_tuples(salted_groups.count())
    ]
    assert (n_rows, unsalted_size, sum(salted_sizes)) == (9000, 500, 3000) and max(
        salted_sizes
    ) < 200
