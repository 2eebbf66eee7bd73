from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tagtide import plans
from tagtide.operators.sketches import find_heavy_hitter_repos
from tests.brute_force import parse_day
from tests.support import load, collect_dicts, collect_sorted_tuples


def read_star_rows(folder):
    events = [
        row for row in load(folder, "archive_events") if row["type"] == "WatchEvent"
    ]
    return [row | {"repo": (row["repo"] or {}).get("name")} for row in events]


def assert_heavy_hitters(rows, counts):
    total = counts.total()
    assert {repo for repo in counts if counts[repo] >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for repo, stars, reported_total in rows:
        assert reported_total == total
        assert (
            counts[repo] >= 0.004 * total and abs(stars - counts[repo]) <= 0.001 * total
        )


def test_heavy_hitter_repos_are_within_error_bounds(spark, folder):
    counts = Counter(
        row["repo"] for row in read_star_rows(folder) if row["repo"] is not None
    )
    assert_heavy_hitters(
        collect_sorted_tuples(plans.approx_heavy_repos(spark, folder)), counts
    )


def test_heavy_hitter_repos_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CAST(IF(id % 4 = 0, FLOOR(SQRT(id / 40)), -id) AS STRING)"
    events_df = spark.range(300_000).selectExpr(
        "'WatchEvent' AS type",
        f"struct({name_expr} AS name) AS repo",
        "'' AS created_at",
    )
    counts = Counter(
        dict(collect_sorted_tuples(events_df.groupBy("repo.name").count()))
    )
    rows = collect_sorted_tuples(find_heavy_hitter_repos(events_df))
    assert rows
    assert_heavy_hitters(rows, counts)


def test_daily_reach_approximates_distinct_counts(spark, folder):
    stars_by_day = defaultdict(list)
    for row in read_star_rows(folder):
        stars_by_day[parse_day(row["created_at"])].append(row)
    rows = collect_dicts(plans.approx_daily_star_reach(spark, folder))
    assert {r["day"]: r["stars"] for r in rows} == {
        d: len(s) for d, s in stars_by_day.items() if d
    }
    for row in rows:
        for suffix, window_days in (("", 1), ("_3d", 3)):
            stars = [
                s
                for lag in range(window_days)
                for s in stars_by_day[row["day"] - timedelta(days=lag)]
            ]
            for metric, column in (("repos", "repo"), ("stargazers", "actor_id")):
                exact_count = len({star[column] for star in stars} - {None})
                assert row[metric + suffix] == pytest.approx(
                    exact_count, rel=0.05, abs=2
                )


def test_score_quantiles_are_within_rank_error(spark, folder):
    scores_by_day = defaultdict(list)
    for row in load(folder, "stories"):
        if (
            None not in (row["score"], row["time"])
            and 0 <= row["time"] < 253_402_300_800
        ):
            scores_by_day[date(1970, 1, 1) + timedelta(seconds=row["time"])].append(
                row["score"]
            )
    rows = collect_sorted_tuples(plans.approx_story_score_quantiles(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (day, len(s)) for day, s in scores_by_day.items()
    )
    for day, _, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in scores_by_day[day]
            assert np.mean(np.less(scores_by_day[day], value)) <= probability + 0.005
            assert (
                np.mean(np.less_equal(scores_by_day[day], value)) >= probability - 0.005
            )


@pytest.mark.parametrize(
    "job",
    ["approx_heavy_repos", "approx_daily_star_reach", "approx_story_score_quantiles"],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert not collect_dicts(getattr(plans, job)(spark, empty))
