"""Tests for article version history and weekly tag trend forecasts."""

import json
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tagtide import cli, plans
from tagtide.operators.forecast import extrapolate
from tagtide.plans.history import articles_at
from tests.brute_force import Corpus, parse_day
from tests.support import (
    assert_same_rows,
    at,
    get_expected_rows,
    iso_timestamp,
    load,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)

SECONDS_PER_WEEK = 7 * 86_400


def test_late_arriving_crawl_splits_existing_version(spark, tmp_path, capsys):
    def ingest_batch(batch_name, titles):
        pages = [
            (n, 99, at(n), json.dumps([{"id": 1, "title": t}]))
            for n, t in titles.items()
        ]
        folder = write_tables(tmp_path / batch_name, article_pages=pages)
        history_df = plans.article_version_history(spark, folder, str(tmp_path))
        return collect_sorted_tuples(
            history_df.select("version", "title", "sightings", "valid_from", "valid_to")
        )

    initial_versions = ingest_batch("first", dict.fromkeys([0, 10, 500, 510]))
    assert initial_versions == [(1, None, 4, at(0), None)]
    for batch_name, titles in (
        ("late", {20: "edit"}),
        ("again", {20: "edit", 0: None}),
    ):
        assert ingest_batch(batch_name, titles) == [
            (1, None, 2, at(0), at(20)),
            (2, "edit", 1, at(20), at(500)),
            (3, None, 2, at(500), None),
        ]
    snapshots = [
        articles_at(spark, str(tmp_path), at(second)) for second in (-1, 19, 20)
    ]
    assert [collect_sorted_tuples(df.select("version")) for df in snapshots] == [
        [],
        [(1,)],
        [(2,)],
    ]
    cli.main(["articles_at", "--history", str(tmp_path), "--at", "2024-06-24T00:01"])
    assert "edit" in capsys.readouterr().out


def test_version_history_is_independent_of_load_order(spark, awkward, tmp_path):
    pages = load(awkward, "article_pages")
    random.Random(1).shuffle(pages)
    for batch_id in range(3):
        folder = write_tables(
            tmp_path / str(batch_id), article_pages=pages[batch_id::3]
        )
        history_df = plans.article_version_history(spark, folder, str(tmp_path))
    assert_same_rows(
        collect_dicts(history_df), get_expected_rows(awkward, "article_version_history")
    )


def test_extrapolate_follows_level_and_trend():
    assert extrapolate(np.full(20, 7.0), 4) == pytest.approx([7] * 4)
    assert (np.diff([190, *extrapolate(np.arange(0.0, 200, 10), 4)]) > 0).all()
    assert extrapolate(np.arange(200.0, -1, -20), 4).tolist() == [0] * 4
    assert extrapolate(np.array([]), 2).tolist() == [0, 0]


def test_forecast_outperforms_naive_baseline(spark, medium):
    dated_rows = [
        (parse_day(row["published_at"]), row) for row in Corpus.read(medium).rows
    ]
    counts = Counter(
        (tag, day - timedelta(day.weekday()))
        for day, row in dated_rows
        if day
        for tag in row["tags"]
    )
    weeks = {
        n: max(week for _, week in counts) + timedelta(weeks=n) for n in range(-5, 4)
    }
    top_tags = sorted(Corpus([row for day, row in dated_rows if day]).ranking[:30])
    rows = collect_sorted_tuples(plans.forecast_tag_trend(spark, medium))
    assert [(*row[:3], row[4]) for row in rows] == [
        (
            tag,
            weeks[n],
            counts[tag, weeks[n]] if n < 0 else None,
            counts[tag, weeks[origin - 1]],
        )
        for tag in top_tags
        for origin in (-4, 0)
        for n in range(origin, origin + 4)
    ]
    actual, forecast, baseline = np.array(
        [row[2:] for row in rows if row[2] is not None]
    ).T
    assert abs(forecast - actual).sum() < abs(baseline - actual).sum()


def test_forecast_has_no_leakage_from_predicted_weeks(spark, empty, tmp_path):
    def run_forecast(name, weeks):
        articles = [
            {
                "id": 1,
                "tags": ["a", "a"],
                "published_at": iso_timestamp(n * SECONDS_PER_WEEK),
            }
            for n in weeks
        ]
        folder = write_tables(tmp_path / name, articles=articles)
        return [
            row[3]
            for row in collect_sorted_tuples(plans.forecast_tag_trend(spark, folder))
        ]

    steady_weeks = list(range(-12, 1))
    assert run_forecast("current", steady_weeks + [0] * 50) == pytest.approx([2] * 8)
    spike_forecasts = run_forecast("tested", steady_weeks + [-4, -3, -2, -1] * 50)
    assert (
        spike_forecasts[:4] == pytest.approx([2] * 4) and min(spike_forecasts[4:]) > 50
    )
    assert run_forecast("new", [0]) == [0] * 8
    assert not collect_dicts(plans.forecast_tag_trend(spark, empty))
