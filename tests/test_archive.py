"""Test reading the archive from hourly gzip files. The malformed lines are synthetic."""

import gzip
import json
from collections import defaultdict
from datetime import date

import pytest

from tagtide import plans
from tagtide.sources.schemas import TABLE_SCHEMAS
from tagtide.sources.stored import Snapshot
from tests.support import (
    assert_same_rows,
    at,
    iso_timestamp,
    load,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


def write_files(folder, lines_by_name):
    (folder / "archive_events").mkdir(parents=True)
    for name, lines in lines_by_name.items():
        (folder / "archive_events" / name).write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
    return str(folder)


def make_event_line(event_id=1, **overrides):
    star_event = {"event_id": event_id, "type": "WatchEvent", "repo": {"name": "o/r"}}
    return json.dumps(star_event | {"created_at": iso_timestamp(0)} | overrides)


@pytest.fixture(scope="module")
def hourly(small, tmp_path_factory):
    """Copy the sample dataset, replacing the archive table with hourly gzip files."""
    folder = tmp_path_factory.mktemp("hourly")
    lines_by_name = defaultdict(list)
    write_tables(
        folder,
        **{
            name: load(small, name)
            for name in TABLE_SCHEMAS
            if name != "archive_events"
        },
    )
    for row in load(small, "archive_events"):
        lines_by_name[row.pop("file_name")].append(json.dumps(row))
    return write_files(folder, lines_by_name)


@pytest.mark.parametrize(
    "job",
    [
        "approx_daily_star_reach",
        "approx_heavy_repos",
        "archive_hour_coverage",
        "co_starred_repos",
        "collect_stars",
        "ingest_audit",
        "load_hourly_archive",
        "refresh_star_days",
        "repo_activity_profile",
        "stream_repo_stars",
    ],
)
def test_hourly_files_and_table_produce_same_rows(spark, small, hourly, job):
    table_rows, file_rows = (
        collect_dicts(getattr(plans, job)(spark, folder)) for folder in (small, hourly)
    )
    assert table_rows
    assert_same_rows(file_rows, table_rows)


def test_load_is_idempotent_and_counts_or_quarantines_every_line(spark, tmp_path):
    hour_9_file = "2024-06-24-9.json.gz"
    hour_10_file = "2024-06-24-10.json.gz"
    lines_by_name = {
        hour_10_file: [
            make_event_line(),
            make_event_line(payload={"a": [1]}),
            make_event_line(None),
            make_event_line(None),
            make_event_line(2, created_at="now"),
        ],
        hour_9_file: [
            make_event_line(),
            "",
            make_event_line()[:-1],
            make_event_line(),
            "[]",
        ],
    }
    folder = write_files(tmp_path / "data", lines_by_name)
    (tmp_path / "data" / "archive_events" / "2024-06-24-08.json.gz").write_text(
        "not even gzip"
    )
    quarantine = Snapshot(
        spark, f"{tmp_path}/quarantined_lines", "file_name STRING, problem STRING"
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            plans.load_hourly_archive(spark, folder, str(tmp_path))
        ) == [
            (1, "WatchEvent", None, "o/r", None, at(0), 3, hour_9_file),
            (1, "WatchEvent", None, "o/r", '{"a":[1]}', at(0), 1, hour_10_file),
        ]
        expected_problems = [
            (hour_10_file, "bad_time"),
            *[(hour_10_file, "no_id")] * 2,
            *[(hour_9_file, "broken")] * 3,
        ]
        assert collect_sorted_tuples(quarantine.read()) == expected_problems


def test_stars_without_id_are_quarantined_and_not_deduplicated(spark, tmp_path):
    lines = [make_event_line(None)] * 5 + [make_event_line()] * 2
    folder = write_files(tmp_path / "data", {"2024-06-24-0.json.gz": lines})
    counts_df = plans.stream_repo_stars(spark, folder, str(tmp_path))
    assert collect_sorted_tuples(counts_df) == [(date(2024, 6, 24), "o/r", 1)]
    quarantined_df = spark.read.json(f"{tmp_path}/quarantine").select(
        "file_name", "repo"
    )
    assert (
        collect_sorted_tuples(quarantined_df) == [("2024-06-24-0.json.gz", "o/r")] * 5
    )
