import json
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tagtide import plans
from tagtide.plans.history import read_history
from tagtide.sources import ranges, stored
from tagtide.sources.catalog import drop_table, register_table
from tagtide.sources.schemas import STAR_SCHEMA, STORY_SCHEMA
from tagtide.sources.scratch import (
    create_local_df,
    materialize,
    to_local_relation,
    drop_materialized,
    shared_folder,
)
from tagtide.sources.stored import CounterTable, PartitionedTable, KeyedTable, Snapshot
from tagtide.sources.tables import get_json_snapshot, read_jsonl, read_table
from tests.support import (
    assert_same_rows,
    iso_timestamp,
    append_table_file,
    measured_stages,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)

COUNTS_SCHEMA = "key STRING, n BIGINT"


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_failed_write_preserves_previous_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    snapshot = Snapshot(spark, str(tmp_path), "id BIGINT")
    assert snapshot.replace(spark.range(3)) == 3
    with pytest.raises(SparkRuntimeException, match="stop here"):
        snapshot.replace(
            spark.range(99).selectExpr("IF(id < 98, id, raise_error('stop here')) id")
        )
    assert collect_sorted_tuples(snapshot.read()) == [(0,), (1,), (2,)]
    assert snapshot.replace(spark.range(0)) == 0
    assert not collect_sorted_tuples(snapshot.read())
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    ("kind", "wanted"),
    [
        (KeyedTable, [("a", 9), ("b", -1), ("c", None)]),
        (CounterTable, [("a", 45), ("c", 7)]),
    ],
)
def test_keyed_tables_compact_versions_and_ignore_replayed_batches(
    spark, tmp_path, monkeypatch, kind, wanted
):
    monkeypatch.setattr(stored, "BATCHES_PER_MERGE", 2)

    def make_changes(batch_id):
        rows = [
            ("a", batch_id),
            ("b", (-1) ** batch_id),
            ("c", None if batch_id else 7),
        ]
        return create_local_df(spark, rows, COUNTS_SCHEMA)

    kind(spark, str(tmp_path), COUNTS_SCHEMA, ["key"]).apply(make_changes(0), 0)
    previous_run_mtimes = get_file_mtimes(tmp_path)
    table = kind(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    for batch_id in range(10):
        table.apply(make_changes(batch_id), batch_id)
    assert collect_sorted_tuples(
        table.apply(make_changes(0), 9)
    ) == collect_sorted_tuples(make_changes(9))
    assert collect_sorted_tuples(table.read()) == wanted
    lookup_keys_df = create_local_df(spark, [("a",)], "key STRING")
    assert (
        collect_sorted_tuples(table.matching(lookup_keys_df, within=F.col("key") < "c"))
        == wanted[:1]
    )
    assert [version[:2] for version in table.versions()] == [(0, 7), (8, 8), (9, 9)]
    assert not list(tmp_path.glob("v00000002-*"))
    assert previous_run_mtimes.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        table.apply(make_changes(3), 3)


def test_changes_can_be_derived_from_versions_being_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "BATCHES_PER_MERGE", 2)
    table = CounterTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.apply(create_local_df(spark, [("a", 1)], COUNTS_SCHEMA), 0)
    for batch_id in range(1, 10):
        table.apply(table.read(), batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 512)]


@pytest.mark.parametrize("source", ["articles", "stories"])
def test_upsert_is_idempotent(spark, awkward, tmp_path, source):
    upsert = getattr(plans, f"upsert_{source}")
    output_dir = str(tmp_path)
    initial_rows = collect_sorted_tuples(
        upsert(spark, awkward, output_dir).drop("change")
    )
    assert (
        collect_sorted_tuples(read_history(spark, output_dir, source)) == initial_rows
    )
    rerun_df = upsert(spark, awkward, output_dir)
    assert (
        collect_sorted_tuples(read_history(spark, output_dir, source)) == initial_rows
    )
    assert {row["change"] for row in collect_dicts(rerun_df)} == {"kept", "replaced"}


def test_upsert_rewrites_only_affected_key_ranges(spark, tmp_path):
    def run_upsert(name, *items):
        stories = [(n, "old") for n in [*range(0, 50_000, 10), 10**6, None]]
        folder = write_tables(tmp_path / name, stories=stories, story_items=items)
        return plans.upsert_stories(spark, folder, str(tmp_path / "out"))

    run_upsert("monday", (40_000, '{"title":"monday"}'))
    before = get_file_mtimes(tmp_path / "out")
    items = {20: '{"title":"new"}', 21: '{"url":""}', 10**6: '{"deleted":true}'}
    merged_df = run_upsert("tuesday", *items.items())
    after = get_file_mtimes(tmp_path / "out")
    assert before.items() <= after.items()
    assert (
        len(
            {
                path.parts[-3]
                for path in after.keys() - before
                if path.suffix == ".parquet"
            }
        )
        == 2
    )
    assert merged_df.count() == 5002
    changed_df = merged_df.filter("NOT title <=> 'old' OR change != 'kept'").select(
        "id", "change"
    )
    assert collect_sorted_tuples(changed_df) == [
        (20, "replaced"),
        (21, "inserted"),
        (40_000, "kept"),
    ]


def test_published_directory_contains_exactly_the_current_snapshot(
    spark, small, tmp_path
):
    output_dir = tmp_path / "an output"
    get_json_snapshot(spark, str(output_dir), "stars").replace(
        create_local_df(spark, [("old",)], STAR_SCHEMA)
    )
    spark.sql(
        f"CREATE TABLE my_stars (type STRING) USING json LOCATION '{output_dir}/stars'"
    )
    assert collect_sorted_tuples(spark.table("my_stars")) == [("old",)]
    first_report, second_report = (
        collect_sorted_tuples(plans.publish_snapshots(spark, small, str(output_dir)))
        for _ in range(2)
    )
    assert first_report == second_report
    for source, _, rows_after, *_ in first_report:
        assert spark.read.json(str(output_dir / source)).count() == rows_after
        files = (output_dir / source).glob("*.json")
        assert sum(file.read_bytes().count(b"\n") for file in files) == rows_after
    assert collect_sorted_tuples(spark.table("my_stars").groupBy("type").count()) == [
        ("WatchEvent", first_report[1][2])
    ]


def test_publish_scans_existing_rows_once_to_write_and_once_to_diff(spark, tmp_path):
    folder = write_tables(tmp_path, stories=[(n, "old") for n in range(1000)])
    with measured_stages(spark) as metrics:
        report = collect_sorted_tuples(plans.publish_snapshots(spark, folder))
    assert report[2] == ("stories", 1000, 0, 0, 1000, 0)
    assert 2000 <= metrics["read"] < 2010


def test_report_counts_nulls_and_duplicates_and_stays_valid_after_next_run(
    spark, tmp_path
):
    # Synthetic articles that differ only in nulls, empty values and duplicate counts.
    page_body = json.dumps([{}, {}, {"title": ""}, {"tag_list": []}, {"tag_list": []}])
    existing_rows = [(None,)] * 3 + [
        (None, " "),
        (None, None, []),
        (None, None, [None]),
    ]
    folder = write_tables(
        tmp_path / "monday",
        articles=existing_rows,
        article_pages=[(1, 1, 0, page_body)],
    )
    report_df = plans.publish_snapshots(spark, folder, str(tmp_path / "out"))
    plans.publish_snapshots(
        spark, write_tables(tmp_path / "tuesday"), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(report_df) == [
        ("articles", 6, 5, 3, 3, 2),
        ("stars", 0, 0, 0, 0, 0),
        ("stories", 0, 0, 0, 0, 0),
    ]


def test_read_replaced_returns_previous_snapshot(spark, tmp_path):
    snapshot = get_json_snapshot(spark, str(tmp_path), "stars")
    snapshot.replace(create_local_df(spark, [("first",)], STAR_SCHEMA))
    with pytest.raises(FileNotFoundError, match="No earlier content"):
        snapshot.read_replaced()
    for event_type in ("second", "third"):
        snapshot.replace(create_local_df(spark, [(event_type,)], STAR_SCHEMA))
    assert collect_sorted_tuples(snapshot.read_replaced()) == [("second", None, None)]


def test_publish_recovers_from_failure_and_preserves_unrelated_directory(
    spark, tmp_path
):
    snapshot = get_json_snapshot(spark, str(tmp_path), "stars")
    snapshot.replace(create_local_df(spark, [("old",)], STAR_SCHEMA))
    with pytest.raises(SparkRuntimeException, match="stop here"):
        snapshot.replace(snapshot.read().withColumn("repo", F.raise_error("stop here")))
    assert snapshot.replace(snapshot.read().union(snapshot.read())) == 2
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_retired", "stars"]
    (tmp_path / "stories").mkdir()
    (tmp_path / "stories" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="no published table"):
        get_json_snapshot(spark, str(tmp_path), "stories").replace(
            create_local_df(spark, [], STORY_SCHEMA)
        )
    assert (tmp_path / "stories" / "notes.txt").read_text() == "keep me"


def test_ranges_cover_all_values_and_skip_the_widest_gaps(spark, monkeypatch):
    def compute_ranges(values):
        return ranges.covering_ranges(
            create_local_df(spark, [(v,) for v in values], "id BIGINT")
        )

    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    monkeypatch.setattr(ranges, "MAX_CELLS", 50)
    assert compute_ranges([]) == compute_ranges([None]) == []
    values = [-(2**63), *range(0, 10**6, 1000), 2**63 - 1]
    assert compute_ranges(values) == [(-(2**63),) * 2, (0, 999_000), (2**63 - 1,) * 2]


def test_article_upsert_accumulates_history_and_quarantines_records_without_id(
    spark, tmp_path
):
    def upsert_crawl(name, *articles):
        pages = [(1, 1, 0, json.dumps(articles))]
        folder = write_tables(
            tmp_path / name, articles=[(1, "stored")], article_pages=pages
        )
        return plans.upsert_articles(spark, folder, str(tmp_path)).select(
            "id", "title", "change"
        )

    upsert_crawl("monday", {"id": 2, "title": "first"})
    merged_rows = collect_sorted_tuples(
        upsert_crawl("tuesday", {"id": 3, "title": "second"}, {"title": "nameless"})
    )
    assert merged_rows == [
        (1, "stored", "kept"),
        (2, "first", "kept"),
        (3, "second", "inserted"),
    ]
    quarantine = Snapshot(spark, f"{tmp_path}/articles_without_id", "title STRING")
    assert collect_sorted_tuples(quarantine.read()) == [("nameless",)]


def test_refresh_overwrites_only_day_partitions_in_the_archive(spark, tmp_path):
    stars = [
        ("WatchEvent", "old", iso_timestamp(0)),
        ("WatchEvent", "old", iso_timestamp(86_400)),
        ("WatchEvent", "x"),
    ]
    folder = write_tables(tmp_path / "data", stars=stars)
    output_dir = str(tmp_path / "out")
    plans.refresh_star_days(spark, folder, output_dir)
    before = get_file_mtimes(output_dir)
    append_table_file(
        folder,
        "archive_events",
        [(1, "any", "WatchEvent", 1, {"name": "new"}, iso_timestamp(90_000))],
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            plans.refresh_star_days(spark, folder, output_dir)
        ) == [
            (date(2024, 6, 24), "old", 1, "stored"),
            (date(2024, 6, 25), "new", 1, "archive"),
        ]
    assert before.items() <= get_file_mtimes(output_dir).items()
    skipped_df = PartitionedTable(
        spark, f"{output_dir}/star_history", STAR_SCHEMA
    ).read(["skipped-stored"])
    assert collect_sorted_tuples(skipped_df) == [("WatchEvent", "x", None)]


def test_validation_routes_each_row_to_exactly_one_partition(spark, awkward, tmp_path):
    plans.validate_snapshots(spark, awkward, str(tmp_path))
    for source in ("articles", "stories", "stars"):
        valid_rows, quarantined_rows = (
            collect_dicts(
                spark.read.parquet(f"{tmp_path}/validated/{source}/*/verdict={verdict}")
            )
            for verdict in ("passed", "quarantined")
        )
        assert valid_rows and not any([row.pop("broken_rules") for row in valid_rows])
        assert quarantined_rows and all(
            [row.pop("broken_rules") for row in quarantined_rows]
        )
        assert_same_rows(
            valid_rows + quarantined_rows,
            collect_dicts(read_table(spark, awkward, source)),
        )


def test_register_table_is_idempotent_and_drop_preserves_files(spark, tmp_path):
    for name in ("first", "it's second"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "stars.jsonl").write_text(json.dumps({"repo": name}))
    for name in ("first", "first", "it's second"):
        register_table(spark, "some_stars", STAR_SCHEMA, str(tmp_path / name))
        assert collect_sorted_tuples(spark.sql("SELECT * FROM some_stars")) == [
            (None, name, None)
        ]
    with pytest.raises(ValueError, match="other columns"):
        register_table(spark, "some_stars", STORY_SCHEMA, str(tmp_path))
    drop_table(spark, "some_stars")
    assert not spark.catalog.tableExists("some_stars")
    assert collect_dicts(read_jsonl(spark, str(tmp_path / "it's second"))) == [
        {"repo": "it's second"}
    ]


def test_jsonl_input_is_registered_in_place(spark, tmp_path):
    (tmp_path / "stars.jsonl").write_text(
        '{"repo":"b"}\n{"repo":"a"}\n{}\n{"repo":"b"}'
    )
    ranked_df = plans.top_repos(spark, str(tmp_path), str(tmp_path / "out"))
    assert ranked_df.collect() == [("b", 2), ("a", 1), (None, 1)]
    assert not (tmp_path / "out").exists()


def test_register_and_drop_reject_managed_tables(spark, tmp_path):
    create_local_df(spark, [], STAR_SCHEMA).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "precious", STAR_SCHEMA, str(tmp_path))
    with pytest.raises(ValueError, match="not an external table"):
        drop_table(spark, "precious")


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in path
        for path in materialize(spark.range(9)).inputFiles()
    )


def test_drop_materialized_deletes_only_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    source_df = spark.read.parquet(str(tmp_path / "mine"))
    before = get_file_mtimes(shared_folder(spark))
    drop_materialized(source_df, materialize(source_df))
    assert (
        source_df.count() == 3
        and get_file_mtimes(shared_folder(spark)).keys() <= before.keys()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_to_local_relation_enforces_row_limit(spark):
    assert to_local_relation(spark.range(5), 5).count() == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        to_local_relation(spark.range(5), 4)


def test_missing_table_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table named articles"):
        plans.tag_trend(spark, str(tmp_path))
