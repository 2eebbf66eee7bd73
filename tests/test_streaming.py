import json
import random
import time
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tagtide import plans
from tagtide.sources import scratch, stored
from tagtide.sources.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from tagtide.sources.stored import KeyedTable
from tagtide.sources.tables import FILE_STREAM_OPTIONS, read_table, stream_table
from tagtide.sources.topics import SERVERS_SETTING, FolderTopic, get_story_topic
from tagtide.streaming.stars import track_daily_repo_stars
from tagtide.streaming.stories import publish_and_land, publish_new_stories
from tests.support import (
    assert_same_rows,
    at,
    get_expected_rows,
    iso_timestamp,
    append_table_file,
    load,
    measured_stages,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)

# The streaming source table for each job.
SOURCE_TABLE_BY_JOB = {
    "stream_land_story_messages": "story_messages",
    "stream_story_upsert": "story_messages",
    "stream_hourly_story_stats": "story_messages",
    "stream_tag_mentions": "story_messages",
    "stream_tag_trend": "article_pages",
    "stream_repo_stars": "archive_events",
    "stream_star_waves": "stars",
    "stream_new_to_top": "feed_polls",
    "stream_stories_end_to_end": "feed_polls",
    "stream_established_tags": "articles",
}


def delete_last_commits(output_dir):
    """Delete each checkpoint's last commit to simulate a crash just after the batch was written."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


def run_incrementally(spark, job, source_table, source_dir, tmp_path):
    """Ingest the table in three shuffled chunks, with a restart and batch replay between chunks."""
    static_tables = {
        name: load(source_dir, name) for name in TABLE_SCHEMAS if name != source_table
    }
    folder = write_tables(tmp_path / "data", **static_tables)
    output_dir = str(tmp_path / "out")
    rows = load(source_dir, source_table)
    random.Random(5).shuffle(rows)
    for chunk in range(3):
        delete_last_commits(output_dir)
        append_table_file(folder, source_table, rows[chunk::3])
        result_df = getattr(plans, job)(spark, folder, output_dir)
    return collect_dicts(result_df)


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_output_is_unaffected_by_input_order_restarts_and_replays(
    spark, awkward, tmp_path, job
):
    actual_rows = run_incrementally(
        spark, job, SOURCE_TABLE_BY_JOB[job], awkward, tmp_path
    )
    assert_same_rows(actual_rows, get_expected_rows(awkward, job))


@pytest.mark.parametrize(
    "job",
    [
        "stream_star_waves",
        "stream_tag_trend",
        "stream_story_upsert",
        "stream_established_tags",
    ],
)
def test_long_running_stream_compacts_output_without_using_shared_scratch(
    spark, awkward, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(stored, "BATCHES_PER_MERGE", 2)
    monkeypatch.setitem(FILE_STREAM_OPTIONS, "maxBytesPerTrigger", "1")
    static_tables = {
        name: load(awkward, name) for name in ("stop_tags", "pretrained_vectors")
    }
    folder = write_tables(tmp_path / "data", **static_tables)
    for chunk in range(6):
        append_table_file(
            folder,
            SOURCE_TABLE_BY_JOB[job],
            load(awkward, SOURCE_TABLE_BY_JOB[job])[chunk::6],
        )
    with patch.object(scratch, "shared_folder", side_effect=AssertionError):
        actual_rows = collect_dicts(
            getattr(plans, job)(spark, folder, str(tmp_path / "out"))
        )
    assert_same_rows(actual_rows, get_expected_rows(awkward, job))
    assert list(tmp_path.glob("out/*/v00000000-00000003-*"))


def test_each_new_story_is_published_once(spark, awkward, tmp_path):
    published_rows = run_incrementally(
        spark, "stream_publish_new_stories", "feed_polls", awkward, tmp_path
    )
    payloads = [
        {name: row[name] for name in MESSAGE_SCHEMA.names} for row in published_rows
    ]
    assert_same_rows(payloads, get_expected_rows(awkward, "stream_stories_end_to_end"))
    assert [json.loads(row["value"]) for row in published_rows] == payloads
    assert len({row["polled_id"] for row in published_rows}) == len(published_rows)
    topic_df = spark.read.parquet(f"{tmp_path}/out/topic/batch-*")
    assert collect_sorted_tuples(topic_df) == sorted(
        (row["value"].encode(),) for row in published_rows
    )


def test_story_is_republished_after_deduplication_state_expires(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data", story_items=[(1, '{"id":1}'), (2, '{"id":2}')]
    )
    read_items = partial(read_table, spark, folder, "story_items")
    topic = FolderTopic(f"{tmp_path}/t")
    for hour, story_ids in ((0, [1]), (1, [1]), (50, [2]), (51, [1, 2])):
        append_table_file(
            folder, "feed_polls", [(hour, "new", at(hour * 3600), story_ids)]
        )
        polls_df = stream_table(spark, folder, "feed_polls")
        publish_new_stories(
            polls_df, read_items, topic, str(tmp_path), None, remember="5 hours"
        ).wait()
    published_rows = collect_sorted_tuples(spark.read.parquet(f"{topic.path}/batch-*"))
    assert [json.loads(value)["id"] for (value,) in published_rows] == [1, 1, 2]


def test_stories_are_deduplicated_and_messages_without_id_are_quarantined(
    spark, awkward, tmp_path
):
    landed_rows = run_incrementally(
        spark, "stream_distinct_stories", "story_messages", awkward, tmp_path
    )
    messages = get_expected_rows(awkward, "stream_land_story_messages")
    assert sorted(row["id"] for row in landed_rows) == sorted(
        {row["id"] for row in messages} - {None}
    )
    assert all(row in messages for row in landed_rows)
    quarantined_rows = collect_dicts(
        spark.read.json(f"{tmp_path}/out/quarantine", TABLE_SCHEMAS["story_messages"])
    )
    assert len(quarantined_rows) == sum(row["id"] is None for row in messages)
    raw_messages = load(awkward, "story_messages")
    assert all(row in raw_messages for row in quarantined_rows)


@pytest.mark.parametrize("job", ["stream_tag_trend", "stream_new_to_top"])
def test_restart_recovers_from_failure_between_table_writes(
    spark, awkward, tmp_path, job
):
    original_apply, calls = KeyedTable.apply, []

    def fail_on_second_call(table, changes, batch_id):
        calls.append(batch_id)
        if len(calls) == 2:
            raise OSError("the disk is gone")
        return original_apply(table, changes, batch_id)

    run_job = partial(getattr(plans, job), spark, awkward, str(tmp_path))
    with patch.object(KeyedTable, "apply", fail_on_second_call), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    assert_same_rows(collect_dicts(run_job()), get_expected_rows(awkward, job))


def test_late_star_event_merges_two_sessions(spark, tmp_path):
    def make_stars(*seconds):
        return [("WatchEvent", "o/r", iso_timestamp(second)) for second in seconds]

    folder = write_tables(
        tmp_path / "data", stars=make_stars(0, 0, 0, 0, 0, 7200, 7200)
    )
    run_job = partial(plans.stream_star_waves, spark, folder, str(tmp_path))
    start = at(0).timestamp()
    assert collect_sorted_tuples(run_job()) == [("o/r", start, start, 5)]
    append_table_file(folder, "stars", make_stars(3600))
    assert collect_sorted_tuples(run_job()) == [("o/r", start, start + 7200, 8)]


def test_running_pipeline_reads_items_added_after_startup(spark, tmp_path):
    folder = write_tables(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    polls_df = stream_table(spark, folder, "feed_polls")
    read_items = partial(read_table, spark, folder, "story_items")
    job = publish_and_land(
        polls_df,
        read_items,
        FolderTopic(f"{output_dir}/topic"),
        output_dir,
        "200 milliseconds",
    )
    try:
        for story_id in (1, 2):
            append_table_file(
                folder, "story_items", [(story_id, json.dumps({"id": story_id}))]
            )
            append_table_file(
                folder, "feed_polls", [(story_id, "new", at(story_id), [story_id, 1])]
            )
            deadline = time.monotonic() + 60
            while job.read().count() < story_id and time.monotonic() < deadline:
                time.sleep(0.2)
    finally:
        job.stop()
    assert collect_sorted_tuples(job.read()) == [(1, None, 0, None), (2, None, 0, None)]


def test_end_to_end_pipeline_stops_midway_and_resumes_with_later_polls(spark, tmp_path):
    items = [(story_id, json.dumps({"id": story_id})) for story_id in range(5)]
    folder = write_tables(tmp_path / "data", story_items=items)
    output_dir = tmp_path / "out"
    for polled_ids, expected_count in (([1, 2], 2), ([3, 4], 4), ([], 4)):
        append_table_file(
            folder,
            "feed_polls",
            [(story_id, "new", at(story_id), [story_id, 1]) for story_id in polled_ids],
        )
        result_df = plans.stream_stories_end_to_end(spark, folder, str(output_dir))
        assert collect_sorted_tuples(result_df.select("id")) == [
            (story_id,) for story_id in range(1, expected_count + 1)
        ]
    batch_dirs = sorted(output_dir.glob("topic/batch-*"))[:4]
    assert [spark.read.parquet(str(batch_dir)).count() for batch_dir in batch_dirs] == [
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("name", ["articles", "articles.jsonl"])
def test_streams_read_jsonl_sources(spark, awkward, tmp_path, name):
    for static_table in ("stop_tags", "pretrained_vectors"):
        append_table_file(tmp_path, static_table, load(awkward, static_table))
    (tmp_path / name).mkdir()
    for chunk in range(2):
        lines = map(json.dumps, load(awkward, "articles")[chunk::2])
        (tmp_path / name / f"{chunk}.jsonl").write_text("\n".join(lines))
        result_df = plans.stream_established_tags(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_same_rows(
        collect_dicts(result_df), get_expected_rows(awkward, "stream_established_tags")
    )


def test_state_store_holds_one_row_per_distinct_event(spark, tmp_path):
    folder = write_tables(tmp_path / "data")
    events = [
        (n % 100, "file", "WatchEvent", 1, {"name": "o/r"}, iso_timestamp(0))
        for n in range(20_000)
    ]
    for _ in range(3):
        append_table_file(folder, "archive_events", events)
    with measured_stages(spark) as metrics:
        job = track_daily_repo_stars(
            stream_table(spark, folder, "archive_events"), str(tmp_path), None
        )
        job.wait()
    state_operators = [
        operator
        for query in job.queries
        for operator in query.lastProgress["stateOperators"]
    ]
    assert [operator["numRowsTotal"] for operator in state_operators] == [100]
    assert 0 < metrics["shuffled"] < 1000


def polls_of(keys, turn):
    return [(turn, "new", at(turn), list(keys))]


def pages_of(keys, turn):
    articles = [{"id": key, "tag_list": ["a", str(turn)]} for key in keys]
    return [(turn, n, at(turn), json.dumps(articles[n::100])) for n in range(100)]


def stars_of(keys, turn):
    return [
        ("WatchEvent", f"o/{key % 50}", iso_timestamp(key * 100 + turn)) for key in keys
    ]


@pytest.mark.parametrize(
    "job, rows_of",
    [
        ("stream_new_to_top", polls_of),
        ("stream_tag_trend", pages_of),
        ("stream_star_waves", stars_of),
    ],
)
def test_batch_with_old_and_new_key_avoids_full_history_scan(
    spark, tmp_path, job, rows_of
):
    folder = write_tables(
        tmp_path / "data", **{SOURCE_TABLE_BY_JOB[job]: rows_of(range(400_000), 0)}
    )
    run_job = partial(getattr(plans, job), spark, folder, str(tmp_path))
    run_job()
    append_table_file(folder, SOURCE_TABLE_BY_JOB[job], rows_of([5, 500_000], 1))
    with measured_stages(spark) as metrics:
        run_job()
    assert 0 < metrics["read"] < 100_000


def test_broker_delivery_requires_bootstrap_servers(spark, small):
    with pytest.raises(RuntimeError, match=SERVERS_SETTING):
        plans.broker_topic_delivery(spark, small)


def test_kafka_topic_publishes_without_keys_and_reads_from_earliest_offset(spark):
    """Check only the calls to Spark's Kafka connector; no real broker is used."""
    spark.conf.set(SERVERS_SETTING, "broker.example:9092")
    try:
        topic = get_story_topic(spark, "unused")
    finally:
        spark.conf.unset(SERVERS_SETTING)
    record_df = spark.sql(
        "SELECT X'00' AS key, X'7B7D' AS value, 3 AS partition, 9L AS offset, now() AS timestamp"
    )
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
    }
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        topic.publish(record_df, 0)
    assert mock_save.call_args.kwargs == common_options | {
        "mode": "append",
        "topic": "stories",
    }
    assert mock_save.call_args.args[0]._df.columns == ["value"]
    with patch.object(DataStreamReader, "load", return_value=record_df) as mock_load:
        messages_df = topic.subscribe(spark)
    assert (
        messages_df.schema.simpleString()
        == TABLE_SCHEMAS["story_messages"].simpleString()
    )
    assert mock_load.call_args.kwargs == common_options | {
        "subscribe": "stories",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": 1_000_000,
        "maxOffsetsPerTrigger": 500_000_000,
    }
