"""Test ingestion from raw responses. The malformed JSON is synthetic."""

import gzip
import json
import logging
from datetime import date

import pytest

from tagtide import plans
from tagtide.operators.articles import extract_crawled_articles
from tagtide.operators.audits import profile_schema
from tagtide.operators.stories import decode_messages, listed_stories
from tagtide.operators.tags import build_corpus
from tests.support import at, iso_timestamp, table, collect_sorted_tuples, write_tables


def make_pages_df(spark, *bodies):
    return table(
        spark,
        "article_pages",
        [(1, n, at(0), body) for n, body in enumerate(bodies, 1)],
    )


def make_star_line(repo_name):
    return json.dumps(
        {
            "type": "WatchEvent",
            "repo": {"name": repo_name},
            "created_at": iso_timestamp(0),
        }
    )


@pytest.fixture
def archive(tmp_path):
    (tmp_path / "archive_events").mkdir()

    def write_hourly_file(hour, *lines):
        content = gzip.compress("\n".join(lines).encode())
        (tmp_path / "archive_events" / f"{hour}.json.gz").write_bytes(content)

    return write_hourly_file


def test_crawl_skips_malformed_pages_and_stops_at_first_empty_page(spark):
    pages_df = make_pages_df(
        spark, '[{"id":1},{"id":2}]', '[{"id":9},', '[{"id":2}]', "[ ]", '[{"id":4}]'
    )
    assert collect_sorted_tuples(extract_crawled_articles(pages_df).select("id")) == [
        (1,),
        (2,),
        (2,),
    ]


def test_strict_mode_fails_only_on_malformed_pages_before_crawl_end(spark):
    assert (
        len(
            collect_sorted_tuples(
                extract_crawled_articles(
                    make_pages_df(spark, "[{}]", "[]", "<html>"), strict=True
                )
            )
        )
        == 1
    )
    with pytest.raises(Exception, match="Page 2 of crawl 1 is no JSON array"):
        extract_crawled_articles(
            make_pages_df(spark, "[{}]", "<html>"), strict=True
        ).collect()


def test_type_mismatch_nulls_only_the_affected_field(spark):
    body = '[{"id":"1","title":7,"tag_list":["a",null],"comments_count":3000000000,"url":"u"}]'
    assert collect_sorted_tuples(
        extract_crawled_articles(make_pages_df(spark, body))
    ) == [(None, None, ["a", None], None, None, None, "u")]


def test_objects_are_parsed_independently_of_other_array_elements(spark):
    ids_by_body = {
        '[{"id":1},5,{"id":2,"user":{"a":1,"a":2}}]': [1, 2],
        '[{"id":7.0}]': [None],
        '[{"id":7.0},5,{"id":7e0},{"id":8,"id":9}]': [None, None, 9],
        '["{\\"id\\":3}",[{"id":4}],null,true,{"id":5}]': [5],
        '[{"id":1}],[{"id":2}]]': [],
    }
    for body, expected_ids in ids_by_body.items():
        assert collect_sorted_tuples(
            extract_crawled_articles(make_pages_df(spark, body)).select("id")
        ) == [(n,) for n in expected_ids]


def test_message_must_be_exactly_one_json_object(spark):
    payloads = [
        '{"id":1},{"id":2}]',
        '{"id":1},null]',
        '{"id":1}]',
        '{"id":1},{"id":2}',
        '{"id":1} x',
    ]
    messages_df = table(
        spark,
        "story_messages",
        [(0, 0, at(0), payload.encode()) for payload in payloads],
    )
    assert (
        collect_sorted_tuples(decode_messages(messages_df).select("id"))
        == [(None,)] * 5
    )


def test_defaults_apply_to_missing_keys_but_not_explicit_nulls(spark):
    payloads = [
        '{"id":1}',
        '{"id":2,"score":null,"url":null}',
        "null",
        "{}",
        '{"id":0,"id":5}',
    ]
    items_df = table(spark, "story_items", enumerate(payloads))
    polls_df = table(
        spark, "feed_polls", [(1, "best", at(0), [0, 0, 1, 2, 3, 4, None, 99])]
    )
    assert collect_sorted_tuples(listed_stories(polls_df, items_df)) == [
        (None, None, 0, 0, None, ""),
        (1, None, 0, 0, None, ""),
        (2, None, None, 0, None, None),
        (5, None, 0, 0, None, ""),
    ]


def test_schema_profile_uses_last_duplicate_key_and_ignores_nested_keys(spark):
    large_payload = json.dumps({"b": '"\\' * 200_000})
    payloads = [
        '{"a":1,"b":{"c":1,"c":2},"a":"true"}',
        "{}",
        '{"a":null}',
        large_payload,
        "[]",
    ]
    assert collect_sorted_tuples(
        profile_schema(table(spark, "story_items", enumerate(payloads)))
    ) == [
        ("a", "null", 1, 0.25),
        ("a", "string", 1, 0.25),
        ("b", "object", 1, 0.25),
        ("b", "string", 1, 0.25),
    ]


def test_tag_cleaning_preserves_order_case_and_duplicates(spark):
    tag_lists = [
        ["rust"],
        ["News", "rust"],
        ["go", "go"],
        ["Wasm", None, "news", " news"],
        [],
        None,
    ]
    articles_df = table(
        spark, "articles", [(n, None, tags) for n, tags in enumerate(tag_lists)]
    )
    corpus_df = build_corpus(articles_df, table(spark, "stop_tags", [("NEWS",)]))
    assert collect_sorted_tuples(corpus_df.select("id", "clean_tags")) == [
        (2, ["go", "go"]),
        (3, ["Wasm", " news"]),
    ]


def test_snapshot_is_written_idempotently_as_utf8_json_lines_with_nulls(
    spark, tmp_path, caplog
):
    folder = write_tables(
        tmp_path / "data", article_pages=[(1, 1, at(0), '[{"title":"é😀"}]')]
    )
    with caplog.at_level(logging.INFO, "tagtide"):
        plans.collect_articles(spark, folder, str(tmp_path))
    assert "Kept 1 articles" in caplog.text
    (part_file,) = tmp_path.glob("articles/part-*.json")
    assert part_file.read_text(encoding="utf-8") == (
        '{"id":null,"title":"é😀","tags":null,"reactions":null,"comments":null,'
        '"published_at":null,"url":null}\n'
    )
    assert plans.collect_articles(spark, folder, str(tmp_path)).count() == 1


def test_only_hourly_files_in_range_are_opened(spark, tmp_path, archive):
    archive("2024-01-07-0", make_star_line("first"), '{"type":"PushEvent"}')
    archive("2024-01-09-23", make_star_line("last"), make_star_line("last"))
    for excluded_hour in (
        "2024-01-06-23",
        "2024-01-10-0",
        "2024-01-08-01",
        "2024-02-31-0",
    ):
        (tmp_path / "archive_events" / f"{excluded_hour}.json.gz").write_text(
            "not even gzip"
        )
    for as_of in (date(2024, 1, 10), None):
        stars_df = plans.collect_stars(spark, str(tmp_path), as_of=as_of, strict=True)
        assert collect_sorted_tuples(stars_df.select("repo")) == [
            ("first",),
            ("last",),
            ("last",),
        ]
    assert not collect_sorted_tuples(
        plans.collect_stars(spark, str(tmp_path), as_of=date(2023, 1, 1))
    )


@pytest.mark.parametrize(
    "broken", [make_star_line("cut")[:-30], '{"type":"PushEvent","repo":{', "x"]
)
def test_malformed_archive_line_is_skipped_unless_strict(
    spark, tmp_path, archive, broken
):
    archive("2024-01-07-0", broken, make_star_line("whole"))
    stars_df = plans.collect_stars(spark, str(tmp_path), as_of=date(2024, 1, 8))
    assert collect_sorted_tuples(stars_df.select("repo")) == [("whole",)]
    with pytest.raises(Exception, match="Broken line in 2024-01-07-0.json.gz"):
        plans.collect_stars(spark, str(tmp_path), as_of=date(2024, 1, 8), strict=True)


def test_hourly_files_can_be_read_as_a_stream(spark, tmp_path, archive):
    def make_event_line(event_id):
        return json.dumps(json.loads(make_star_line("o/r")) | {"event_id": event_id})

    for hour, expected_stars in enumerate((2, 3)):
        archive(f"2024-06-24-{hour}", make_event_line(hour), make_event_line(hour + 1))
        counts_df = plans.stream_repo_stars(spark, str(tmp_path), str(tmp_path / "out"))
        assert collect_sorted_tuples(counts_df) == [
            (date(2024, 6, 24), "o/r", expected_stars)
        ]
