"""Test each job's boundary cases against hand-computed results. All rows are synthetic."""

import json
from datetime import date

import pytest
from pytest import approx

from tagtide import plans
from tests.support import at, iso_timestamp, collect_sorted_tuples, write_tables

HOUR, DAY = 3600, 86_400
MONDAY = date(2024, 6, 24)
EPOCH = int(at(0).timestamp())


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job, **tables):
        return collect_sorted_tuples(
            job(spark, write_tables(tmp_path_factory.mktemp("case"), **tables))
        )

    return run_job


def article(tags, second=0, **fields):
    tags = tags.split() if isinstance(tags, str) else tags
    return {"id": 1, "tags": tags, "published_at": iso_timestamp(second)} | fields


def make_star(repo, second):
    return "WatchEvent", repo, iso_timestamp(second)


def event(
    event_id, hour, event_type="WatchEvent", actor=1, repo="o/r", time=iso_timestamp(0)
):
    return event_id, f"{hour}.json.gz", event_type, actor, {"name": repo}, time


def make_page(page_number, *entries, crawl=1, second=0):
    return crawl, page_number, at(second), json.dumps(entries)


def make_message(offset, partition=0, second=0, **fields):
    return partition, offset, at(second), json.dumps(fields).encode()


def vectors(**leading_components):
    return [
        (tag, [*map(float, values), *[0.0] * 48])
        for tag, values in leading_components.items()
    ]


def test_top_stories_sorts_nulls_last_and_keeps_duplicates(spark, tmp_path):
    stories = [
        (None, "no id", 5),
        (2, None, 5),
        (2, "b", 5),
        (1, "z", 5),
        (0, "unscored", None),
    ]
    stories += [(9, "again", 7)] * 15 + [(3, "negative", -1)]
    assert plans.top_stories(
        spark, write_tables(tmp_path, stories=stories)
    ).collect() == [
        *[("again", 7)] * 15,
        *[("z", 5), ("b", 5), (None, 5), ("no id", 5), ("negative", -1)],
    ]


def test_source_leaderboards(run):
    pages = [
        make_page(1, {"tag_list": ["news", None, "go", "go"]}),
        make_page(21, {"tag_list": ["x"]}),
    ]
    events = [
        event(1, hour) for hour in ("2024-06-21-0", "2024-06-20-23", "2024-06-24-0")
    ]
    assert run(
        plans.source_leaderboards,
        article_pages=pages,
        feed_polls=[(1, "best", at(0), [1, 2, 3])],
        story_items=[
            (1, '{"title":"absent"}'),
            (2, '{"title":"text","score":"9"}'),
            (3, "null"),
        ],
        archive_events=events,
    ) == [
        ("repos", 1, "o/r", 1),
        *[("stories", 1, "absent", 0), ("stories", 2, "text", None)],
        *[("tags", 1, "go", 2), ("tags", 2, "news", 1), ("tags", 3, None, 1)],
    ]


def test_merge_story_feeds(run):
    polls = [
        (1, "top", at(5), [None, 7, 7, 8]),
        (2, "new", at(1), [8]),
        (3, "Top", at(0), [8]),
    ]
    polls += [(4, "best", at(9), [9]), (5, "top", at(0), None)]
    assert run(plans.merge_story_feeds, feed_polls=polls) == [
        (7, 1, 0, 0, 2, at(5), at(5)),
        (8, 1, 1, 0, 4, at(1), at(5)),
        (9, 0, 0, 1, None, at(9), at(9)),
    ]


def test_ingest_audit_and_crawl_coverage(run):
    pages = [
        make_page(0, {}),
        make_page(1, {}, {}),
        (1, 2, at(0), "["),
        make_page(4),
        (1, 5, at(0), None),
    ]
    pages += [make_page(20, {}, crawl=2), make_page(21, crawl=2)]
    hours = [
        "2024-06-21-0",
        "2024-06-23-23",
        "2024-06-20-23",
        "2024-06-24-0",
        "2024-06-22-01",
    ]
    assert run(
        plans.ingest_audit,
        article_pages=pages,
        feed_polls=[(1, "new", at(0), [1, 1, 2, 3, None])],
        story_items=[(1, "{}"), (2, "[]"), (4, "{}")],
        archive_events=[event(1, hour) for hour in hours]
        + [event(2, hours[0], "watchevent")],
    ) == [
        *[
            ("events", "kept", 2),
            ("events", "other_type", 1),
            ("events", "out_of_range", 3),
        ],
        *[("pages", "broken", 1), ("pages", "kept", 2), ("pages", "past_end", 4)],
        *[
            ("stories", "kept", 1),
            ("stories", "no_item", 1),
            ("stories", "no_object", 1),
        ],
    ]
    coverage = run(plans.crawl_page_coverage, article_pages=pages)
    assert coverage == [(1, True, 3, 1, 1, 2), (2, False, 20, 19, 0, 1)]


def test_archive_hour_coverage(run):
    times = [
        iso_timestamp(HOUR - 1),
        iso_timestamp(HOUR),
        iso_timestamp(2 * HOUR - 1),
        iso_timestamp(2 * HOUR),
    ]
    times += [None, "2024-06-31T01:00:00Z"]
    events = [event(1, "2024-06-24-1", time=time) for time in times]
    events += [
        event(2, "2024-06-23-23", "PushEvent", time=iso_timestamp(-1)),
        event(3, "2024-06-24-24"),
    ]
    assert run(plans.archive_hour_coverage, archive_events=events) == [
        (date(2024, 6, 23), 23, True, 1, 0, 0, 0),
        (MONDAY, 0, False, 0, 0, 0, 0),
        (MONDAY, 1, True, 6, 6, 2, 2),
    ]


def test_weeks_start_at_midnight_on_monday(run):
    articles = [article("a a b", -1), article("c a", 0), article("b a", 14 * DAY)]
    assert run(plans.weekly_tag_trend, articles=articles) == [
        *[
            (date(2024, 6, 17), "a", 2, 1, 2 / 3, 0),
            (date(2024, 6, 17), "b", 1, 2, 1 / 3, 0),
        ],
        *[(MONDAY, "a", 1, 1, 0.5, 2), (MONDAY, "c", 1, 2, 0.5, 0)],
        *[(date(2024, 7, 8), "a", 1, 1, 0.5, 0), (date(2024, 7, 8), "b", 1, 2, 0.5, 0)],
    ]


def test_rising_tags_and_pairs_compare_two_28_day_windows(run):
    seconds = [DAY - 1, -27 * DAY, -27 * DAY - 1, -55 * DAY, -55 * DAY, -55 * DAY - 1]
    articles = [article("b a a", second) for second in seconds] + [article("c d")] * 4
    first_seen = date(2024, 4, 29)
    rising_tags = run(plans.rising_tags, articles=articles)
    assert rising_tags == [
        ("a", 4, 6, 5 / 7, first_seen),
        ("b", 2, 3, 3 / 4, first_seen),
    ]
    assert run(plans.rising_tag_pairs, articles=articles) == [("a", "b", 2, 3, 3 / 4)]


def test_tag_engagement_and_top_articles_per_tag(run):
    reactions = {1: None, 2: 10, 3: -1, 4: 2, 5: 1}
    articles = [article("a a", id=n, reactions=value) for n, value in reactions.items()]
    articles += [article("b b", id=n, comments=3) for n in (7, 6, 6)]
    engagement = run(plans.tag_engagement, articles=articles)
    assert engagement == [("a", 5, 12, 0, 3.0, 1.5), ("b", 3, 0, 9, None, None)]
    assert run(plans.top_articles_per_tag, articles=articles) == [
        *[("a", rank, n, reactions[n]) for rank, n in enumerate([2, 4, 5, 3, 1], 1)],
        *[("b", 1, 6, None), ("b", 2, 7, None)],
    ]


def test_star_burst_requires_seven_days_of_history_and_triple_the_trailing_mean(run):
    stars = (
        [make_star("even", 0)] * 14
        + [make_star("short", 0)] * 15
        + [make_star("early", 7 * DAY - 1)] * 9
    )
    stars += [make_star(repo, 7 * DAY) for repo in ("even", "short")] * 6 + [
        make_star("few", 7 * DAY)
    ] * 4
    stars += [make_star("again", 0)] * 99 + [make_star("again", 8 * DAY)] * 5
    bursts = run(plans.repo_star_bursts, stars=stars)
    assert bursts == [
        ("again", date(2024, 7, 2), 5, 0),
        ("even", date(2024, 7, 1), 6, 14),
    ]


def test_daily_top_repos(run):
    stars = [
        make_star("b", -1),
        make_star("a", -1),
        make_star("b", 0),
        make_star("a", DAY),
        make_star(None, 0),
    ]
    assert run(plans.daily_top_repos, stars=stars) == [
        *[(date(2024, 6, 23), "a", 1, 1, None), (date(2024, 6, 23), "b", 1, 2, None)],
        *[(MONDAY, "b", 1, 1, 2), (date(2024, 6, 25), "a", 1, 1, None)],
    ]


def test_star_lift_compares_24_hours_before_and_after_story(run):
    stories = [{"id": 1, "time": EPOCH, "url": "https://code.example/o/r/issues?x"}] * 2
    stories += [{"id": 2, "time": EPOCH, "url": "https://code.example/O/r#x"}]
    stars = [
        make_star("o/r", second) for second in (-DAY - 1, -DAY, -1, 0, 0, DAY - 1, DAY)
    ]
    lift = run(plans.story_repo_star_lift, stories=stories, stars=stars)
    assert lift == [(1, "o/r", EPOCH, 2, 3, 1), (2, "O/r", EPOCH, 0, 0, 0)]


def test_tag_family_edges_require_min_cooccurrence_count_and_ratio(run):
    tag_lists = ["a b", "b c", "x y"] * 2 + ["a a"] * 16 + ["x x"] * 19 + ["p q"]
    assert run(plans.tag_families, articles=[article(tags) for tags in tag_lists]) == [
        *[(tag, "a", 3) for tag in "abc"],
        *[(tag, tag, 1) for tag in "pqxy"],
    ]


def test_cooccurrence_counts_each_pair_once_per_row(run):
    articles = [article(tags) for tags in ("b a a", "a b", "a c", "d d", "a")]
    pairs = run(plans.tag_cooccurrence, articles=articles)
    assert pairs == [("a", "b", 2, 2 / 3, 4 / 3), ("a", "c", 1, 1 / 3, 4 / 3)]
    assert run(plans.cooccurrence_recommendations, articles=articles) == [
        *[("a", 1, "b", 2, 2 / 3), ("a", 2, "c", 1, 1 / 3)],
        *[("b", 1, "a", 2, 2 / 3), ("c", 1, "a", 1, 1 / 3)],
    ]


def test_stop_tags_and_spelling_variants(run):
    tag_lists = [
        ["News", "a"],
        ["news", "a"],
        ["news", "b"],
        ["news", "c"],
        ["news", None],
    ]
    tag_lists.append([" a", "A"])
    tables = {
        "articles": [article(tags) for tags in tag_lists],
        "stop_tags": [("NEWS",)],
    }
    assert run(plans.stop_tag_candidates, **tables) == [
        ("news", 5, 3, approx(1.5), True)
    ]
    variants = run(plans.tag_spelling_variants, **tables)
    assert variants == [(" a", 1, "a", 2), ("A", 1, "a", 2), ("News", 1, "news", 4)]
    assert run(plans.tag_trend, **tables) == [(" a", 1, 1), ("A", 1, 2)]
    assert run(plans.tag_counts_raw_and_clean, **tables) == [
        *[
            (" a", 1, 1, False),
            ("A", 1, 1, False),
            ("News", 1, 0, True),
            ("a", 2, 0, False),
        ],
        *[("b", 1, 0, False), ("c", 1, 0, False), ("news", 4, 0, True)],
    ]


def test_tag_edits_compare_first_and_last_versions(run):
    versions = {30: ["b", "c", "c"], 10: ["a", "b"], 20: ["z"], 40: None}
    pages = [
        make_page(1, {"id": 1, "tag_list": versions[n]}, crawl=n, second=n)
        for n in versions
    ]
    assert run(plans.article_tag_edits, article_pages=pages) == [
        ("a", 0, 1),
        ("c", 1, 0),
    ]


def test_stories_are_aggregated_by_normalized_url_and_site(run):
    url = "https://www.a.example/p"
    stories = [(1, "", 3, 1, 100, f"{url}/?x"), (2, "", 9, None, 200, f"{url}#y")] * 2
    stories += [
        (None, "", 50, 0, 1, url),
        (3, "", None, 0, 1, "HTTP://WWW.A.example:80/p"),
    ]
    tables = {
        "stories": stories,
        "articles": [article("", url=url), article("", reactions=4)],
    }
    assert run(plans.story_reposts, **tables) == [(url, 2, 100, 200, 3, 9)]
    assert run(plans.articles_shared_as_stories, **tables) == [(1, 2, 9, 100, 4)]
    assert run(plans.story_site_leaderboard, **tables) == [("a.example", 1, 6, 74, 2)]


def test_cross_source_trend_counts_whole_words_once_per_row(run):
    assert run(
        plans.cross_source_tag_trend,
        articles=[article("go c++")],
        stories=[(1, "Go, GO!"), (2, "Going c++"), (3, None)],
        stars=[make_star("go/tools", 0), make_star("go", 0)],
    ) == [("c++", 1, 0, 0, approx(1 / 6)), ("go", 1, 1, 0, approx(0.5))]


def test_repo_activity_profile(run):
    events = [
        event(1, "x"),
        event(1, "x"),
        event(2, "x", actor=None),
        event(3, "x", "Push", 2),
    ]
    events += [event(4, "x", "Push", None, ""), event(5, "x", repo=None)]
    profile = run(plans.repo_activity_profile, archive_events=events)
    assert profile == [("", 1, 0, 0, 0), ("o/r", 3, 2, 3, 1)]


def test_lag_equal_to_allowed_lateness_is_not_late(run):
    times = [10_000, 9940, None, 9939, 10_000, 6399]
    messages = [make_message(offset, time=time) for offset, time in enumerate(times)]
    late_counts = {0: 3, 60: 2, HOUR: 1, DAY: 0}
    audit = run(plans.late_message_audit, story_messages=messages)
    assert audit == [
        (0, allowed_lateness, 5, count, 3601)
        for allowed_lateness, count in late_counts.items()
    ]


def test_message_coverage_audit(run):
    assert run(
        plans.message_coverage_audit,
        feed_polls=[
            (1, "new", at(0), [1, 2, 3, *[None] * 26, 4, 5]),
            (2, "top", at(0), [6]),
        ],
        story_items=[(3, "null"), (4, "{}"), (5, "{}")],
        story_messages=[
            make_message(offset, id=n) for offset, n in enumerate([1, 1, 2, 6, "7"])
        ],
    ) == [
        *[(1, 2, 1, "repeated"), (2, 1, 2, "delivered"), (3, 0, 3, "no_item")],
        *[(4, 0, 30, "lost"), (5, 0, 31, "below_cut"), (6, 1, None, "unlisted")],
    ]


def test_neighbors_and_recommendations_from_four_vectors(run):
    tables = {
        "articles": [
            article("a b", id=1),
            article("a unknown", id=2),
            article("c a", id=3),
        ],
        "pretrained_vectors": vectors(a=(2, 0), b=(3, 4), c=(0, 0), rare=(-1, 0)),
    }
    assert [
        row for row in run(plans.all_tag_neighbors, **tables) if row[0] in "ac"
    ] == [
        *[
            ("a", 1, "b", approx(0.6), True),
            ("a", 2, "c", 0, True),
            ("a", 3, "rare", -1, True),
        ],
        *[("c", 1, "a", 0, True), ("c", 2, "b", 0, True), ("c", 3, "rare", 0, True)],
    ]
    components = run(plans.popular_unit_vectors, **tables)
    assert len(components) == 150
    nonzero_components = [row for row in components if row[3]]
    assert nonzero_components == [
        ("a", 1, 1, 1.0),
        ("b", 2, 1, approx(0.6)),
        ("b", 2, 2, approx(0.8)),
    ]
    assert run(plans.recommendation_lookup, **tables) == [
        *[("a", 1, ["b", "c"], 0.6), ("b", 2, ["a", "c"], 0.6)],
        ("c", 3, ["a", "b"], 0.0),
    ]
    hit_rates = run(plans.recommendation_hit_rate, **tables)
    assert hit_rates == [
        ("a", 2, 3, 2, 2 / 3, 3),
        ("b", 2, 1, 1, 1.0, 1),
        ("c", 2, 1, 1, 1.0, 1),
    ]
    suggestions = run(plans.suggest_article_tags, **tables)
    assert suggestions == [
        (1, 2, "c", 0.0),
        (2, 1, "b", approx(0.6)),
        (3, 2, "b", approx(0.6)),
    ]


def test_new_to_top_matches_within_24_hours_inclusive(run):
    polls = [
        (1, "new", at(0), [1, 2, 3]),
        (2, "top", at(-1), [1, 3]),
        (3, "top", at(DAY), [1]),
    ]
    polls += [
        (4, "top", at(DAY + 1), [2]),
        (5, "new", at(9), [2]),
        (6, "top", at(0), [3]),
    ]
    matches = run(plans.stream_new_to_top, feed_polls=polls)
    assert matches == [(1, at(0), at(DAY)), (2, at(0), None), (3, at(0), at(0))]


def test_streaming_story_stats_upsert_and_tag_mentions(run):
    tables = {
        "articles": [article("go rust")],
        "story_messages": [
            make_message(0, second=5, id=1, title="Go go", time=6 * HOUR - 1),
            make_message(1, second=4, id=1, score=8, time=5 * HOUR),
            make_message(2, id=2, title="go", time=6 * HOUR),
            make_message(3, title="go", time=-1),
        ],
    }
    stats = run(plans.stream_hourly_story_stats, **tables)
    assert stats == [(5 * HOUR, 2, 1, 8), (6 * HOUR, 1, 1, None)]
    assert run(plans.stream_story_upsert, **tables) == [
        (1, "Go go", None, 6 * HOUR - 1, at(5), 2),
        (2, "go", None, 6 * HOUR, at(0), 1),
    ]
    expected_mentions = {-18: 1, -12: 2, -6: 2, 0: 2, 6: 1}
    windows = run(plans.stream_tag_mentions, **tables)
    assert windows == [
        (hour * HOUR, "go", count) for hour, count in expected_mentions.items()
    ]


def test_related_articles_share_at_least_two_tags(run):
    article_tags = [
        (1, "a b"),
        (1, "c b"),
        (2, "b a c c"),
        (3, "a b"),
        (4, "a z"),
        (5, "b c d e f g h i"),
    ]
    assert run(
        plans.related_articles,
        articles=[article(tags, id=n) for n, tags in article_tags],
    ) == [
        *[(1, 1, 2, 3, 1.0), (1, 2, 3, 2, 2 / 3), (1, 3, 5, 2, 2 / 9)],
        *[(2, 1, 1, 3, 1.0), (2, 2, 3, 2, 2 / 3), (2, 3, 5, 2, 2 / 9)],
        *[
            (3, 1, 1, 2, 2 / 3),
            (3, 2, 2, 2, 2 / 3),
            (5, 1, 1, 2, 2 / 9),
            (5, 2, 2, 2, 2 / 9),
        ],
    ]


def test_tag_is_established_on_fifth_occurrence(run):
    articles = [
        article("a a b", 3),
        article("a b", 9),
        article("a a b", 1),
        article("a b", 7),
    ]
    articles += [article("b c", published_at="soon"), article("c c c c c", 2)]
    pretrained_vectors = vectors(c=(0, 0))
    actual = run(
        plans.stream_established_tags,
        articles=articles,
        pretrained_vectors=pretrained_vectors,
    )
    assert actual == [("a", 6, at(1), at(7), False), ("c", 5, at(2), at(2), True)]


def test_publish_snapshots_counts_duplicate_rows(run):
    page_entries = [
        {"id": 1, "tag_list": ["a", "b"]},
        {"id": 2, "tag_list": ["b", "a"]},
    ]
    assert run(
        plans.publish_snapshots,
        articles=[(1, None, ["a", "b"])] * 3 + [(2, None, ["a", "b"])],
        article_pages=[make_page(1, *page_entries)],
        stars=[make_star("o/r", 0)],
    ) == [
        ("articles", 4, 2, 1, 3, 1),
        ("stars", 1, 0, 0, 1, 0),
        ("stories", 0, 0, 0, 0, 0),
    ]
