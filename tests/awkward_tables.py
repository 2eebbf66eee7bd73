"""Small edge-case tables with ties, duplicates, nulls, extreme values and malformed JSON.

All data is synthetic, and the corrupted text is intentional.
"""

import json
import random

from tests.support import at, iso_timestamp

SECONDS_PER_DAY = 86_400
EPOCH = int(at(0).timestamp())

TAGS = [
    "react",
    "React",
    "docker",
    "python",
    "aws",
    "go",
    "c++",
    "",
    " news",
    "é",
    "￮",
    "😀",
]
TAGS += [f"t{number}" for number in range(120)]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T10:00:00Z",
    "2024-06-24T24:00:00Z",
    "2024-06-24T10:00:60Z",
    "2024-6-24T10:00:00Z",
    "2024-06-24T10:00:00Z\n",
    "2024-06-24 10:00:00",
    "2024-06-24T10:00:00+01:00",
]
TITLES = [
    None,
    "",
    "?!",
    "React, react and REACT",
    "c++ or Go?",
    'A "quoted"\nline \\ with 😀 and É',
    "reactive t1_t2 t33x",
    "docker/python",
]
URLS = [
    None,
    "",
    "/",
    "?x",
    "https://",
    "https://www./x",
    "blog.example/a",
    "https://blog.example/a",
    "https://blog.example/a//?ref=1",
    "https://blog.example/a#top?x",
    "https://blog.example/A",
    "https://blog.example/b",
    "HTTP://WWW.Blog.Example:8080/c",
    "https://www.www.other.example",
    "https://code.example/o/react",
    "https://code.example/o/react/issues?q=1",
    "https://code.example/o/go#readme",
    "https://code.example/o/",
    "https://codeXexample/o/react",
]
REPOS = ["o/react"] * 6 + [
    "o/go",
    "O/GO",
    "react/x",
    "a/b/docker",
    "python",
    "",
    "/",
    None,
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"id":1}]',
    '{"id":1',
    "{'id':1}",
]
INVALID_JSON_OBJECTS += [
    '{"id":1} trailing',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1}]',
]
INVALID_INTEGERS = [None, "7", "many", 1.5, True, [1], {"score": 3}, 2**70]
DEGENERATE_ARTICLES = [
    (900, "long but hollow", [tag] * 40) for tag in (None, "news", "alone")
]
INVALID_UTF8 = [b"\x80\x81", b'{"id":1,"title":"\xff"}']
NON_STRING_VALUES = [None, 5, False, ["a"], {"a": 1}]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    return {
        "articles": _add_duplicates(rng, [_random_article(rng) for _ in range(500)])
        + DEGENERATE_ARTICLES,
        "article_pages": _random_pages(rng),
        "stories": _add_duplicates(rng, [_random_story(rng) for _ in range(200)]),
        "story_items": [
            (story_id, _random_payload(rng, story_id))
            for story_id in range(150)
            if story_id % 11
        ],
        "feed_polls": [_random_poll(rng, poll_id) for poll_id in range(40)],
        "story_messages": _random_messages(rng),
        "stars": _add_duplicates(rng, [_random_star(rng) for _ in range(900)]),
        "archive_events": _add_duplicates(
            rng, [_random_event(rng) for _ in range(1200)]
        ),
        "pretrained_vectors": _random_vectors(rng),
        "stop_tags": [("News",), ("news",), ("help",)],
    }


def _maybe_replace(rng, value, replacements, rate=0.15):
    return rng.choice(replacements) if rng.random() < rate else value


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30


def _random_tags(rng):
    length = _maybe_replace(rng, rng.randint(0, 5), [12, 45], 0.02)
    tags = rng.choices(TAGS, [1 / (rank + 3) for rank in range(len(TAGS))], k=length)
    return _maybe_replace(
        rng,
        [_maybe_replace(rng, t, [None, "NEWS", "help"]) for t in tags],
        [None],
        0.03,
    )


def _random_count(rng):
    return _maybe_replace(rng, rng.randint(0, 5), [None, -3, 2**31 - 1, -(2**31)])


def _random_article(rng):
    published_at = _maybe_replace(
        rng,
        iso_timestamp(-rng.randrange(100) * SECONDS_PER_DAY - rng.choice([0, 1])),
        INVALID_TIMESTAMPS,
    )
    title, url = rng.choice(TITLES), rng.choice(URLS)
    return (
        rng.randrange(300),
        title,
        _random_tags(rng),
        _random_count(rng),
        _random_count(rng),
        published_at,
        url,
    )


def _random_object(rng, int_fields, string_fields):
    fields = {
        key: _maybe_replace(rng, value, INVALID_INTEGERS)
        for key, value in int_fields.items()
    }
    fields |= {
        key: _maybe_replace(rng, value, NON_STRING_VALUES)
        for key, value in string_fields.items()
    }
    return {key: value for key, value in fields.items() if rng.random() > 0.1}


def _random_listed_article(rng):
    article_id, title, tags, reactions, comments, published_at, url = _random_article(
        rng
    )
    int_fields = {
        "id": article_id + 200,
        "positive_reactions_count": _maybe_replace(rng, reactions, [2**31]),
        "comments_count": comments,
    }
    article = _random_object(
        rng, int_fields, {"title": title, "published_at": published_at, "url": url}
    )
    article |= {
        "tag_list": _maybe_replace(rng, tags, ["go, aws", ["go", 1], [["go"]]]),
        "user": {"id": 0},
    }
    return _maybe_replace(rng, article, [{}, None, 3, '{"id": 1}', [{"id": 1}]], 0.05)


def _random_pages(rng):
    invalid_bodies = [
        None,
        "",
        "null",
        "<html>",
        '{"error":"slow down"}',
        '[{"id":1},{"id',
        "[] x",
        "[1]",
    ]
    pages = []
    for crawl in range(8):
        for page in rng.sample(range(-1, 24), 20):
            body = json.dumps(
                [_random_listed_article(rng) for _ in range(6)], ensure_ascii=crawl % 2
            )
            body = _maybe_replace(
                rng, _maybe_replace(rng, body, invalid_bodies), ["[]", " [\n] "], 0.05
            )
            pages.append((crawl, page, at(rng.randrange(3)), body))
    return pages


def _random_seconds(rng, days):
    return rng.randrange(days * 24) * 3600 + rng.choice([0, 0, 1, 3599])


def _random_story(rng):
    time = _maybe_replace(
        rng, EPOCH + _random_seconds(rng, 12), [None, -1, 0, 2**63 - 1, -(2**63)]
    )
    story_id = _maybe_replace(rng, rng.randrange(100), [None])
    return (
        story_id,
        rng.choice(TITLES),
        _random_count(rng),
        _random_count(rng),
        time,
        rng.choice(URLS),
    )


def _random_payload(rng, story_id):
    int_fields = {
        "id": _maybe_replace(rng, story_id, [0, -4]),
        "score": _maybe_replace(rng, rng.randrange(4), [2**40]),
        "descendants": rng.randrange(4),
        "time": _maybe_replace(
            rng, EPOCH + _random_seconds(rng, 3), [-5, 0, 2**62], 0.03
        ),
    }
    item = _random_object(
        rng, int_fields, {"title": rng.choice(TITLES), "url": rng.choice(URLS)}
    )
    item |= _maybe_replace(
        rng, {}, [{"deleted": True}, {"deleted": "true"}, {"Score": 9, "": []}], 0.3
    )
    return _maybe_replace(
        rng, json.dumps(item), [*INVALID_JSON_OBJECTS, "{}", " { } "], 0.25
    )


def _random_poll(rng, poll_id):
    ids = [
        _maybe_replace(rng, rng.randrange(170), [None, 1])
        for _ in range(rng.choice([0, 3, 50]))
    ]
    feed = rng.choice(["top", "top", "new", "new", "best", "New", "ask"])
    return (
        poll_id,
        feed,
        at(rng.randrange(6) * SECONDS_PER_DAY // 2),
        _maybe_replace(rng, ids, [None], 0.05),
    )


def _random_messages(rng):
    messages = []
    for i in range(300):
        payload = _random_payload(rng, rng.randrange(190))
        value = _maybe_replace(rng, payload and payload.encode(), INVALID_UTF8, 0.03)
        messages.append((i % 3, i**4, at(rng.randrange(4)), value))
    return messages


def _random_star(rng):
    seconds = _maybe_replace(rng, _random_seconds(rng, 12), [9 * SECONDS_PER_DAY], 0.2)
    created_at = _maybe_replace(rng, iso_timestamp(seconds), INVALID_TIMESTAMPS)
    return (
        _maybe_replace(rng, "WatchEvent", ["watchevent"]),
        rng.choice(REPOS),
        created_at,
    )


def _random_event(rng):
    seconds = 8 * SECONDS_PER_DAY + _random_seconds(rng, 6) // 7200 * 7200 + 5 * 3600
    file_name = f"{at(seconds).date()}-{at(seconds).hour}.json.gz"
    invalid_file_names = [
        "2024-09-31-1.json.gz",
        "2024-08-01-01.json.gz",
        "2024-08-01-24.json.gz",
        "x",
    ]
    repo = _maybe_replace(rng, f"r/{rng.randrange(25)}", REPOS, 0.4)
    return (
        rng.randrange(900),
        _maybe_replace(rng, file_name, invalid_file_names, 0.05),
        _maybe_replace(rng, "WatchEvent", ["PushEvent", "watchevent"], 0.4),
        _maybe_replace(rng, rng.randrange(120), [None, 0, 1, 2], 0.4),
        _maybe_replace(rng, {"name": repo}, [None], 0.03),
        _maybe_replace(
            rng,
            iso_timestamp(seconds + rng.choice([0, 3599, 3600, -1])),
            INVALID_TIMESTAMPS,
        ),
    )


def _random_vectors(rng):
    base_vector = [rng.gauss(0, 1) for _ in range(50)]
    edge_case_vectors = [
        base_vector,
        base_vector,
        [3 * x for x in base_vector],
        [0.0] * 50,
    ]
    invalid_vectors = [None, [], [1.0] * 49, [1.0] * 51]
    invalid_vectors += [
        [value, *base_vector[1:]] for value in (None, float("nan"), float("inf"))
    ]
    vectors = []
    for tag in TAGS[:4] + TAGS[5:] + ["unused"]:
        vector = _maybe_replace(
            rng, [rng.gauss(0, 2) for _ in range(50)], edge_case_vectors, 0.3
        )
        vectors.append((tag, _maybe_replace(rng, vector, invalid_vectors, 0.1)))
    return vectors
