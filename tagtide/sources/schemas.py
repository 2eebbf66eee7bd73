"""Schemas for all input and stored records. All fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Stored snapshots.
ARTICLE_SCHEMA = _build_struct(
    id=_LONG,
    title=_TEXT,
    tags=ArrayType(_TEXT),
    reactions=_INT,
    comments=_INT,
    published_at=_TEXT,
    url=_TEXT,
)
STORY_SCHEMA = _build_struct(
    id=_LONG, title=_TEXT, score=_INT, comments=_INT, time=_LONG, url=_TEXT
)
STAR_SCHEMA = _build_struct(type=_TEXT, repo=_TEXT, created_at=_TEXT)

# JSON payloads in responses and messages.
LISTED_ARTICLE_SCHEMA = _build_struct(
    id=_LONG,
    title=_TEXT,
    tag_list=ArrayType(_TEXT),
    positive_reactions_count=_INT,
    comments_count=_INT,
    published_at=_TEXT,
    url=_TEXT,
)
ITEM_SCHEMA = _build_struct(
    id=_LONG,
    title=_TEXT,
    score=_INT,
    descendants=_INT,
    time=_LONG,
    url=_TEXT,
    deleted=BooleanType(),
)
MESSAGE_SCHEMA = _build_struct(id=_LONG, title=_TEXT, score=_LONG, time=_LONG)
EVENT_SCHEMA = _build_struct(
    event_id=_LONG,
    type=_TEXT,
    actor_id=_LONG,
    repo=_build_struct(name=_TEXT),
    created_at=_TEXT,
)

# Input table schemas, keyed by table name.
TABLE_SCHEMAS = {
    "articles": ARTICLE_SCHEMA,
    "stories": STORY_SCHEMA,
    "stars": STAR_SCHEMA,
    "article_pages": _build_struct(
        crawl_id=_LONG, page=_LONG, fetched_at=_TIME, body=_TEXT
    ),
    "feed_polls": _build_struct(
        poll_id=_LONG, feed=_TEXT, polled_at=_TIME, ids=ArrayType(_LONG)
    ),
    "story_items": _build_struct(id=_LONG, payload=_TEXT),
    "story_messages": _build_struct(
        msg_partition=_LONG, msg_offset=_LONG, appended_at=_TIME, value=BinaryType()
    ),
    "archive_events": _build_struct(
        event_id=_LONG,
        file_name=_TEXT,
        type=_TEXT,
        actor_id=_LONG,
        repo=_build_struct(name=_TEXT),
        created_at=_TEXT,
        payload=_TEXT,
    ),
    "pretrained_vectors": _build_struct(tag=_TEXT, vector=ArrayType(DoubleType())),
    "stop_tags": _build_struct(tag=_TEXT),
}
