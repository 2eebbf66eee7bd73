"""Readers for the hourly event archive, stored as gzipped JSON Lines files or as a table.

All readers use the ``YYYY-MM-DD-H.json.gz`` files in ``folder/archive_events`` if that folder
exists and fall back to the table otherwise. They return the table's columns in both cases.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.json_fields import (
    extract_field_text,
    parse_json_object,
    extract_typed_fields,
)
from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.functions.times import parse_archive_hour, epoch_to_date
from tagtide.sources.files import Location
from tagtide.sources.schemas import EVENT_SCHEMA, TABLE_SCHEMAS
from tagtide.sources.scratch import create_local_df
from tagtide.sources.tables import FILE_STREAM_OPTIONS, read_table, stream_table

ARCHIVE_FOLDER = "archive_events"
RECENT_DAYS = 3

_HOURLY_FILE_OPTIONS = {"pathGlobFilter": "*.json.gz", "lineSep": "\n"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archive lines. ``broken_line`` holds any line that is not a valid JSON object."""
    root = Location(spark, f"{folder}/{ARCHIVE_FOLDER}")
    if root.exists():
        return _parse_lines(spark.read.options(**_HOURLY_FILE_OPTIONS).text(root.path))
    return read_table(spark, folder, ARCHIVE_FOLDER).withColumn(
        "broken_line", F.lit(None).cast("string")
    )


def read_events(
    spark: SparkSession, folder: str, event_type: str | None = None
) -> DataFrame:
    """Read events from all files, optionally filtered by type. Malformed lines are skipped."""
    root = Location(spark, f"{folder}/{ARCHIVE_FOLDER}")
    if root.exists():
        return _extract_events(
            spark.read.options(**_HOURLY_FILE_OPTIONS).text(root.path), event_type
        )
    return _filter_by_type(read_table(spark, folder, ARCHIVE_FOLDER), event_type)


def recent_file_names(
    spark: SparkSession, folder: str, as_of: date | None = None, days: int = RECENT_DAYS
) -> list[str]:
    """Return the expected hourly file names for the ``days`` full days before ``as_of``.

    The files may not exist. ``as_of`` defaults to the latest date among valid archive file names.
    """
    if as_of is None:
        root = Location(spark, f"{folder}/{ARCHIVE_FOLDER}")
        if root.exists():
            files_df = spark.read.options(**_HOURLY_FILE_OPTIONS).load(
                root.path, "binaryFile"
            )
            file_names_df = files_df.select("_metadata.file_name")
        else:
            file_names_df = (
                read_table(spark, folder, ARCHIVE_FOLDER).select("file_name").distinct()
            )
        as_of = file_names_df.agg(
            epoch_to_date(F.max(parse_archive_hour(F.col("file_name"))))
        ).first()[0]
    if as_of is None:
        return []
    dates = [as_of - timedelta(days=offset) for offset in range(days, 0, -1)]
    return [f"{day.isoformat()}-{hour}.json.gz" for day in dates for hour in range(24)]


def read_recent_events(
    spark: SparkSession,
    folder: str,
    event_type: str,
    as_of: date | None = None,
    days: int = RECENT_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Read events of one type from the hourly files for the ``days`` days before ``as_of``.

    Only files in the date range are opened, and missing hours are skipped. Malformed lines raise
    an error if ``strict`` is set and are skipped otherwise.
    """
    root = Location(spark, f"{folder}/{ARCHIVE_FOLDER}")
    file_names = recent_file_names(spark, folder, as_of, days)
    if not root.exists():
        return read_events(spark, folder, event_type).filter(
            F.col("file_name").isin(file_names)
        )
    existing_files = root.find("{" + ",".join(file_names) + "}") if file_names else []
    if not existing_files:
        return create_local_df(spark, [], TABLE_SCHEMAS[ARCHIVE_FOLDER])
    lines = spark.read.options(**_HOURLY_FILE_OPTIONS).text(
        [f"{root.path}/{name}" for name in existing_files]
    )
    return _extract_events(lines, event_type, strict)


def stream_events(spark: SparkSession, folder: str, event_type: str) -> DataFrame:
    """Stream events of one type as new files arrive."""
    root = Location(spark, f"{folder}/{ARCHIVE_FOLDER}")
    if not root.exists():
        return _filter_by_type(stream_table(spark, folder, ARCHIVE_FOLDER), event_type)
    reader = spark.readStream.options(**_HOURLY_FILE_OPTIONS, **FILE_STREAM_OPTIONS)
    return _extract_events(reader.text(root.path), event_type)


def _extract_events(
    lines: DataFrame, event_type: str | None, strict: bool = False
) -> DataFrame:
    line = F.col("value")
    if event_type and not strict:
        # Prefilter to skip parsing most lines: a match must contain the type or a Unicode escape.
        lines = lines.filter(line.contains(event_type) | line.contains("\\u"))
    events = (
        _parse_lines(lines, strict)
        .filter(F.col("broken_line").isNull())
        .drop("broken_line")
    )
    return _filter_by_type(events, event_type)


def _filter_by_type(events: DataFrame, event_type: str | None) -> DataFrame:
    return events.filter(F.col("type") == event_type) if event_type else events


def _parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse raw text lines into event columns.

    Spark's JSON reader is avoided because it would miss malformed lines that a later filter drops.
    """
    line = F.col("value")
    file_name = F.col("_metadata.file_name")
    event = parse_json_object(line, EVENT_SCHEMA)
    if strict:
        parse_error = F.raise_error(F.concat(F.lit("Broken line in "), file_name))
        event = F.coalesce(event, F.when(line.rlike(r"\S"), parse_error))
    parsed_df = lines.select(
        line, file_name, with_pushdown_barrier(event).alias("event")
    ).select(
        "file_name",
        *extract_typed_fields(F.col("event"), EVENT_SCHEMA),
        extract_field_text(line, "payload").alias("payload"),
        F.when(F.col("event").isNull(), line).alias("broken_line"),
    )
    return parsed_df.select(*TABLE_SCHEMAS[ARCHIVE_FOLDER].names, "broken_line")
