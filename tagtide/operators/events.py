"""Validate and deduplicate hourly archive lines into a typed events table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import (
    DAY,
    HOUR,
    parse_archive_hour,
    epoch_to_date,
    parse_utc_seconds,
)


def flag_invalid_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from validly named files and add ``problem``: broken, no_id, bad_time or null."""
    problem = (
        F.when(F.col("broken_line").isNotNull(), "broken")
        .when(F.col("event_id").isNull(), "no_id")
        .when(parse_utc_seconds(F.col("created_at")).isNull(), "bad_time")
    )
    return lines.filter(parse_archive_hour(F.col("file_name")).isNotNull()).withColumn(
        "problem", problem
    )


def deduplicate_events(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines on all event fields, adding ``copies`` and ``first_file``."""
    first_hour = F.min(parse_archive_hour(F.col("file_name")))
    day = epoch_to_date(first_hour).cast("string")
    hour = (F.pmod(first_hour, F.lit(DAY)) / HOUR).cast("int")
    return lines.groupBy(
        "event_id",
        "type",
        "actor_id",
        F.col("repo.name").alias("repo"),
        "payload",
        F.timestamp_seconds(parse_utc_seconds(F.col("created_at"))).alias("created_at"),
    ).agg(
        F.count("*").alias("copies"),
        F.format_string("%s-%d.json.gz", day, hour).alias("first_file"),
    )
