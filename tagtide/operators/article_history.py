"""Article version history (SCD Type 2): every crawled state with its validity interval."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.articles import SEEN_TYPE, parse_article_versions
from tagtide.sources.scratch import materialize

STATE_COLUMNS = ["title", "tags", "reactions", "comments"]

_STATE_SCHEMA = "title STRING, tags ARRAY<STRING>, reactions INT, comments INT"
SIGHTINGS_SCHEMA = f"id BIGINT, seen {SEEN_TYPE}, {_STATE_SCHEMA}"
VERSIONS_SCHEMA = f"""
    id BIGINT, version INT, {_STATE_SCHEMA}, sightings BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP
"""


def extract_sightings(pages: DataFrame) -> DataFrame:
    """Return an article's state for each occurrence (sighting) on a page, skipping null ids."""
    return (
        parse_article_versions(pages)
        .filter(F.col("id").isNotNull())
        .select("id", "seen", *STATE_COLUMNS)
    )


def build_version_history(sightings: DataFrame) -> DataFrame:
    """Collapse each article's consecutive sightings with equal state into versions numbered from 1.

    A version is valid from its first sighting until the next version's first sighting. The current
    version has a null ``valid_to``.
    """
    ordered = _add_sequence_columns(
        sightings.select("id", "seen", F.struct(*STATE_COLUMNS).alias("value"))
    )
    changes = ordered.filter(~F.col("value").eqNullSafe(F.col("previous"))).select(
        "id",
        "seen",
        "value.*",
        F.struct("number", "seen.fetched_at").alias("start"),
        F.col("total").alias("all_sightings"),
    )
    next_start = F.coalesce("following.number", F.col("all_sightings") + 1)
    return _add_sequence_columns(
        materialize(changes).withColumnRenamed("start", "value")
    ).select(
        "id",
        F.col("number").cast("int").alias("version"),
        *STATE_COLUMNS,
        (next_start - F.col("value.number")).alias("sightings"),
        F.col("value.fetched_at").alias("valid_from"),
        F.col("following.fetched_at").alias("valid_to"),
    )


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each article's version valid at ``as_of``, omitting articles first seen later."""
    is_expired = F.coalesce(F.col("valid_to") <= as_of, F.lit(False))
    return versions.filter((F.col("valid_from") <= as_of) & ~is_expired)


def _add_sequence_columns(df: DataFrame) -> DataFrame:
    """Add each article's row ``number``, ``total`` count, and ``previous``/``following`` values.

    One article may appear on every page. To avoid skew, rows are sorted within one-minute buckets,
    and the article-wide window only processes one aggregate row per minute.
    """
    df = df.withColumn("minute", F.floor(F.unix_seconds("seen.fetched_at") / 60))
    count = F.count("*")
    article_window = Window.partitionBy("id")
    ordered_window = article_window.orderBy("minute")
    minute_stats = df.groupBy("id", "minute").agg(
        (F.sum(count).over(ordered_window) - count).alias("earlier"),
        F.sum(count).over(article_window).alias("total"),
        F.lag(F.max_by("value", "seen")).over(ordered_window).alias("previous"),
        F.lead(F.min_by("value", "seen")).over(ordered_window).alias("following"),
    )
    minute_window = Window.partitionBy("id", "minute").orderBy("seen")

    def get_adjacent_value(offset_expr: Column, fallback_col: str) -> Column:
        return F.coalesce(offset_expr.over(minute_window), fallback_col)

    return df.join(minute_stats, ["id", "minute"]).withColumns(
        {
            "number": F.col("earlier") + F.row_number().over(minute_window),
            "previous": get_adjacent_value(F.lag("value"), "previous"),
            "following": get_adjacent_value(F.lead("value"), "following"),
        }
    )
