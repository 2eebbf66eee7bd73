"""Parse raw article listing pages into article rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.json_fields import (
    is_empty_array,
    parse_json_array,
    extract_typed_fields,
)
from tagtide.sources.schemas import ARTICLE_SCHEMA, LISTED_ARTICLE_SCHEMA

MAX_PAGES = 20
SEEN_TYPE = (
    "STRUCT<fetched_at: TIMESTAMP, crawl_id: BIGINT, page: BIGINT, position: INT>"
)

# Maps listing field names to stored article column names.
_COLUMN_RENAMES = {
    "tag_list": "tags",
    "positive_reactions_count": "reactions",
    "comments_count": "comments",
}


def parse_page_entries() -> Column:
    """Parse the objects in a page's ``body``; null if the body is not a complete JSON array."""
    return parse_json_array(F.col("body"), LISTED_ARTICLE_SCHEMA)


def filter_pages_in_range(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Keep each crawl's pages from 1 to ``max_pages`` that precede its first empty page.

    Out-of-range pages are dropped first, so each window partition has at most ``max_pages`` rows.
    """
    empty_page = F.when(is_empty_array(F.col("body")), F.col("page"))
    end = F.coalesce(
        F.min(empty_page).over(Window.partitionBy("crawl_id")), F.lit(max_pages + 1)
    )
    in_range = pages.filter(F.col("page").between(1, max_pages))
    return (
        in_range.withColumn("end", end).filter(F.col("page") < F.col("end")).drop("end")
    )


def parse_article_versions(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Explode ``pages`` into article rows with a ``seen`` struct that sorts oldest to newest.

    A malformed body yields no rows, or fails the job if ``strict`` is set.
    """
    entries = parse_page_entries()
    if strict:
        error_message = F.format_string(
            "Page %d of crawl %d is no JSON array", "page", "crawl_id"
        )
        entries = F.coalesce(entries, F.raise_error(error_message))
    exploded = pages.select("*", F.posexplode(entries).alias("position", "entry"))
    return exploded.select(
        *extract_typed_fields(F.col("entry"), LISTED_ARTICLE_SCHEMA),
        F.struct("fetched_at", "crawl_id", "page", "position").alias("seen"),
    ).withColumnsRenamed(_COLUMN_RENAMES)


def extract_crawled_articles(
    pages: DataFrame, max_pages: int = MAX_PAGES, strict: bool = False
) -> DataFrame:
    """Return every article on the in-range pages, without deduplicating."""
    return parse_article_versions(
        filter_pages_in_range(pages, max_pages), strict
    ).select(ARTICLE_SCHEMA.names)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently seen version of each article with a non-null id."""
    value_cols = [name for name in versions.columns if name != "id"]
    return (
        versions.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*value_cols), "seen").alias("latest"))
        .select("id", "latest.*")
    )
