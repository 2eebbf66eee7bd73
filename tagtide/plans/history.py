"""Incremental jobs that update history tables, unlike the ingestion jobs, which overwrite snapshots.

Each job stores its table in ``output``. The first run seeds it from the data folder's snapshot.
"""

from collections.abc import Collection
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.functions.times import parse_utc_date
from tagtide.operators.article_history import (
    SIGHTINGS_SCHEMA,
    VERSIONS_SCHEMA,
    extract_sightings,
    get_versions_as_of,
    build_version_history,
)
from tagtide.operators.articles import (
    parse_article_versions,
    filter_pages_in_range,
    get_latest_versions,
)
from tagtide.operators.merge import upsert
from tagtide.operators.stars import STAR_EVENT, filter_star_events
from tagtide.operators.stories import story_updates
from tagtide.sources.archive import read_events
from tagtide.sources.id_parts import id_partition_column, collect_partition_names
from tagtide.sources.schemas import STAR_SCHEMA, TABLE_SCHEMAS
from tagtide.sources.scratch import (
    materialize,
    resolve_output_folder,
    drop_materialized,
)
from tagtide.sources.stored import PartitionedTable, Snapshot
from tagtide.sources.tables import read_table

_HISTORY_TABLE_NAMES = {"articles": "article_history", "stories": "story_history"}
_STAR_HISTORY_SCHEMA = (
    StructType(list(STAR_SCHEMA)).add("origin", "string").add("day", "date")
)


def upsert_articles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the crawled articles into ``article_history``.

    The most recently fetched version of an article replaces all of its existing rows. Articles that
    are no longer listed are retained, and records without an id go to ``articles_without_id``.
    ``change`` indicates whether this run kept, replaced or inserted a row.

    Columns: id, title, tags, reactions, comments, published_at, url, change.
    """
    output = resolve_output_folder(spark, output)
    pages = filter_pages_in_range(read_table(spark, folder, "article_pages"))
    versions = materialize(parse_article_versions(pages))
    without_id = versions.filter(F.col("id").isNull())
    Snapshot(spark, f"{output}/articles_without_id", without_id.schema).replace(
        without_id
    )
    return _upsert_history(get_latest_versions(versions), folder, "articles", output)


def upsert_stories(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the item responses into ``story_history``.

    An item replaces its story's rows, or deletes them if it is marked deleted. Empty and malformed
    items are ignored. ``change`` indicates whether this run kept, replaced or inserted a row.

    Columns: id, title, score, comments, time, url, change.
    """
    updates = materialize(story_updates(read_table(spark, folder, "story_items")))
    return _upsert_history(
        updates, folder, "stories", resolve_output_folder(spark, output)
    )


def article_version_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update ``article_versions``, the SCD Type 2 history of the crawled articles.

    The tracked columns are title, tags, reactions and comments. Every observation is retained in
    ``article_sightings``, because a late-arriving crawl may split an existing version. Only the id
    range partitions affected by the pages are recomputed, and reloading pages is idempotent.

    Columns: id, version, title, tags, reactions, comments, sightings, valid_from, valid_to.
    """
    output = resolve_output_folder(spark, output)
    sightings = PartitionedTable(spark, f"{output}/article_sightings", SIGHTINGS_SCHEMA)
    versions = PartitionedTable(spark, f"{output}/article_versions", VERSIONS_SCHEMA)
    new_sightings = materialize(
        extract_sightings(read_table(spark, folder, "article_pages"))
    )
    partition_col = id_partition_column(sightings, new_sightings)
    affected_partitions = collect_partition_names(new_sightings, partition_col)
    merged_sightings = (
        sightings.read(affected_partitions)
        .union(new_sightings)
        .dropDuplicates(["id", "seen"])
    )
    sightings.replace_parts(merged_sightings, partition_col)
    versions.replace_parts(
        build_version_history(sightings.read(affected_partitions)), partition_col
    )
    drop_materialized(new_sightings)
    return versions.read()


def articles_at(spark: SparkSession, history: str, at: datetime) -> DataFrame:
    """Return the articles as of the given time from the stored ``article_versions`` table."""
    versions = PartitionedTable(
        spark, f"{history}/article_versions", VERSIONS_SCHEMA
    ).read()
    return get_versions_as_of(
        versions, at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    )


def refresh_star_days(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh ``star_history`` from the archive by overwriting daily partitions.

    Stars have no merge key, so each day with stars in the archive is overwritten in full and other
    days are unchanged. Stars without a repository name or a valid timestamp are quarantined in the
    ``skipped-stored`` and ``skipped-archive`` partitions.

    Columns: day, repo, stars, origin.
    """
    history = PartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/star_history",
        _STAR_HISTORY_SCHEMA,
    )

    def overwrite_partitions(stars: DataFrame, origin: str) -> None:
        day = F.when(F.col("repo").isNotNull(), parse_utc_date(F.col("created_at")))
        partition_col = F.coalesce(
            F.col("day").cast("string"), F.lit(f"skipped-{origin}")
        )
        history.replace_parts(
            stars.withColumns({"origin": F.lit(origin), "day": day}), partition_col
        )

    if not history.exists():
        overwrite_partitions(read_table(spark, folder, "stars"), "stored")
    overwrite_partitions(
        filter_star_events(read_events(spark, folder, STAR_EVENT)), "archive"
    )
    counts = (
        history.read(history.parts("????-??-??"))
        .groupBy("day", "repo", "origin")
        .count()
    )
    return counts.select("day", "repo", F.col("count").alias("stars"), "origin")


def read_history(spark: SparkSession, output: str, source: str) -> DataFrame:
    """Read the ``articles`` or ``stories`` history that the upsert jobs wrote to ``output``."""
    table = _get_history_table(spark, output, source)
    return _read_with_change_type(table, table.parts()).drop("change")


def _get_history_table(
    spark: SparkSession, output: str, source: str
) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{output}/{_HISTORY_TABLE_NAMES[source]}", TABLE_SCHEMAS[source]
    )


def _upsert_history(
    updates: DataFrame, folder: str, source: str, output: str
) -> DataFrame:
    """Upsert ``updates``, reading and rewriting only the affected id range partitions."""
    spark = updates.sparkSession
    table = _get_history_table(spark, output, source)
    if table.exists():
        partition_col = id_partition_column(table, updates)
        affected_partitions = collect_partition_names(updates, partition_col)
        existing_rows = _read_with_change_type(table, affected_partitions).drop(
            "change"
        )
        unaffected_partitions = set(table.parts()) - affected_partitions
    else:
        existing_rows = read_table(spark, folder, source)
        unaffected_partitions = set()
        partition_col = id_partition_column(
            table, existing_rows.select("id").union(updates.select("id"))
        )
    # The change type is run metadata, so it is a partition column and is not stored in data files.
    # Deleted rows are never read, but writing them overwrites a partition with no remaining rows.
    table.replace_parts(upsert(existing_rows, updates), partition_col, "change")
    unaffected_rows = _read_with_change_type(table, unaffected_partitions).withColumn(
        "change", F.lit("kept")
    )
    return unaffected_rows.union(
        _read_with_change_type(table, set(table.parts()) - unaffected_partitions)
    )


def _read_with_change_type(
    table: PartitionedTable, partitions: Collection[str]
) -> DataFrame:
    """Read the given partitions with the ``change`` values from the run that last wrote each."""
    change_dfs = [
        table.read(partitions, f"change={change_type}").withColumn(
            "change", F.lit(change_type)
        )
        for change_type in ("kept", "replaced", "inserted")
    ]
    return reduce(DataFrame.union, change_dfs)
