"""Catalog helpers that expose JSON Lines folders to Spark SQL as typed external tables."""

from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide.sources.files import Location

# Listing tables fails if a concurrent job drops one during the listing.
_LISTING_LOCK = Lock()


def register_table(
    spark: SparkSession, name: str, schema: StructType, folder: str
) -> DataFrame:
    """Register a JSON Lines folder as an external table and return it as a DataFrame.

    If the table already exists, its location is set to ``folder``. Raises ``ValueError`` if the
    existing table is not external or has a different schema.
    """
    # The catalog would resolve a relative path against the warehouse directory.
    folder = Location(spark, folder).absolute()
    if not spark.catalog.tableExists(name):
        return spark.catalog.createTable(
            name, path=folder, source="json", schema=schema
        )
    _require_external(spark, name)
    if spark.table(name).schema != schema:
        raise ValueError(f"Table {name} already exists with other columns")
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
        {"name": name, "path": folder},
    )
    spark.catalog.refreshTable(name)
    return spark.table(name)


def refresh_tables_at(spark: SparkSession, folder: str) -> None:
    """Invalidate cached file listings for tables in the current database located at ``folder``."""
    location_line = f"\nLocation: {Location(spark, folder).absolute()}\n"
    with _LISTING_LOCK:
        tables = spark.sql("SHOW TABLE EXTENDED LIKE '*'").collect()
    for table in tables:
        if location_line in unquote(table.information).replace(":///", ":/"):
            spark.catalog.refreshTable(f"`{table.tableName}`")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists, leaving its data files in place."""
    if spark.catalog.tableExists(name):
        _require_external(spark, name)
        with _LISTING_LOCK:
            spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def _require_external(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
