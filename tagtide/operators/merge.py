"""Upsert rows into a table and diff table snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.skew import find_hot_keys_from_counts, salted_join
from tagtide.sources.scratch import materialize


def upsert(target: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Merge ``updates`` into ``target``, marking each row kept, replaced or inserted in ``change``.

    ``updates`` must have one row per key, which replaces all target rows with that key. If it has
    a ``deleted`` column, rows where it is true are marked deleted instead. ``target`` is scanned
    twice: once in full and once for its keys.
    """
    key_counts = materialize(target.groupBy(key).agg(F.count("*").alias("stored_rows")))
    hot_keys = find_hot_keys_from_counts(key_counts, [key], "stored_rows")
    unchanged = salted_join(target, updates.select(key), [key], "left_anti", hot_keys)
    is_deleted = F.col("deleted") if "deleted" in updates.columns else F.lit(False)
    is_new = F.col("stored_rows").isNull()
    change_type = (
        F.when(is_deleted, "deleted").when(is_new, "inserted").otherwise("replaced")
    )
    changed = updates.join(key_counts, key, "left").select(
        *target.columns, change_type.alias("change")
    )
    return unchanged.withColumn("change", F.lit("kept")).unionByName(changed)


def compute_row_digests(df: DataFrame) -> DataFrame:
    """Return the SHA-256 ``digest`` of each row, preserving duplicates."""
    return df.select(F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest"))


def diff_row_digests(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two digest tables into one ``(rows_before, rows_after, unchanged, removed, added)`` row.

    Both are counted in one shuffle. Partial aggregation reduces duplicates to one row per task.
    """
    combined = before.withColumn("is_new", F.lit(False)).union(
        after.withColumn("is_new", F.lit(True))
    )
    digest_counts = combined.groupBy("digest").agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    old = F.sum("old")
    new = F.sum("new")
    unchanged = F.sum(F.least("old", "new"))
    totals = digest_counts.agg(old, new, unchanged, old - unchanged, new - unchanged)
    return totals.toDF(
        "rows_before", "rows_after", "unchanged", "removed", "added"
    ).fillna(0)
