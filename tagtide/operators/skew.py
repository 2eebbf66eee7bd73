"""Hot key detection, salted joins and running aggregates for skewed data."""

from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

HOT_ROWS = 100_000
MAX_HOT_KEYS = 4_096
MAX_SALTS = 65_536
BLOCK_BITS = 16
SALT_COLUMN = "_salt"

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = dict[int, int]


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> HotKeys:
    """Return salt counts for the most frequent keys with more than ``min_rows`` rows.

    An omitted key either does not exceed the threshold or has less than 1/4096 of all rows.
    """
    return _allocate_salts(
        rows.groupBy(F.xxhash64(*keys)).count(), min_rows or HOT_ROWS
    )


def find_hot_keys_with_row_count(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> tuple[HotKeys, int]:
    """Like :func:`find_hot_keys`, but also return the total row count from the same pass."""
    observation = Observation()
    counts = (
        rows.groupBy(F.xxhash64(*keys))
        .count()
        .observe(observation, F.sum("count").alias("rows"))
    )
    return _allocate_salts(counts, min_rows), observation.get["rows"] or 0


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count: str
) -> HotKeys:
    """Like :func:`find_hot_keys`, but use precomputed row counts from the ``count`` column."""
    return _allocate_salts(
        counts.select(F.xxhash64(*keys), F.col(count).alias("count")), HOT_ROWS
    )


def skip_skew_detection_if_small(max_rows: int) -> HotKeys | None:
    """Return a ``hot`` argument: ``{}`` if ``max_rows`` is too small for a hot key, else ``None``."""
    return {} if max_rows <= HOT_ROWS else None


def is_hot(keys: Sequence[Column | str], hot: HotKeys) -> Column:
    """Return whether a row's key is in ``hot``."""
    return F.xxhash64(*keys).isin(list(hot))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to ``lookup`` on ``keys``. Supports inner, left, semi and anti joins.

    Hot keys are salted to spread their rows across tasks, and their lookup rows are replicated for
    each salt. Pass ``hot`` from :func:`find_hot_keys` to reuse one detection pass across joins.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    joined = salt_hot_keys(rows, keys, hot).join(
        repeat(lookup, keys, hot), [*keys, SALT_COLUMN], how
    )
    return joined.drop(SALT_COLUMN)


def salt_hot_keys(rows: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    """Add a salt column that varies across the rows of each hot key and is 0 for other keys."""
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # The partition id spreads out duplicate rows and is stable across task retries.
    row_hash = F.hash(F.spark_partition_id(), *hashable_cols)
    return rows.withColumn(SALT_COLUMN, F.pmod(row_hash, _salt_count(keys, hot)))


def deal_out_by(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys, value: str
) -> DataFrame:
    """Like :func:`salt_hot_keys`, but rows with the same key and ``value`` get the same salt."""
    return rows.withColumn(SALT_COLUMN, F.pmod(F.hash(value), _salt_count(keys, hot)))


def repeat(lookup: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    """Replicate each lookup row for every salt that :func:`salt_hot_keys` can assign to its key."""
    return lookup.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), _salt_count(keys, hot) - 1))
    )


def highest_before(
    rows: DataFrame, key: str, position: str, value: str, span: int
) -> DataFrame:
    """Add ``highest_before``: the maximum ``value`` at any lower ``position`` of the same key.

    Positions must be integers, unique within a key and at most ``span`` apart. They are grouped
    into blocks recursively so that no window partition holds more than one block.
    """

    def running_max(*partition_cols):
        window = Window.partitionBy(*partition_cols).orderBy(position)
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if span < 2**BLOCK_BITS:
        return rows.withColumn("highest_before", running_max(key))
    rows = rows.withColumn("_block", F.shiftright(position, BLOCK_BITS))
    block_maxima = rows.groupBy(key, F.col("_block").alias(position)).agg(
        F.max(value).alias(value)
    )
    prefix_maxima = highest_before(
        block_maxima, key, position, value, (span >> BLOCK_BITS) + 1
    ).select(
        key, F.col(position).alias("_block"), F.col("highest_before").alias("_carried")
    )
    return (
        rows.join(prefix_maxima, [key, "_block"])
        .withColumn(
            "highest_before", F.greatest(running_max(key, "_block"), "_carried")
        )
        .drop("_block", "_carried")
    )


def _allocate_salts(counts: DataFrame, min_rows: int) -> HotKeys:
    hot_counts = (
        counts.filter(F.col("count") > min_rows)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {
        key: min(4 ** (ceil(log(count / min_rows, 4)) + 1), MAX_SALTS)
        for key, count in hot_counts
    }


def _salt_count(keys: Sequence[str], hot: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key.

    Salt counts are powers of four, so only a few set lookups are needed.
    """
    salt_count = F.lit(1)
    for n_salts in sorted(set(hot.values())):
        hashes = [key for key in hot if hot[key] == n_salts]
        salt_count = F.when(F.xxhash64(*keys).isin(hashes), n_salts).otherwise(
            salt_count
        )
    return salt_count
