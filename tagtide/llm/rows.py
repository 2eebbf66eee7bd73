"""Helpers for passing input columns through an operator and joining narrow results back to them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.skew import salted_join
from tagtide.session import parallelism

ROW_COLUMN = "row"
# ``version`` distinguishes rows with the same id but different text.
DOCUMENT_KEYS = ["id", "version"]
MIN_ID = -(2**63)
MAX_BROADCAST_ENTRIES = 500_000


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in the ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias(ROW_COLUMN), *aliased)


def field(name: str) -> Column:
    """Return an input column from the ``row`` struct of a wrapped DataFrame."""
    return F.col(ROW_COLUMN)[name]


def unwrap_rows(wrapped: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Restore the input columns and add the result columns, replacing inputs of the same name."""
    # Compute results before unnesting, since input columns could shadow the columns they reference.
    computed = wrapped.select(
        ROW_COLUMN, *names, *(value.alias(name) for name, value in columns.items())
    )
    result_columns = {name: F.col(name) for name in (*names, *columns)}
    input_columns = [
        result_columns.pop(name.lower(), field(name)).alias(name)
        for name in wrapped.schema[ROW_COLUMN].dataType.names
    ]
    return computed.select(*input_columns, *result_columns.values())


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Apply :func:`wrap_rows` with a non-null ``(id, version)`` key. Null ids map to ``MIN_ID``."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MIN_ID))
    return wrap_rows(documents, id=doc_id, version=F.xxhash64("text"))


def hint_text_join(results: DataFrame, entries: int) -> DataFrame:
    """Add a join hint to a narrow table that will be joined with full document texts.

    ``entries`` is the number of fixed-width entries in the table. Small tables are broadcast to
    avoid shuffling the texts. Larger ones use a shuffle hash join to avoid sorting them.
    """
    return results.hint(
        "broadcast" if entries <= MAX_BROADCAST_ENTRIES else "shuffle_hash"
    )


def look_up(
    rows: DataFrame, lookup_table: DataFrame, entries: int, keys: Sequence[str]
) -> DataFrame:
    """Join skewed ``rows`` to a narrow lookup table: broadcast if small, else use a salted join."""
    if entries <= MAX_BROADCAST_ENTRIES:
        return rows.join(F.broadcast(lookup_table), list(keys))
    return salted_join(rows, lookup_table, keys)


def add_prefix_sum(
    rows: DataFrame, keys: Sequence[str], draw: str, value: Column
) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``value`` per ``keys``, ordered by ``draw``.

    ``draw`` is a 64-bit hash column, so its leading bits split even a hot key into equal ranges, at
    least one per task. Only a key's per-range totals are shuffled to a single partition.
    """

    def exclusive_prefix_sum(
        column: Column, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    range_bits = parallelism(rows.sparkSession).bit_length()
    rows = rows.withColumn("range", F.shiftright(draw, 64 - range_bits))
    range_keys = [*keys, "range"]
    range_totals = rows.groupBy(*range_keys).agg(F.sum(value).alias("total"))
    range_offsets = range_totals.select(
        *range_keys,
        exclusive_prefix_sum(F.col("total"), keys, "range").alias("carried"),
    )
    prefix_sum = F.col("carried") + exclusive_prefix_sum(value, range_keys, draw)
    return (
        rows.join(range_offsets, range_keys)
        .withColumn("before", prefix_sum)
        .drop("range", "carried")
    )
