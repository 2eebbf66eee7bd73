"""Range partitioning by ID, so that a merge rewrites only the affected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.sources.stored import PartitionedTable

MAX_PARTITIONS = 4096
MIN_FIRST_PARTS, MAX_FIRST_PARTS = 8, 1024
ROWS_PER_PARTITION = 2_000_000
MIN_WIDTH_BITS = 10


def id_partition_column(table: PartitionedTable, initial_df: DataFrame) -> Column:
    """Return the partition name for each ``id``, such as ``14-7`` for range 7 of width 2 ** 14.

    The width is derived once from a new table's ``initial_df``, then read from the partition names.
    Range numbers wrap modulo ``MAX_PARTITIONS`` to bound the partition count even for sparse IDs.
    """
    if partitions := table.parts():
        width_bits = int(next(iter(partitions)).partition("-")[0])
    else:
        row_count, percentiles = initial_df.agg(
            F.count("id"), F.percentile_approx("id", [0.01, 0.99])
        ).first()
        num_partitions = min(
            max(row_count // ROWS_PER_PARTITION, MIN_FIRST_PARTS), MAX_FIRST_PARTS
        )
        id_span = percentiles[1] - percentiles[0] if row_count else 0
        width_bits = max((id_span // num_partitions).bit_length(), MIN_WIDTH_BITS)
    range_number = F.pmod(F.shiftright("id", width_bits), F.lit(MAX_PARTITIONS)).cast(
        "string"
    )
    return F.concat(F.lit(f"{width_bits}-"), F.coalesce(range_number, F.lit("none")))


def collect_partition_names(df: DataFrame, partition_col: Column) -> set[str]:
    """Collect the distinct partition names that :func:`id_partition_column` assigns to ``df``."""
    return {name for (name,) in df.select(partition_col).distinct().collect()}
