"""Global and per-key top-n rankings that avoid sorting the full input in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``rank``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order_by``, with a 1-based ``rank``.

    Spark also applies the limit map-side, so a hot key shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def collect_ranked_list(value_col: str) -> Column:
    """Aggregate ``value_col`` into an array ordered by ``rank``, skipping rows with a null rank."""
    entry = F.when(F.col("rank").isNotNull(), F.struct("rank", value_col))
    return F.sort_array(F.collect_list(entry))[value_col]
