"""A mergeable quantile sketch, stored as rows of value counts in logarithmic buckets.

Merging sums the bucket counts, so a sketch is independent of input order and partitioning, and
sketches from multiple crawls can be stored and combined. Quantile estimates are within 1% of the
true value, and a sketch has about 115 rows per order of magnitude that its values span.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Aggregate finite values into ``(*keys, bucket, count)`` rows.

    Nulls are skipped and negative values are treated as 0.
    """
    bucket = F.when(
        value > 0, F.ceil(F.log(value) / log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial or finer-grained sketches into one sketch per combination of ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return one row per sketch with its total ``count`` and a column for each named quantile."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantiles = [
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    by_sketch = sketches.withColumn("reached", cumulative_fraction).groupBy(*keys)
    return by_sketch.agg(F.sum("count").alias("count"), *quantiles)
