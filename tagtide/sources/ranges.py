"""Approximate a set of integers with a few ranges to enable Parquet data skipping."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32
MAX_CELLS = 8192

Range = tuple[int, int]


def covering_ranges(df: DataFrame) -> list[Range]:
    """Return up to ``MAX_RANGES`` ranges covering a column's values, split at the widest gaps.

    Values are bucketed at the finest granularity that yields at most ``MAX_CELLS`` buckets.
    """
    (col_name,) = df.columns
    for width_bits in (8, 16, 24, 36, 52):
        buckets = df.dropna().groupBy(
            F.shiftright(F.col(col_name).cast("long"), width_bits)
        )
        bounds = (
            buckets.agg(F.min(col_name), F.max(col_name)).limit(MAX_CELLS + 1).toArrow()
        )
        if bounds.num_rows <= MAX_CELLS:
            break
    lows, highs = (sorted(bounds[col_index].to_pylist()) for col_index in (1, 2))
    gap_indices = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    starts = sorted([0, *gap_indices[: MAX_RANGES - 1]]) if lows else []
    return [
        (lows[start], highs[stop - 1])
        for start, stop in zip(starts, [*starts[1:], len(lows)])
    ]


def overlaps_ranges(
    ranges: Sequence[Range], first: str, last: str | None = None
) -> Column:
    """Build a predicate for whether column ``first``, or ``[first, last]``, overlaps any range."""
    predicates = [
        (F.col(last or first) >= low) & (F.col(first) <= high) for low, high in ranges
    ]
    return reduce(or_, predicates, F.lit(False))
