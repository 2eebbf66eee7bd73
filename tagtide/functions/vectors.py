"""Arithmetic on vectors stored as ``ARRAY<DOUBLE>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_SIZE = 50


def is_valid_vector(vector: Column, size: int = VECTOR_SIZE) -> Column:
    """Check whether ``vector`` contains exactly ``size`` values, all finite."""
    return (F.array_size(vector) == size) & F.forall(
        vector, lambda x: F.abs(x) < float("inf")
    )


def l2_normalize(vector: Column) -> Column:
    """Scale ``vector`` to unit length, avoiding overflow and underflow; zero vectors stay zero."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda norm, x: F.hypot(norm, x),
        lambda norm: F.transform(
            vector, lambda x: F.when(norm > 0, x / norm).otherwise(0.0)
        ),
    )


def euclidean_distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two vectors."""
    diffs = F.zip_with(left, right, lambda x, y: x - y)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def vector_sum(
    vector: Column, weight: Column | float = 1.0, size: int = VECTOR_SIZE
) -> Column:
    """Compute a group's weighted vector sum, with partial aggregation before the shuffle."""
    return F.array(*[F.sum(vector[index] * weight) for index in range(size)])
