"""Helpers that avoid re-evaluating expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters read the column instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse every JSON document twice. It does not push filters through a generator.
    """
    return F.explode(F.array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, within a single expression."""
    return F.transform(F.array(value), func)[0]
