"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable
from functools import wraps
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

MAX_BATCH_BYTES = 2 * 2**20


def release_memory() -> None:
    """Release this process's unused memory to the operating system.

    Python workers are reused across tasks and would otherwise retain their peak allocation while
    the executor needs that memory for sorts and joins.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def returning_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch task to call :func:`release_memory` after each result and on completion."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        for result in task(batches):
            yield result
            release_memory()
        release_memory()

    return wrapper


def apply_text_udf(
    func: Callable[[bytes], object], return_type: pa.DataType, text: Column
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text, treating null as empty bytes."""

    @F.arrow_udf(from_arrow_type(return_type))
    @returning_memory
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([func(text.as_py() or b"") for text in texts], return_type)

    return text_udf(text.cast("binary"))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in ``MAX_BATCH_BYTES`` or contains a single oversized row."""
    for batch in batches:
        if batch.nbytes > MAX_BATCH_BYTES and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from split_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode equal-length binary values into a matrix with one row per value."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)
