"""Shared streaming utilities: query lifecycle, sinks and deduplication."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.functions.json_fields import WRITE_NULLS
from tagtide.sources.stored import KeyedTable

TRIGGER_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class StreamJob:
    """A group of streaming queries, with a ``read`` callable that returns their output so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> "StreamJob":
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.queries]
            ):
                pass
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries; the job can be resumed from its folder."""
        for query in self.queries:
            query.stop()

    def alongside(self, other: "StreamJob") -> "StreamJob":
        """Return a copy of this job that also awaits and stops the queries of ``other``."""
        return StreamJob([*other.queries, *self.queries], self.read)


def start(
    writer: DataStreamWriter, folder: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint under ``name`` in the job's folder."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{folder}/checkpoints/{name}"
    )


def append_json(df: DataFrame, folder: str, name: str, every: str | None) -> StreamJob:
    """Append a stream to the JSON Lines folder ``name`` with exactly-once semantics."""
    path = f"{folder}/{name}"
    writer = df.writeStream.format("json").options(path=path, **WRITE_NULLS)
    query = start(writer, folder, name, every)
    return StreamJob([query], lambda: df.sparkSession.read.json(path, df.schema))


def upsert_aggregates(
    aggregates: DataFrame,
    keys: Sequence[str],
    folder: str,
    name: str,
    every: str | None,
) -> StreamJob:
    """Upsert a streaming aggregate into the table ``name``, writing only changed rows."""
    table = KeyedTable(
        aggregates.sparkSession, f"{folder}/{name}", aggregates.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_df, batch_id)

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob([start(writer, folder, name, every)], table.read)


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Deduplicate a stream by key over its whole lifetime, including across restarts.

    State holds one row per key. With a ``watermark`` (event-time column, delay), keys expire after
    the delay. Streaming deduplication has no map-side combine, so each task first runs a stateless
    local deduplication to reduce hot-key duplicates before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    locally_deduped = df.mapInArrow(deduplicate_batches, df.schema)
    if watermark:
        return locally_deduped.withWatermark(*watermark).dropDuplicatesWithinWatermark(
            list(keys)
        )
    return locally_deduped.dropDuplicates(list(keys))
