"""Replay a backlog through a streaming job, restarting the job partway through."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.sources.scratch import cached
from tagtide.sources.topics import commit_batch, stream_batches
from tagtide.streaming.jobs import StreamJob, start


def run_with_restart(
    stream_df: DataFrame,
    time_col: str,
    folder: str,
    start_job: Callable[[DataFrame], StreamJob],
) -> DataFrame:
    """Run a job on the rows received since the last call and return its full output.

    The job processes the first half of the time range in ``time_col`` and stops, then restarts from
    its checkpoint in ``folder`` for the rest. Both halves are staged in an inbox folder under batch
    ids derived from the source stream's checkpoint, so each row is delivered exactly once.
    """
    inbox_path = f"{folder}/inbox"

    def process_available() -> StreamJob:
        return start_job(
            stream_batches(stream_df.sparkSession, inbox_path, stream_df.schema)
        ).wait()

    def replay_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as df:
            event_micros = F.unix_micros(time_col)
            midpoint = df.agg((F.min(event_micros) + F.max(event_micros)) / 2).first()[
                0
            ]
            in_first_half = F.coalesce(event_micros <= midpoint, F.lit(False))
            commit_batch(df.filter(in_first_half), inbox_path, 2 * batch_id)
            process_available()
            commit_batch(df.filter(~in_first_half), inbox_path, 2 * batch_id + 1)

    start(
        stream_df.writeStream.foreachBatch(replay_batch), folder, "inbox", None
    ).awaitTermination()
    return process_available().read()
