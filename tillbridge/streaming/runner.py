"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbridge.sources.output import OutputFolder

_POLL_SECONDS = 1


def start(
    writer: DataStreamWriter,
    out: OutputFolder,
    checkpoint_name: str,
    interval_seconds: int | None,
) -> StreamingQuery:
    """Start a streaming query that resumes from its own checkpoint in the output folder.

    With an interval, the query runs until stopped, and a micro-batch that overruns delays the next. Without one, it
    processes all available data and terminates.
    """
    trigger = (
        {"processingTime": f"{interval_seconds} seconds"}
        if interval_seconds
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", out.progress_path(checkpoint_name))
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], object],
    out: OutputFolder,
    checkpoint_name: str,
    interval_seconds: int | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. A restart can replay a micro-batch, so ``handler`` must be idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        handler(batch_df)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        out,
        checkpoint_name,
        interval_seconds,
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
