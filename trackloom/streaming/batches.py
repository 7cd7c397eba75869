"""Helpers for starting micro-batch queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]

# Triggers: run batches back to back, or process the available data and stop.
# Any other value is a processing-time interval.
DEFAULT_TRIGGER = "0 seconds"
AVAILABLE_NOW = "available_now"


def _build_stream_writer(
    stream_df: DataFrame, checkpoint: str, trigger: str
) -> DataStreamWriter:
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    return stream_df.writeStream.trigger(**trigger_options).option(
        "checkpointLocation", checkpoint
    )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch of ``stream_df``, saving progress in ``checkpoint``.

    After a failure, the uncommitted batch is retried with the same ID and rows.
    """
    return (
        _build_stream_writer(stream_df, checkpoint, trigger)
        .foreachBatch(handler)
        .outputMode(mode)
        .start()
    )


def start_parquet_append(
    stream_df: DataFrame, path: str, partition_by: str, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Append ``stream_df`` to a Parquet table. The sink logs the files of each batch, so retries are idempotent."""
    return (
        _build_stream_writer(stream_df, checkpoint, trigger)
        .partitionBy(partition_by)
        .start(path, "parquet")
    )


def process_available(
    stream_df: DataFrame, handler: BatchHandler, checkpoint: str
) -> None:
    """Process all data available in ``stream_df`` since ``checkpoint``, blocking until done."""
    start_foreach_batch(
        stream_df, handler, checkpoint, AVAILABLE_NOW
    ).awaitTermination()


def skip_backlog(stream_df: DataFrame, checkpoint: str) -> None:
    """Advance ``checkpoint`` to the latest offsets of ``stream_df`` without reading any rows."""
    process_available(stream_df, lambda batch_df, batch_id: None, checkpoint)
