"""Deduplicate producer retries in the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackloom.conventions import EVENT_ID_FIELD
from trackloom.functions.expressions import null_if_empty
from trackloom.operators.events import events_of, field_text
from trackloom.operators.joins import Lookup
from trackloom.session import cached, default_options, new_temp_path
from trackloom.sources.outputs import batch_path, read_output
from trackloom.sources.replay import Replay
from trackloom.sources.tables import MESSAGE_SCHEMA, Tables
from trackloom.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch

# Seen IDs never expire, so keep the state on disk in RocksDB and checkpoint only each batch's changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_dedupe(
    messages: DataFrame, output: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Write the first event for each producer event ID, and all events without an ID, to ``<output>/events``.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all duplicates to one task. Instead,
    a stateful aggregation combines duplicates before the shuffle, tracks the earliest message for each event ID, and
    emits its ``message_id`` whenever that event ID occurs. A message with an event ID is a duplicate unless its
    ``message_id`` is emitted in the same batch. Events without an ID bypass the state store. ``messages`` must be in
    arrival order.
    """
    key_id = null_if_empty(field_text(EVENT_ID_FIELD)).alias("key_id")
    parsed_df = (
        events_of(messages)
        .select(*messages.columns, key_id, "event_name")
        .repartition("message_id")
    )
    # observe() blocks column pruning and predicate pushdown, so both branches reuse the exchange and parse only once.
    events_df = parsed_df.observe(
        "filled", *(F.count(column).alias(column) for column in parsed_df.columns)
    )
    earliest_ids_df = (
        events_df.filter(F.isnotnull("key_id"))
        .groupBy("key_id")
        .agg(F.min(F.struct("arrived_at", "message_id")).alias("first"))
        .select("first.message_id")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_earliest_ids_df = batch_df.filter(F.isnull("payload"))
            duplicate_ids_df = (
                batch_df.filter(F.isnotnull("key_id"))
                .select("message_id")
                .join(batch_earliest_ids_df, "message_id", "left_anti")
            )
            deduplicated_df = Lookup(duplicate_ids_df).among(
                batch_df.filter(F.isnotnull("payload")), present=False
            )
            deduplicated_df.write.mode("overwrite").parquet(
                batch_path(f"{output}/events", batch_id)
            )

    combined_df = earliest_ids_df.unionByName(events_df, allowMissingColumns=True)
    with default_options(messages.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start_foreach_batch(
            combined_df, write_batch, f"{output}/checkpoint", trigger, mode="update"
        )


def deduplicated_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages that :func:`start_dedupe` wrote to ``output``, with their ``key_id`` and ``event_name``."""
    return read_output(
        spark, f"{output}/events", f"{MESSAGE_SCHEMA}, key_id string, event_name string"
    )


def stream_dedupe_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int | None = None,
) -> DataFrame:
    """Replay the stored events through :func:`start_dedupe` and return the deduplicated events."""
    output = output or new_temp_path(spark, "dedupe")
    replay = Replay.of(Tables(spark, data_dir), output, segments)
    replay.play(start_dedupe(replay.stream(), output))
    return deduplicated_events(spark, output).select(
        "message_id", "key_id", "event_name", "arrived_at"
    )
