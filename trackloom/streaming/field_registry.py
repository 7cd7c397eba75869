"""Register the first occurrence of each field and JSON type per event name."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackloom.functions.json_values import json_type
from trackloom.operators.events import explode_fields, parse_named_events
from trackloom.session import cached, new_temp_path
from trackloom.sources.replay import Replay
from trackloom.sources.tables import Tables
from trackloom.sources.versioned import VersionedTable
from trackloom.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch

_REGISTRY_KEY_COLUMNS = ["event_name", "field", "json_type"]


def field_registry(spark: SparkSession, output: str) -> VersionedTable:
    """Return the registry table in ``output``. Each batch with new entries adds one partition."""
    schema = (
        "event_name string, field string, json_type string, first_message_id bigint, first_seen timestamp, "
        "batch_id bigint"
    )
    return VersionedTable(spark, f"{output}/registry", schema, partition_by="batch_id")


def get_first_occurrences(messages: DataFrame) -> DataFrame:
    """Return the earliest event for each combination of event name, field and non-null JSON type."""
    # Pack arrival time and ID into one number: ordering by a struct would make Spark sort every field of every event.
    sort_key = F.unix_micros("arrived_at").cast("decimal(18,0)") * F.lit(
        Decimal(2**64)
    ) + F.col("message_id")
    events_df = parse_named_events(messages).withColumn("place", sort_key)
    return (
        explode_fields(events_df, "event_name", "arrived_at", "message_id", "place")
        .filter(~F.is_variant_null("value"))
        .withColumn("json_type", json_type(F.col("value")))
        .groupBy(*_REGISTRY_KEY_COLUMNS)
        .agg(
            F.min_by("message_id", "place").alias("first_message_id"),
            F.min("arrived_at").alias("first_seen"),
        )
    )


def start_field_registry(
    messages: DataFrame, output: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Add each batch's new fields and field types to the registry. ``messages`` must be in arrival order."""
    registry = field_registry(messages.sparkSession, output)

    def register_new_fields(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            get_first_occurrences(batch_df).join(
                registry.read(), _REGISTRY_KEY_COLUMNS, "left_anti"
            )
        ) as new_fields_df:
            if new_fields_df.count():
                registry.replace(
                    new_fields_df.withColumn("batch_id", F.lit(batch_id)), partitions=[]
                )

    return start_foreach_batch(
        messages, register_new_fields, f"{output}/checkpoint", trigger
    )


def stream_new_fields(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int | None = None,
) -> DataFrame:
    """Replay the stored events through :func:`start_field_registry` and return all registry entries."""
    output = output or new_temp_path(spark, "fields")
    replay = Replay.of(Tables(spark, data_dir), output, segments)
    replay.play(start_field_registry(replay.stream(), output))
    return field_registry(spark, output).read().drop("batch_id")
