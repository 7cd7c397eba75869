"""Archive the input topic to a landing table to preserve messages beyond the topic's retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackloom.functions.times import utc_day
from trackloom.session import new_temp_path
from trackloom.sources.outputs import read_output
from trackloom.sources.replay import replay_unordered
from trackloom.sources.tables import MESSAGE_SCHEMA, Tables
from trackloom.streaming.batches import DEFAULT_TRIGGER, start_parquet_append


def start_landing(
    messages: DataFrame, output: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Write each raw message exactly once to ``<output>/messages``, partitioned by arrival day."""
    landing_df = messages.withColumn("arrival_day", utc_day("arrived_at"))
    return start_parquet_append(
        landing_df, f"{output}/messages", "arrival_day", f"{output}/checkpoint", trigger
    )


def landed_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages that :func:`start_landing` wrote to ``output``."""
    return read_output(
        spark, f"{output}/messages", f"{MESSAGE_SCHEMA}, arrival_day date"
    )


def land_raw_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int | None = None,
) -> DataFrame:
    """Stream the topic into the landing table and return summary statistics per day and topic partition."""
    output = output or new_temp_path(spark, "landing")
    replay_unordered(
        Tables(spark, data_dir),
        output,
        lambda messages: start_landing(messages, output),
        segments,
    )
    return (
        landed_messages(spark, output)
        .groupBy("arrival_day", "topic_partition")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("payload")).alias("null_payloads"),
            F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias(
                "payload_bytes"
            ),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
        )
    )
