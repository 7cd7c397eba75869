"""Streaming sessionization of play events, with support for late-arriving data."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackloom.conventions import ACCOUNT_FIELD, MS_PER_DAY, MS_PER_MINUTE
from trackloom.functions.times import partition_epoch_day
from trackloom.operators.events import (
    field_text,
    select_evaluated_once,
    event_time_ms,
    with_document,
)
from trackloom.session import cached, new_temp_path
from trackloom.sources.keyed import KeyedTable
from trackloom.sources.replay import replay_unordered
from trackloom.sources.tables import Tables
from trackloom.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch

SESSION_GAP_MS = 30 * MS_PER_MINUTE


def session_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the sessions table in ``output``, partitioned by ``days`` (``<first epoch day>_<last epoch day>``)."""
    schema = (
        "account_id string, start_ms bigint, end_ms bigint, events bigint, days string"
    )
    return KeyedTable(
        spark,
        f"{output}/sessions",
        schema,
        ["account_id", "start_ms"],
        partition_by="days",
    )


def _to_epoch_day(timestamp_ms: Column) -> Column:
    return partition_epoch_day(F.floor(timestamp_ms / MS_PER_DAY))


def build_partial_sessions(messages: DataFrame) -> DataFrame:
    """Pre-aggregate events into partial sessions by account and time bucket.

    Each bucket is one session gap wide, so an account's events within it always belong to the same session.
    Pre-aggregation happens before any shuffle and limits each account, even a bot, to 48 rows per day.
    """
    events = select_evaluated_once(
        with_document(messages),
        field_text(ACCOUNT_FIELD).alias("account_id"),
        event_time_ms().alias("instant"),
    )
    return (
        events.filter((F.col("account_id") != "") & F.isnotnull("instant"))
        .groupBy("account_id", F.floor(F.col("instant") / SESSION_GAP_MS).alias("slot"))
        .agg(
            F.min("instant").alias("start_ms"),
            F.max("instant").alias("end_ms"),
            F.count("*").alias("events"),
        )
        .drop("slot")
    )


def merge_sessions(
    existing_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Merge each account's existing and partial sessions that are at most one session gap apart."""
    account_window = Window.partitionBy("account_id").orderBy("start_ms")
    session_cutoff_ms = (
        F.max("end_ms").over(account_window.rowsBetween(Window.unboundedPreceding, -1))
        + SESSION_GAP_MS
    )
    return (
        existing_sessions.drop("days")
        .unionByName(partial_sessions)
        .withColumn("opens", F.col("start_ms") > session_cutoff_ms)
        .withColumn("session", F.count_if("opens").over(account_window))
        .groupBy("account_id", "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("events").alias("events"),
        )
        .withColumn(
            "days",
            F.concat_ws(
                "_", _to_epoch_day(F.col("start_ms")), _to_epoch_day(F.col("end_ms"))
            ),
        )
    )


def _affected_partitions(table: KeyedTable, partial_sessions: DataFrame) -> list[str]:
    """Return the partitions whose sessions could merge with ``partial_sessions``."""
    boundary_day = F.explode(
        F.array(
            _to_epoch_day(F.col("start_ms") - SESSION_GAP_MS),
            _to_epoch_day(F.col("end_ms") + SESSION_GAP_MS),
        )
    )
    affected_days = (
        partial_sessions.select(boundary_day.alias("day"))
        .agg(F.sort_array(F.collect_set("day")))
        .first()[0]
    )

    def is_affected(partition: str) -> bool:
        first_day, last_day = map(int, partition.split("_"))
        return bisect_left(affected_days, first_day) < bisect_left(
            affected_days, last_day + 1
        )

    return [
        partition for partition in table.layers.partitions if is_affected(partition)
    ]


def start_sessions(
    messages: DataFrame, output: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a streaming query that maintains each account's sessions.

    There is no watermark: a late event still extends or merges any sessions within one session gap of it.
    Each micro-batch reads only its own accounts from the affected partitions, upserts the sessions that changed,
    and deletes those superseded by a merge.
    """
    table = session_table(messages.sparkSession, output)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if table.layers.has_batch(batch_id):
            return
        with cached(build_partial_sessions(batch)) as partial_sessions:
            accounts = partial_sessions.select("account_id").distinct()
            with cached(
                table.read(
                    _affected_partitions(table, partial_sessions), matching=accounts
                )
            ) as existing_sessions:
                table.update(
                    existing_sessions,
                    merge_sessions(existing_sessions, partial_sessions),
                    batch_id,
                )

    return start_foreach_batch(messages, upsert_batch, f"{output}/checkpoint", trigger)


def stream_account_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int | None = None,
) -> DataFrame:
    """Replay the stored events as a stream and return all play sessions, including open ones."""
    output = output or new_temp_path(spark, "sessions")
    replay_unordered(
        Tables(spark, data_dir),
        output,
        lambda messages: start_sessions(messages, output),
        segments,
    )
    return session_table(spark, output).read().drop("days")
