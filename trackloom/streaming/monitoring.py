"""Streaming conversion metrics: hourly record counts and alerts on high reject rates per rule key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackloom.functions.times import filing_day, utc_day
from trackloom.operators.normalizer import BROKEN_RULE, EMITTED, REJECTED, Normalizer
from trackloom.operators.records import RecordReader
from trackloom.session import cached, new_temp_path
from trackloom.sources.replay import Replay, replay_unordered
from trackloom.sources.tables import Tables
from trackloom.sources.versioned import VersionedTable
from trackloom.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch
from trackloom.streaming.live_rules import LiveRules

_WINDOW_SCHEMA = "rule_key string, window_start timestamp, tried bigint, rejected bigint, broken bigint, day date"


def hourly_count_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table in ``output`` that :func:`start_hourly_counts` maintains."""
    schema = "rule_key string, record_hour string, records bigint, last_arrival timestamp, month string"
    return VersionedTable(
        spark, f"{output}/hourly_counts", schema, partition_by="month"
    )


def _aggregate_hourly(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("rule_key", "record_hour", "month").agg(
        F.sum("records").alias("records"), F.max("last_arrival").alias("last_arrival")
    )


def start_hourly_counts(
    messages: DataFrame, rules: DataFrame, output: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Count records per rule key and event-time hour, merging each batch into the stored counts exactly once.

    The table is the only state and there is no watermark, so arbitrarily late events still update their hour.
    """
    table = hourly_count_table(messages.sparkSession, output)
    reader = RecordReader()
    records_df = reader.converted(
        messages, reader.normalizer(rules), "rule_key", "arrived_at"
    ).select(
        "rule_key",
        F.substring("time", 1, len("yyyy-MM-dd HH")).alias("record_hour"),
        F.lit(1).alias("records"),
        F.col("arrived_at").alias("last_arrival"),
        F.substring(
            filing_day(F.col("record_day")).cast("string"), 1, len("yyyy-MM")
        ).alias("month"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            _aggregate_hourly(batch_df),
            lambda stored, new: _aggregate_hourly(stored.unionByName(new)),
            batch_id,
        )

    return start_foreach_batch(records_df, merge_batch, f"{output}/checkpoint", trigger)


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int | None = None,
) -> DataFrame:
    """Replay the stored events through the current rules and return the final hourly counts."""
    tables, output = Tables(spark, data_dir), output or new_temp_path(spark, "hourly")
    rules = tables.current_rules()
    replay_unordered(
        tables,
        output,
        lambda messages: start_hourly_counts(messages, rules, output),
        segments,
    )
    return hourly_count_table(spark, output).read().drop("month")


def alert_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table in ``output`` that :func:`start_reject_alerts` maintains."""
    return VersionedTable(spark, f"{output}/alerts", _WINDOW_SCHEMA, partition_by="day")


def _window_counts(outcomes_df: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    return (
        outcomes_df.filter(outcome.isin(EMITTED, *REJECTED))
        .groupBy(
            "rule_key",
            F.window("arrived_at", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            ),
        )
        .agg(
            F.count("*").alias("tried"),
            F.count_if(outcome != EMITTED).alias("rejected"),
            F.count_if(outcome == BROKEN_RULE).alias("broken"),
        )
        .withColumn("day", utc_day("window_start"))
    )


def _merge_window_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("tried", "rejected", "broken")]
    return (
        stored.unionByName(new)
        .groupBy("rule_key", "window_start", "day")
        .agg(*sum_exprs)
    )


def start_reject_alerts(
    messages: DataFrame, rules: LiveRules, output: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Maintain an alert for each rule key and one-hour sliding window where over 50% of conversions are rejected.

    An alert is raised as soon as the threshold is exceeded, without waiting for the window to close, and is cleared if
    later events in that window bring the reject rate back to 50% or below.
    """
    spark = messages.sparkSession
    windows_table = VersionedTable(
        spark, f"{output}/windows", _WINDOW_SCHEMA, partition_by="day"
    )
    alerts_table = alert_table(spark, output)

    def update_alerts(
        batch_df: DataFrame, normalizer: Normalizer, batch_id: int
    ) -> None:
        with cached(_window_counts(normalizer.outcomes(batch_df))) as counts_df:
            affected_days = windows_table.partitions_of(counts_df)
            windows_table.merge(
                counts_df, _merge_window_counts, batch_id, affected_days
            )
        alerts_table.replace(
            windows_table.read(affected_days).filter(
                2 * F.col("rejected") > F.col("tried")
            ),
            affected_days,
        )

    return rules.start(messages, update_alerts, trigger=trigger)


def stream_reject_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int | None = None,
) -> DataFrame:
    """Replay the stored events and rule changes, and return the alerts still active at the end."""
    tables = Tables(spark, data_dir)
    output = output or new_temp_path(spark, "alerts")
    replay = Replay.of(tables, output, segments, feeds=["rule_changes"])
    rules = LiveRules(
        spark,
        output,
        tables.snapshot_rules,
        replay.stream("rule_changes"),
        Normalizer.for_members,
    )
    replay.play(start_reject_alerts(replay.stream(), rules, output))
    return alert_table(spark, output).read().drop("day")
