"""Forecast hourly volume per event type, as a baseline for detecting traffic spikes and producer outages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trackloom.conventions import MS_PER_HOUR
from trackloom.functions.expressions import or_zero
from trackloom.functions.times import epoch_ms
from trackloom.operators.events import parse_named_events
from trackloom.session import materialize_with_metric
from trackloom.sources.tables import Tables

TRAINING_START = datetime(2025, 3, 1, tzinfo=timezone.utc)
HOURS_PER_WEEK = 7 * 24

# Prior strength: at this event count, a key's seasonal pattern has the same weight as the global pattern.
_PRIOR_EVENTS = 2000


def _slots(hour: Column) -> dict[str, tuple[Column, int]]:
    """Return the slot index of ``hour`` and the number of slots for the daily and weekly cycles."""
    return {
        "daily": (F.pmod(hour, 24), 24),
        "weekly": (F.pmod(F.floor(hour / 24), 7), 7),
    }


def _aggregate_seasonal_pattern(hour: Column, event_count: Column) -> Column:
    """Aggregate hourly event counts into a struct of their ``total`` and an array of per-slot sums for each cycle."""
    cycle_sums = [
        F.array(
            *(
                F.sum(F.when(slot == index, event_count).otherwise(0))
                for index in range(slot_count)
            )
        ).alias(cycle)
        for cycle, (slot, slot_count) in _slots(hour).items()
    ]
    return F.struct(F.sum(event_count).alias("total"), *cycle_sums)


def _seasonal_factor(hour: Column, key_pattern: Column, global_pattern: Row) -> Column:
    """Return the multiplier on mean volume for ``hour``, shrinking ``key_pattern`` toward ``global_pattern``."""
    factor = F.lit(1.0)
    for cycle, (slot, slot_count) in _slots(hour).items():
        global_shares = F.lit(
            [
                (count or 0) / (global_pattern["total"] or 1)
                for count in global_pattern[cycle]
            ]
        )
        smoothed_count = F.get(
            key_pattern[cycle], slot.cast("int")
        ) + _PRIOR_EVENTS * F.get(global_shares, slot.cast("int"))
        factor = (
            factor
            * slot_count
            * smoothed_count
            / (key_pattern["total"] + _PRIOR_EVENTS)
        )
    return factor


def forecast_hours(
    events: DataFrame, training_start: datetime, training_weeks: int
) -> DataFrame:
    """Return hourly ``expected`` and ``actual`` counts for the week after training, per rule key seen in training.

    The forecast is the key's hourly mean multiplied by hour-of-day and day-of-week factors. Both factors are shrunk
    toward the global seasonality, so that low-volume keys do not overfit to noise.
    """
    start_ms = epoch_ms(training_start)
    training_hours = training_weeks * HOURS_PER_WEEK
    last_hour = training_hours + HOURS_PER_WEEK - 1
    hour, key_pattern = F.col("hour"), F.col("own")
    pattern_agg = _aggregate_seasonal_pattern(
        hour, F.when(hour < training_hours, F.col("actual")).otherwise(0)
    )
    hourly_counts, global_pattern = materialize_with_metric(
        events.withColumn(
            "hour", F.floor((F.unix_millis("arrived_at") - start_ms) / MS_PER_HOUR)
        )
        .filter(hour.between(0, last_hour))
        .groupBy("rule_key", "hour")
        .agg(F.count("*").alias("actual")),
        pattern_agg,
    )
    return (
        hourly_counts.groupBy("rule_key")
        .agg(pattern_agg.alias("own"))
        .filter(key_pattern["total"] > 0)
        .withColumn(
            "hour", F.explode(F.sequence(F.lit(training_hours), F.lit(last_hour)))
        )
        .join(hourly_counts, ["rule_key", "hour"], "left")
        .select(
            "rule_key",
            F.timestamp_millis(start_ms + hour.cast("bigint") * MS_PER_HOUR).alias(
                "hour_start"
            ),
            or_zero("actual"),
            (
                key_pattern["total"]
                / training_hours
                * _seasonal_factor(hour, key_pattern, global_pattern)
            ).alias("expected"),
        )
    )


def forecast_event_volume(
    spark: SparkSession,
    data_dir: str,
    training_start: datetime = TRAINING_START,
    training_weeks: int = 3,
) -> DataFrame:
    """Return forecast and actual hourly event counts per rule key for the week after the training period."""
    return forecast_hours(
        parse_named_events(Tables(spark, data_dir).messages()),
        training_start,
        training_weeks,
    )
