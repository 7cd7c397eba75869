"""Rule-independent data quality checks on raw traffic: clock skew, late-arriving events and upstream data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackloom.conventions import (
    ACCOUNT_FIELD,
    DEFAULTS,
    MS_PER_DAY,
    MS_PER_HOUR,
    MS_PER_MINUTE,
    TIME_FIELD,
)
from trackloom.functions.expressions import or_empty
from trackloom.functions.json_values import parse_plain_integer
from trackloom.functions.times import utc_day
from trackloom.operators.events import (
    events_of,
    field_text,
    prefilter_by_keywords,
    parse_named_events,
    select_evaluated_once,
    event_time_ms,
    with_document,
)
from trackloom.operators.stripes import with_stripe
from trackloom.sources.tables import Tables

# Event fields holding the unshifted time in epoch seconds, the game server, and the item whose count changed.
SECONDS_FIELD = "time"
SERVER_FIELD = "group_id"
ITEM_FIELD = "item_id"


def clock_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per server and day, that event times lead the unshifted time by the offset the conversion assumes.

    ``comparable`` counts events that have both timestamps, and ``agreeing`` counts those with exactly the expected
    offset. ``usual_offset`` is the most frequent offset, in seconds.
    """
    shifted_seconds = F.call_function(
        "div", parse_plain_integer(field_text(TIME_FIELD)), F.lit(1000)
    )
    offset = F.col("offset")
    event_count = F.col("events")
    return (
        events_of(Tables(spark, data_dir).messages())
        .groupBy(
            utc_day("arrived_at").alias("arrival_day"),
            or_empty(field_text(SERVER_FIELD)).alias("server"),
            (shifted_seconds - parse_plain_integer(field_text(SECONDS_FIELD))).alias(
                "offset"
            ),
        )
        .agg(F.count("*").alias("events"))
        .groupBy("arrival_day", "server")
        .agg(
            F.sum(event_count).alias("events"),
            F.sum(F.when(offset.isNotNull(), event_count).otherwise(0)).alias(
                "comparable"
            ),
            F.sum(
                F.when(
                    offset == DEFAULTS.clock_shift_ms // 1000, event_count
                ).otherwise(0)
            ).alias("agreeing"),
            F.max_by(
                offset, F.when(offset.isNotNull(), F.struct(event_count, -offset))
            ).alias("usual_offset"),
        )
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per rule key, to size the lookback window for reprocessing daily output.

    Delays are bucketed as early (negative), minute, hour or day (shorter than that unit), or later (a day or more).
    """
    events = parse_named_events(Tables(spark, data_dir).messages())
    delay = F.col("delay")
    delay_bucket = (
        F.when(delay < 0, "early")
        .when(delay < MS_PER_MINUTE, "minute")
        .when(delay < MS_PER_HOUR, "hour")
        .when(delay < MS_PER_DAY, "day")
        .otherwise("later")
    )
    return (
        select_evaluated_once(
            events,
            "rule_key",
            (F.unix_millis("arrived_at") - event_time_ms()).alias("delay"),
        )
        .filter(delay.isNotNull())
        .groupBy("rule_key", delay_bucket.alias("band"))
        .agg(
            F.count("*").alias("events"),
            F.min(delay).alias("min_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def extract_counter_changes(messages: DataFrame) -> DataFrame:
    """Extract deduplicated item count changes per account, with ``place`` as their sort key."""
    old_field, new_field = DEFAULTS.count_fields
    columns = {
        "account_id": field_text(ACCOUNT_FIELD),
        "item_id": field_text(ITEM_FIELD),
        "time": parse_plain_integer(field_text(TIME_FIELD)),
        "old_count": parse_plain_integer(field_text(old_field)),
        "new_count": parse_plain_integer(field_text(new_field)),
    }
    events = with_document(prefilter_by_keywords(messages, old_field))
    return (
        select_evaluated_once(
            events,
            "message_id",
            *(column.alias(name) for name, column in columns.items()),
        )
        .dropna()
        .filter((F.col("account_id") != "") & (F.col("item_id") != ""))
        .groupBy(*columns)
        .agg(F.min("message_id").alias("message_id"))
        .select(
            "account_id",
            "item_id",
            F.struct("time", "message_id").alias("place"),
            "old_count",
            "new_count",
        )
    )


def _merge_runs(runs: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each group's consecutive runs of changes into one, adding the gaps between runs to the totals."""
    previous_count = F.lag("new_count").over(
        Window.partitionBy(*group_cols).orderBy("place")
    )
    return (
        runs.withColumn(
            "jump", F.coalesce(F.col("old_count") - previous_count, F.lit(0))
        )
        .groupBy(*group_cols)
        .agg(
            F.min("place").alias("place"),
            F.min_by("old_count", "place").alias("old_count"),
            F.max_by("new_count", "place").alias("new_count"),
            F.sum("changes").alias("changes"),
            (F.sum("gaps") + F.count_if(F.col("jump") != 0)).alias("gaps"),
            F.sum(F.col("unexplained") + F.col("jump")).alias("unexplained"),
        )
    )


def find_counter_gaps(changes: DataFrame) -> DataFrame:
    """Summarize, per account and item, the changes whose ``old_count`` differs from the previous ``new_count``.

    Aggregation runs in two stages, within bounded-size stripes and then across them, to avoid skew from hot keys
    such as bot accounts.
    """
    key_cols = ("account_id", "item_id")
    initial_runs = with_stripe(changes, "stripe", *key_cols, "place").withColumns(
        {"changes": F.lit(1), "gaps": F.lit(0), "unexplained": F.lit(0)}
    )
    return _merge_runs(
        _merge_runs(initial_runs, *key_cols, "stripe"), *key_cols
    ).select(
        *key_cols,
        "changes",
        "gaps",
        "unexplained",
        F.col("new_count").alias("last_count"),
    )


def counter_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect upstream event loss from item count discrepancies between consecutive changes.

    Retries are deduplicated. Per account and item, ``gaps`` is the number of discrepancies and ``unexplained`` is
    their sum.
    """
    return find_counter_gaps(
        extract_counter_changes(Tables(spark, data_dir).messages())
    )
