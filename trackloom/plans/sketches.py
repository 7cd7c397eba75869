"""Approximate aggregations using mergeable sketches, which shuffle a few KB per group and task at any row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom import kinds
from trackloom.conventions import ACCOUNT_MEMBER, NAME_MEMBER
from trackloom.functions.conversions import INTEGER
from trackloom.operators.events import (
    events_of,
    explode_field_texts,
    parse_named_events,
)
from trackloom.operators.records import RecordReader
from trackloom.plans.inspection import mapping_results
from trackloom.session import (
    SKETCH_AGGREGATION_CONF,
    default_options,
    new_temp_path,
    materialize,
)
from trackloom.sources.outputs import store
from trackloom.sources.tables import Tables

# HyperLogLog with 2^13 registers: a standard error of about 1.2%, and nearly exact counts for small sets.
_HLL_LG_CONFIG_K = 13

# Frequent-item counts are off by at most 3.5 / 1024 of the total, well within the reporting threshold's margin.
_MAX_TRACKED_VALUES = 768
_MIN_REPORTED_FREQUENCY = 0.015


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a non-null column. Values are hashed first so that empty strings are counted too."""
    return F.hll_sketch_agg(F.xxhash64(col_name), _HLL_LG_CONFIG_K)


def _materialize_sketches(df: DataFrame) -> DataFrame:
    """Materialize a sketch aggregation with settings tuned for a few thousand groups."""
    with default_options(df.sparkSession, SKETCH_AGGREGATION_CONF):
        return materialize(df)


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each field per rule key, to distinguish identifiers from categorical fields."""
    return _materialize_sketches(
        explode_field_texts(
            parse_named_events(Tables(spark, data_dir).messages()), "rule_key"
        )
        .filter(F.isnotnull("text"))
        .groupBy("rule_key", "field")
        .agg(
            F.count("*").alias("filled"),
            F.hll_sketch_estimate(_distinct_sketch("text")).alias("distinct_estimate"),
        )
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each field's heavy hitters: every value with a frequency of at least 2%, and none below 1%."""
    top_values = F.call_function(
        "approx_top_k", F.col("text"), F.lit(100), F.lit(_MAX_TRACKED_VALUES)
    )
    field_stats = _materialize_sketches(
        explode_field_texts(events_of(Tables(spark, data_dir).messages()))
        .filter(F.isnotnull("text"))
        .groupBy("field")
        .agg(F.count("*").alias("field_total"), top_values.alias("values"))
    )
    return (
        field_stats.select(
            "field",
            "field_total",
            F.inline("values").alias("value_text", "count_estimate"),
        )
        .filter(
            F.col("count_estimate") >= _MIN_REPORTED_FREQUENCY * F.col("field_total")
        )
        .select("field", "value_text", "field_total", "count_estimate")
    )


def approx_number_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of each Number mapping's output within 0.1% rank error. Min and max are exact."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    number = F.col("text").cast(INTEGER)
    stats = _materialize_sketches(
        mapping_results(spark, data_dir, kinds.NUMBER)
        .filter(F.isnotnull("text"))
        .groupBy("rule_key", "target")
        .agg(
            F.count("*").alias("value_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.percentile_approx(
                number.cast("double"), list(quantiles.values()), 1000
            ).alias("quantiles"),
        )
    )
    return stats.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(quantiles)}
    ).drop("quantiles")


def daily_account_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a mergeable ``accounts`` sketch per event name and record day. Duplicates do not affect the sketches."""
    return (
        RecordReader(event_name=NAME_MEMBER, account_id=ACCOUNT_MEMBER)
        .archived(deliveries)
        .filter((F.col("event_name") != "") & (F.col("account_id") != ""))
        .groupBy("event_name", "record_day")
        .agg(_distinct_sketch("account_id").alias("accounts"))
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """For each daily sketch, estimate distinct accounts for that day and for the seven-day window ending on it."""
    daily_count = F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("accounts")))
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("event_name", F.date_add("record_day", "age").alias("record_day"))
        .agg(
            daily_count.alias("accounts_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts_7d"),
        )
        .filter(F.isnotnull("accounts_1d"))
    )


def approx_rolling_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each archived event's daily and seven-day reach, saving the sketches to ``<output>/daily_accounts``."""
    sketches = daily_account_sketches(Tables(spark, data_dir).deliveries())
    with default_options(spark, SKETCH_AGGREGATION_CONF):
        return estimate_weekly_reach(
            store(sketches, f"{output or new_temp_path(spark, 'reach')}/daily_accounts")
        )
