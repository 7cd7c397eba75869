"""Audit a deployment's correctness and delivery latency using its input and output topics.

No ID links a delivery to its source message, so they are matched on a composite *record key*: account, event name
and event time as strings, each empty if missing. Keys can be heavily skewed, especially the all-empty key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.conventions import ACCOUNT_MEMBER, NAME_MEMBER, TIME_MEMBER
from trackloom.functions.expressions import or_empty
from trackloom.functions.times import utc_day
from trackloom.operators import mapping
from trackloom.operators.events import canonical_text, with_document
from trackloom.operators.normalizer import Normalizer
from trackloom.operators.records import stored_member
from trackloom.operators.stripes import with_running_aggregate
from trackloom.session import materialize
from trackloom.sources.tables import Tables

_RECORD_KEY_FIELDS = {
    "account_id": ACCOUNT_MEMBER,
    "event_name": NAME_MEMBER,
    "event_time": TIME_MEMBER,
}


def _parsed(df: DataFrame, json_column: str, *extra_columns: str | Column) -> DataFrame:
    """Select ``extra_columns`` and the record key from rows whose ``json_column`` is a JSON object."""
    key_columns = (
        or_empty(stored_member(member)).alias(name)
        for name, member in _RECORD_KEY_FIELDS.items()
    )
    return (
        with_document(df, json_column)
        .filter(F.isnotnull("document"))
        .select(*extra_columns, *key_columns)
    )


def reconcile(expected: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare ``expected`` records with ``deliveries`` and return the record keys with discrepancies.

    Records are compared by parsed value. Each side is projected to record keys and digests before any shuffle,
    then the two are unioned and aggregated instead of joined, so hot keys do not cause skew.
    """
    digest = F.unhex(F.sha2(canonical_text(), 256)).alias("digest")
    combined = _parsed(
        expected.select("message_id", "record"), "record", "message_id", digest
    ).unionByName(
        _parsed(deliveries, "payload", "record_id", digest).distinct(),
        allowMissingColumns=True,
    )
    counts_by_record = combined.groupBy(*_RECORD_KEY_FIELDS, "digest").agg(
        F.count("message_id").alias("expected"),
        F.count("record_id").alias("delivered"),
        F.min("message_id").alias("first_message_id"),
        F.min("record_id").alias("first_record_id"),
    )
    n_expected = F.col("expected")
    n_delivered = F.col("delivered")
    n_matched = F.col("matched")
    counts_by_key = counts_by_record.groupBy(*_RECORD_KEY_FIELDS).agg(
        F.sum(n_expected).alias("expected"),
        F.sum(n_delivered).alias("delivered"),
        F.sum(F.least(n_expected, n_delivered)).alias("matched"),
        F.sum(
            F.when(
                (n_expected > 0) & (n_delivered > n_expected), n_delivered - n_expected
            ).otherwise(0)
        ).alias("doubled"),
        F.min("first_message_id").alias("first_message_id"),
        F.min("first_record_id").alias("first_record_id"),
    )
    n_missing = n_expected - n_matched
    n_unrecognized = n_delivered - n_matched - F.col("doubled")
    n_altered = F.least(n_missing, n_unrecognized)
    return counts_by_key.filter(
        (n_expected > n_matched) | (n_delivered > n_matched)
    ).select(
        *_RECORD_KEY_FIELDS,
        "expected",
        "delivered",
        "matched",
        "doubled",
        n_altered.alias("altered"),
        (n_missing - n_altered).alias("lost"),
        (n_unrecognized - n_altered).alias("unexpected"),
        "first_message_id",
        "first_record_id",
    )


def reconcile_output_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered records with those expected from the input to find lost, duplicate and altered output.

    Each event is converted with the rule in effect on arrival. Returns one row per record key with a discrepancy.
    Deliveries of an expected record are ``matched`` up to the expected count and ``doubled`` beyond it. Missing records
    and unrecognized deliveries are paired as ``altered``; the remainder are ``lost`` or ``unexpected``, respectively.
    """
    tables = Tables(spark, data_dir)
    expected = Normalizer(tables.rule_versions()).records(
        tables.for_parsing("audit_input")
    )
    return reconcile(expected, tables.for_parsing("audit_output"))


def _compute_latencies(expected: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the milliseconds from each expected record's arrival to the next delivery with its key, or null.

    Unions both sides into one timeline and computes a striped running minimum of delivery time, newest first.
    """
    timeline = materialize(expected.unionByName(deliveries, allowMissingColumns=True))
    # On timestamp ties, deliveries sort first because their message_id is null.
    newest_first = [
        F.coalesce("arrived_at", "delivered_at").desc(),
        "message_id",
        "record_id",
    ]
    with_next_delivery = with_running_aggregate(
        timeline, list(_RECORD_KEY_FIELDS), newest_first, F.min, "delivered_at"
    )
    latency_us = F.unix_micros(F.least("in_stripe", "before_stripe")) - F.unix_micros(
        "arrived_at"
    )
    latency_ms = F.call_function("div", latency_us, F.lit(1000)).alias("ms")
    day = utc_day("arrived_at").alias("arrival_day")
    return with_next_delivery.filter(F.isnotnull("message_id")).select(
        day, "rule_key", latency_ms
    )


def _compute_percentiles(latencies: DataFrame) -> DataFrame:
    """Compute exact percentiles from the cumulative count over each group's distinct latencies."""
    keys = ["arrival_day", "rule_key"]
    counts = latencies.groupBy(*keys, "ms").agg(
        F.count("*").alias("expected"), F.count("ms").alias("answered")
    )
    ranked = with_running_aggregate(
        materialize(counts), keys, ["ms"], F.sum, "answered"
    )
    running_count = F.col("in_stripe") + F.coalesce("before_stripe", F.lit(0))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * running_count >= percent * F.col("in_group"), F.col("ms"))
        ).alias(f"p{percent}_ms")

    return ranked.groupBy(keys).agg(
        F.sum("expected").alias("expected"),
        F.sum("answered").alias("answered"),
        percentile(50),
        percentile(99),
        F.max("ms").alias("max_ms"),
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency from the input topic to the output topic, per arrival day and rule key.

    An ``expected`` record is ``answered`` by the first delivery with the same key at or after its arrival, with no
    time limit. The p50, p99 and maximum latencies are exact, and null if no record has a matching delivery.
    """
    tables = Tables(spark, data_dir)
    normalizer = Normalizer.for_members(
        tables.rule_versions(), *_RECORD_KEY_FIELDS.values()
    )
    emitted = normalizer.emitted(tables.for_parsing("audit_input"))
    key_columns = (
        or_empty(mapping.member(member)).alias(name)
        for name, member in _RECORD_KEY_FIELDS.items()
    )
    deliveries = _parsed(
        tables.for_parsing("audit_output"), "payload", "record_id", "delivered_at"
    )
    return _compute_percentiles(
        _compute_latencies(
            emitted.select("message_id", "arrived_at", "rule_key", *key_columns),
            deliveries,
        )
    )
