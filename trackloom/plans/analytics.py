"""Game analytics metrics over track records, computed directly from raw events using the current rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackloom import conventions, kinds
from trackloom.conventions import ACCOUNT_MEMBER, DEFAULTS, DEVICE_MEMBER, NAME_MEMBER
from trackloom.functions.expressions import (
    flag_first_occurrences,
    null_if_empty,
    or_empty,
)
from trackloom.functions.json_values import parse_plain_integer
from trackloom.functions.times import record_day
from trackloom.operators.events import prefilter_by_keywords
from trackloom.operators.joins import salted_join
from trackloom.operators.mapping import member_type
from trackloom.operators.normalizer import Normalizer, explode_results
from trackloom.operators.records import RecordReader
from trackloom.session import materialize
from trackloom.sources.tables import Tables

# Event names for account registration, payment and match completion.
REGISTER_EVENT = "register"
PAYMENT_EVENT = "order_paid"
MATCH_EVENT = "match_result"


def _load_records(
    tables: Tables, reader: RecordReader, *extra_cols: Column
) -> DataFrame:
    return reader.converted(
        tables.messages(), reader.normalizer(tables.current_rules()), *extra_cols
    )


def _load_records_for_rule(
    tables: Tables, rule_key: str, reader: RecordReader, *extra_cols: Column
) -> DataFrame:
    """Like :func:`_load_records`, but for one rule key, filtering out other messages before parsing."""
    rule = tables.current_rules().filter(F.col("event_name") == rule_key)
    return reader.converted(
        prefilter_by_keywords(tables.messages(), *DEFAULTS.names_of(rule_key)),
        reader.normalizer(rule),
        *extra_cols,
    )


def daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct active, new and paying accounts per day.

    Days are based on event time, so a late-arriving event updates a past day. New and paying accounts are those
    with a registration or a payment on that day.
    """
    reader = RecordReader(
        account_id=ACCOUNT_MEMBER, device_id=DEVICE_MEMBER, event_name=NAME_MEMBER
    )
    account_id = null_if_empty(F.col("account_id"))
    return (
        _load_records(Tables(spark, data_dir), reader)
        .groupBy("record_day")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(account_id).alias("accounts"),
            F.count_distinct(null_if_empty(F.col("device_id"))).alias("devices"),
            F.count_distinct(
                F.when(F.col("event_name") == REGISTER_EVENT, account_id)
            ).alias("new_accounts"),
            F.count_distinct(
                F.when(F.col("event_name") == PAYMENT_EVENT, account_id)
            ).alias("paying_accounts"),
        )
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for daily registration cohorts from archived and new records.

    An account's cohort is the day of its first registration. ``retention`` is the fraction of that cohort with any
    record ``day_offset`` days later.
    """
    tables = Tables(spark, data_dir)
    reader = RecordReader(account_id=ACCOUNT_MEMBER, event_name=NAME_MEMBER)
    # Pre-aggregate to at most one row per account and day, regardless of the account's record volume.
    active_days = (
        reader.archived(tables.deliveries())
        .unionByName(_load_records(tables, reader))
        .filter(F.col("account_id") != "")
        .groupBy("account_id", "record_day")
        .agg(F.max(F.col("event_name") == REGISTER_EVENT).alias("registered"))
    )
    cohort_day = F.min(F.when(F.col("registered"), F.col("record_day"))).over(
        Window.partitionBy("account_id")
    )
    return (
        active_days.withColumn("cohort_day", cohort_day)
        .filter(F.col("record_day") >= F.col("cohort_day"))
        .groupBy(
            "cohort_day", F.datediff("record_day", "cohort_day").alias("day_offset")
        )
        .agg(F.count("*").alias("accounts"))
        .withColumn(
            "cohort_size", F.max("accounts").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("accounts") / F.col("cohort_size"))
    )


def reminder_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts at each step of the reminder funnel (subscribed, reminded, returned) by subscription day.

    Each step is a min or max aggregate per account, which avoids sorting an account's records.
    """
    reader = RecordReader(account_id=ACCOUNT_MEMBER, step="remind_type")
    records = materialize(
        _load_records_for_rule(
            Tables(spark, data_dir), conventions.REMINDER_RULE, reader
        )
        .filter(F.col("account_id") != "")
        .distinct()
    )

    def get_step_time(step: str) -> Column:
        return F.when(F.col("step") == step, F.col("time"))

    subscribers = (
        records.groupBy("account_id")
        .agg(
            F.min(get_step_time(conventions.REMINDER_SUBSCRIBED)).alias(
                "subscribed_at"
            ),
            F.max(get_step_time(conventions.REMINDER_RETURNED)).alias("last_return"),
        )
        .filter(F.isnotnull("subscribed_at"))
    )
    return (
        salted_join(records, subscribers, "account_id", salt_by="time")
        .filter(F.col("time") >= F.col("subscribed_at"))
        .groupBy("account_id", "subscribed_at", "last_return")
        .agg(F.min(get_step_time(conventions.REMINDER_SENT)).alias("reminded_at"))
        .groupBy(record_day(F.col("subscribed_at")).alias("subscribe_day"))
        .agg(
            F.count("*").alias("subscribed"),
            F.count("reminded_at").alias("reminded"),
            F.count_if(F.col("last_return") >= F.col("reminded_at")).alias("returned"),
        )
    )


def item_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily gains and spending per item from the records' nested ``change`` objects.

    Rows are grouped by the record's direction label, which treats a zero change as a decrease; ``unchanged`` counts
    those records.
    """
    reader = RecordReader(account_id=ACCOUNT_MEMBER, change="change")
    change_fields = ("item", "direction", "before", "after")
    return (
        _load_records(
            Tables(spark, data_dir), reader, member_type("change").alias("change_type")
        )
        .filter(F.col("change_type") == "object")
        .select(
            "record_day",
            "account_id",
            F.json_tuple("change", *change_fields).alias(*change_fields),
        )
        .withColumn(
            "amount",
            parse_plain_integer(F.col("after")) - parse_plain_integer(F.col("before")),
        )
        .dropna(subset=["item", "direction", "amount"])
        .groupBy("record_day", "item", "direction")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("amount") == 0).alias("unchanged"),
            F.sum("amount").alias("net_change"),
            F.count_distinct(null_if_empty(F.col("account_id"))).alias("accounts"),
        )
    )


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise finished matches by day and game mode.

    A ``teammate`` of ``0`` or an empty string means no teammate. Averages exclude missing and non-numeric values.
    """
    measures = ("duration", "score")
    reader = RecordReader(**{name: name for name in ("mode", "teammate", *measures)})
    type_columns = [member_type(name).alias(f"{name}_type") for name in measures]

    def average_measure(name: str) -> Column:
        return F.avg(
            F.when(F.col(f"{name}_type") == "number", F.col(name).try_cast("double"))
        ).alias(f"avg_{name}")

    return (
        _load_records_for_rule(
            Tables(spark, data_dir), MATCH_EVENT, reader, *type_columns
        )
        .groupBy("record_day", or_empty("mode").alias("mode"))
        .agg(
            F.count("*").alias("matches"),
            F.count_if(~F.col("teammate").isin("", "0")).alias("with_teammate"),
            *map(average_measure, measures),
        )
    )


def top_list_elements(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the most frequent elements (heroes, rewards, goods) of each converted list property.

    ``occurrences`` counts every appearance and determines the rank; ``records`` counts an element once per list.
    """
    tables = Tables(spark, data_dir)
    emitted = Normalizer.for_members(tables.current_rules()).emitted(tables.messages())
    rank_window = Window.partitionBy("rule_key", "target").orderBy(
        F.desc("occurrences"), "element"
    )
    return (
        explode_results(
            emitted.filter(F.array_contains("kinds", kinds.LIST)), "rule_key"
        )
        .filter(F.col("kind") == kinds.LIST)
        .select(
            "rule_key",
            "target",
            F.inline(flag_first_occurrences(F.from_json("result", "array<string>"))),
        )
        .groupBy("rule_key", "target", F.col("value").alias("element"))
        .agg(F.count("*").alias("occurrences"), F.count_if("is_first").alias("records"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select("rule_key", "target", "position", "element", "occurrences", "records")
    )
