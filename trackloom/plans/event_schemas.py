"""Schema profiling over all events: fields, types, nested paths, schema drift and similar schemas.

These jobs group events by their original name, before aliasing.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackloom.conventions import NAME_FIELD
from trackloom.functions.expressions import flag_first_occurrences
from trackloom.functions.json_values import json_type, members_of, text_form
from trackloom.functions.nested_paths import extract_paths
from trackloom.functions.times import utc_day
from trackloom.operators.events import explode_fields, parse_named_events
from trackloom.operators.similarity import find_similar_sets
from trackloom.session import materialize, materialize_with_metric
from trackloom.sources.tables import Tables


def _count_events_per_group(field_counts: DataFrame, *group_keys: str) -> DataFrame:
    """Derive each group's event count from its count of the name field, which every named event has."""
    return (
        field_counts.filter(F.col("field") == NAME_FIELD)
        .groupBy(*group_keys)
        .agg(F.sum("events").alias("total"))
    )


def _is_majority() -> Column:
    return 2 * F.col("events") > F.col("total")


def infer_event_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each event type's schema, with JSON type frequencies and the maximum string length per field.

    ``share`` is relative to all events with that name, so a field's shares sum to 1 minus its missing rate.
    """
    fields = explode_fields(
        parse_named_events(Tables(spark, data_dir).messages()), "event_name"
    )
    string_length = F.when(
        F.col("json_type") == "string", F.length(text_form(F.col("value")))
    )
    field_counts = materialize(
        fields.withColumn("json_type", json_type(F.col("value")))
        .groupBy("event_name", "field", "json_type")
        .agg(F.count("*").alias("events"), F.max(string_length).alias("max_length"))
    )
    return field_counts.join(
        _count_events_per_group(field_counts, "event_name"), "event_name"
    ).select(
        "event_name",
        "field",
        "json_type",
        "events",
        (F.col("events") / F.col("total")).alias("share"),
        "max_length",
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which producers added a field, dropped it or changed its type.

    A field's daily type is its type in the majority of that day's events with the same name. It is compared with
    the type on the previous day that had events with that name.
    """
    events = parse_named_events(Tables(spark, data_dir).messages()).withColumn(
        "day", utc_day("arrived_at")
    )
    field_counts = materialize(
        explode_fields(events, "event_name", "day")
        .groupBy(
            "event_name", "day", "field", json_type(F.col("value")).alias("json_type")
        )
        .agg(F.count("*").alias("events"))
    )
    day_window = Window.partitionBy("event_name").orderBy("day")
    active_days = _count_events_per_group(
        field_counts, "event_name", "day"
    ).withColumns(
        {
            "before": F.lag("day").over(day_window),
            "after": F.lead("day").over(day_window),
        }
    )
    majority_types = field_counts.join(active_days, ["event_name", "day"]).filter(
        _is_majority()
    )
    join_keys = ["event_name", "field", "arrival_day", "previous_day"]
    old_types = majority_types.filter(F.isnotnull("after")).select(
        "event_name", "field", "after", "day", "json_type"
    )
    new_types = majority_types.filter(F.isnotnull("before")).select(
        "event_name", "field", "day", "before", "json_type"
    )
    return (
        old_types.toDF(*join_keys, "old_type")
        .join(new_types.toDF(*join_keys, "new_type"), join_keys, "full")
        .fillna("none", ["old_type", "new_type"])
        .filter(F.col("old_type") != F.col("new_type"))
    )


def find_alias_candidates(
    spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find pairs of event names with similar field sets that could share a rule.

    Each name's set contains the fields present in most of its events, excluding fields common to most names.
    """
    events = parse_named_events(Tables(spark, data_dir).messages())
    field_counts, name_count = materialize_with_metric(
        explode_fields(events, "event_name")
        .groupBy("event_name", "field")
        .agg(F.count("*").alias("events")),
        F.count_if(F.col("field") == NAME_FIELD),
    )
    majority_fields = field_counts.join(
        _count_events_per_group(field_counts, "event_name"), "event_name"
    ).filter(_is_majority())
    common_fields = (
        majority_fields.groupBy("field").count().filter(2 * F.col("count") > name_count)
    )
    field_sets = (
        majority_fields.join(common_fields, "field", "left_anti")
        .select("event_name", "field")
        .toDF("name", "element")
    )
    return find_similar_sets(field_sets, threshold)


def discover_nested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event field paths at any depth, including inside JSON-encoded strings, to find data that flat rules miss.

    Paths are slash-separated keys with ``*`` for array elements. Returns occurrence and event counts per path and type.
    """
    events = parse_named_events(Tables(spark, data_dir).messages()).withColumn(
        "fields", members_of(F.col("document"))
    )
    # Paths from two fields of an event can only collide if a key contains a slash, so only then deduplicate by ID.
    may_collide = F.array_join(F.map_keys("fields"), "").contains("/")
    value, kind = F.col("value"), F.col("kind")
    fields = (
        events.withColumn("clashing_id", F.when(may_collide, F.col("message_id")))
        .select("event_name", "clashing_id", F.explode("fields"))
        .withColumns({"path": F.concat(F.lit("/"), "key"), "kind": json_type(value)})
        .withColumn(
            "text", F.when(kind.isin("string", "array", "object"), text_form(value))
        )
    )
    leaf = F.array(
        F.struct(F.struct("path", "kind").alias("value"), F.lit(True).alias("is_first"))
    )
    may_be_nested = (kind == "array") | F.col("text").contains("{")
    paths = F.when(
        may_be_nested,
        flag_first_occurrences(extract_paths(F.col("path"), value, F.col("text"))),
    ).otherwise(leaf)
    return (
        fields.select("event_name", "clashing_id", paths.alias("found"))
        .select("event_name", "clashing_id", F.inline_outer("found"))
        .groupBy("event_name", "value.path", "value.kind", "clashing_id")
        .agg(F.count("*").alias("occurrences"), F.count_if("is_first").alias("events"))
        .groupBy("event_name", "path", "kind")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum(F.when(F.isnull("clashing_id"), F.col("events")).otherwise(1)).alias(
                "events"
            ),
        )
    )
