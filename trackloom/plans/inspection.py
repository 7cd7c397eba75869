"""Jobs that expose individual conversion steps for debugging output records.

The ``convert_*`` jobs return one row per event and mapping of the relevant kind. They include every event whose
current rule is usable, even if another mapping in that rule rejects the event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom import kinds
from trackloom.conventions import DEFAULTS, TYPE_MEMBER
from trackloom.functions import conversions
from trackloom.functions.expressions import lookup_constant
from trackloom.functions.json_values import members_of, parse_object
from trackloom.operators import mapping
from trackloom.operators.events import (
    events_of,
    parse_named_events,
    event_time_ms,
    with_column_evaluated_once,
)
from trackloom.operators.joins import Lookup
from trackloom.operators.normalizer import Normalizer, explode_results, is_effective_at
from trackloom.sources.tables import Tables


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event name and distinct field count of each message that is exactly one JSON object."""
    return events_of(Tables(spark, data_dir).messages()).select(
        "message_id",
        "event_name",
        F.size(members_of(F.col("document"))).alias("field_count"),
    )


def rule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its current rule on the aliased name, dropping events without rule text."""
    tables = Tables(spark, data_dir)
    rules = (
        tables.current_rules()
        .filter(F.isnotnull("ta_format"))
        .select(
            F.col("event_name").alias("rule_key"),
            "rule_version",
            F.length("ta_format").alias("rule_length"),
        )
    )
    return (
        Lookup(rules)
        .join(parse_named_events(tables.messages()), ["rule_key"])
        .select("message_id", "event_name", "rule_key", "rule_version", "rule_length")
    )


def lookup_rules_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each event's rule version as of arrival time and as of event time.

    The versions can differ for late-arriving events. Events without rule text on arrival are dropped.
    ``event_time_version`` is null if the event time cannot be parsed or precedes the first version.
    """
    tables = Tables(spark, data_dir)
    rule_versions = Lookup(
        tables.rule_versions().select(
            F.col("event_name").alias("rule_key"),
            F.col("rule_version").alias("version"),
            F.isnotnull("ta_format").alias("has_text"),
            "valid_from",
            "valid_to",
        )
    )
    events = parse_named_events(tables.messages()).withColumn(
        "happened_at", F.timestamp_millis(event_time_ms())
    )
    as_of_arrival = (
        rule_versions.join(
            events, ["rule_key"], condition=is_effective_at(F.col("arrived_at"))
        )
        .filter("has_text")
        .select(
            "message_id",
            "rule_key",
            "happened_at",
            F.col("version").alias("rule_version"),
        )
    )
    return rule_versions.join(
        as_of_arrival,
        ["rule_key"],
        "left",
        condition=is_effective_at(F.col("happened_at")),
    ).select(
        "message_id",
        "rule_key",
        "rule_version",
        F.col("version").alias("event_time_version"),
    )


def project_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records in long format: one row per member, with its section, JSON type and value as text."""
    tables = Tables(spark, data_dir)
    emitted = Normalizer(tables.current_rules()).emitted(tables.messages())
    # Index directly into the member arrays. Position -1 is the injected #type, which overrides any set by the rule.
    position = F.col("position")
    is_record_type = position < 0
    target = F.get("targets", position)
    result = F.get("results", position)
    return (
        emitted.withColumn(
            "position", F.explode(F.sequence(F.lit(-1), F.array_size("results") - 1))
        )
        .filter(is_record_type | (F.isnotnull(result) & (target != TYPE_MEMBER)))
        .select(
            "message_id",
            F.coalesce(target, F.lit(TYPE_MEMBER)).alias("target"),
            F.when(position < F.col("top_level_count"), "top")
            .otherwise("properties")
            .alias("section"),
            F.coalesce(F.get("json_types", position), F.lit("string")).alias(
                "json_type"
            ),
            F.coalesce(result, F.lit(DEFAULTS.record_type)).alias("value_text"),
        )
    )


def _apply_mappings(spark: SparkSession, data_dir: str, *only_kinds: str) -> DataFrame:
    """Apply only mappings of the given kinds, dropping events whose current rule has none."""
    tables = Tables(spark, data_dir)
    outcomes = Normalizer(tables.current_rules(), only_kinds=only_kinds).outcomes(
        tables.messages()
    )
    return outcomes.filter(F.array_size("targets") > 0)


def mapping_results(
    spark: SparkSession, data_dir: str, *only_kinds: str, note: Column | None = None
) -> DataFrame:
    """Return one row per event and mapping of the given kinds, with its ``status`` and output ``text``.

    ``note`` is an array with one element per mapping. It adds a column of metadata not derivable from the result.
    """
    events = _apply_mappings(spark, data_dir, *only_kinds)
    extra_columns = {}
    if note is not None:
        # Evaluate outside the generator, where even a note that rarely reads the document would parse every event.
        events = events.withColumn("notes", note)
        extra_columns = {"note": F.col("notes")}
    results = explode_results(
        events, "message_id", "event_name", "rule_key", **extra_columns
    )
    return results.withColumns(
        {
            "status": conversions.status(F.col("result")),
            "text": conversions.value_or_null(F.col("result")),
        }
    )


def convert_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text produced by each String mapping and whether it was truncated."""
    may_be_truncated = F.octet_length(F.array_join("results", "")) >= DEFAULTS.text_cut
    truncated_flags = F.when(
        may_be_truncated,
        mapping.map_sources(lambda _, text: conversions.is_too_long(text, DEFAULTS)),
    )
    return mapping_results(
        spark, data_dir, kinds.STRING, note=F.coalesce(truncated_flags, F.array())
    ).select(
        "message_id",
        "target",
        F.col("text").alias("value_text"),
        F.col("note").eqNullSafe(True).alias("truncated"),
    )


def convert_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact integer produced by each Number mapping, distinguishing missing from invalid values."""
    return mapping_results(spark, data_dir, kinds.NUMBER).select(
        "message_id",
        "target",
        "status",
        F.col("text").cast(conversions.INTEGER).alias("value_number"),
    )


def convert_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value that each Boolean mapping parses from the supported representations."""
    return mapping_results(spark, data_dir, kinds.BOOLEAN).select(
        "message_id",
        "target",
        "status",
        F.col("text").cast("boolean").alias("value_flag"),
    )


def convert_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local time produced by each Date mapping and the offset produced by each Zone mapping."""
    tag_by_kind = {kind: tag for tag, kind in kinds.TOP_LEVEL_TAGS.items()}
    return mapping_results(spark, data_dir, kinds.DATE, kinds.ZONE).select(
        "message_id",
        "target",
        lookup_constant(F.col("kind"), tag_by_kind).alias("tag"),
        "status",
        F.col("text").alias("value_text"),
    )


def _convert_arrays(spark: SparkSession, data_dir: str, from_pairs: bool) -> DataFrame:
    is_object_flags = mapping.map_sources(
        lambda _, text: F.isnotnull(parse_object(text))
    )
    return (
        mapping_results(spark, data_dir, kinds.LIST, note=is_object_flags)
        .filter(F.col("note") == from_pairs)
        .select(
            "message_id",
            "target",
            "status",
            F.from_json("text", "array<string>").alias("elements"),
        )
    )


def convert_pair_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrays that Array mappings build from wrapped single-member objects."""
    return _convert_arrays(spark, data_dir, from_pairs=True)


def convert_delimited_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrays that Array mappings parse from comma-terminated text."""
    return _convert_arrays(spark, data_dir, from_pairs=False)


def convert_wrapped_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrays passed through from wrapper objects keyed by the source field name."""
    return mapping_results(spark, data_dir, kinds.WRAPPED_ARRAY).select(
        "message_id",
        "target",
        "status",
        F.json_array_length("text").alias("element_count"),
        F.col("text").alias("array_json"),
    )


def convert_nested_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested objects that sub-rules build from flat event fields."""
    return mapping_results(spark, data_dir, kinds.NESTED_OBJECT).select(
        "message_id",
        "target",
        "status",
        F.array_size(F.json_object_keys("text")).alias("member_count"),
        F.col("text").alias("object_json"),
    )


def convert_change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each increase or decrease label with the old and new counts it was derived from."""
    events = _apply_mappings(spark, data_dir, kinds.NESTED_OBJECT)
    old_count = F.col("counts")[0]
    new_count = F.col("counts")[1]
    direction = conversions.change_direction(old_count, new_count, DEFAULTS)
    return (
        with_column_evaluated_once(
            events,
            "counts",
            mapping.with_fields(lambda read: mapping.counts(read, DEFAULTS)),
        )
        .select("message_id", "counts", F.inline("mappings"))
        .select("message_id", "counts", "target", F.explode("children").alias("child"))
        .filter(F.col("child.kind") == kinds.DIRECTION)
        .select(
            "message_id",
            "target",
            F.col("child.target").alias("child"),
            old_count.alias("old_cnt"),
            new_count.alias("new_cnt"),
            conversions.value_or_null(direction).alias("direction"),
            conversions.status(direction).alias("status"),
        )
    )


def convert_original_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original event names that REMINDTYPE mappings preserve to distinguish events merged by aliasing."""
    return mapping_results(spark, data_dir, kinds.ORIGINAL_NAME).select(
        "message_id",
        "target",
        F.col("text").alias("original_name"),
        "rule_key",
        (F.col("event_name") != F.col("rule_key")).alias("aliased"),
    )
