"""Rule coverage reports: unmapped events, unmapped fields and silently skipped mappings."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom import conventions, kinds
from trackloom.conventions import DEFAULTS
from trackloom.functions.conversions import has_fraction
from trackloom.functions.expressions import or_empty, or_zero, lookup_constant
from trackloom.functions.json_values import json_type, text_form
from trackloom.operators.events import events_of, explode_fields, parse_named_events
from trackloom.operators.joins import Lookup
from trackloom.operators.rule_documents import (
    is_usable,
    mapping_catalog,
    parse_rule_documents,
)
from trackloom.operators.rule_feed import get_latest_changes
from trackloom.session import new_temp_path, materialize
from trackloom.sources.outputs import store
from trackloom.sources.tables import Tables

# The (target, tag) that draft rules assign to each field common to all events.
STANDARD_MAPPINGS = {
    conventions.ACCOUNT_FIELD: (conventions.ACCOUNT_MEMBER, "String"),
    conventions.DEVICE_FIELD: (conventions.DEVICE_MEMBER, "String"),
    conventions.NAME_FIELD: (conventions.NAME_MEMBER, "String"),
    conventions.ADDRESS_FIELD: (conventions.ADDRESS_MEMBER, "String"),
    conventions.TIME_FIELD: (conventions.TIME_MEMBER, "Date"),
}

_SOURCE_READING_KINDS = (
    kinds.STRING,
    kinds.NUMBER,
    kinds.BOOLEAN,
    kinds.DATE,
    kinds.LIST,
    kinds.WRAPPED_ARRAY,
)


def skipped_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mappings that never produce a value because of their tag or mode, with affected event counts.

    ``cause`` is unknown_tag, unknown_mode, or wrong_level if the tag is only valid at the other nesting level.
    """
    tables = Tables(spark, data_dir)
    events = parse_named_events(tables.messages())
    event_counts = events.groupBy(F.col("rule_key").alias("event_name")).agg(
        F.count("*").alias("events")
    )
    cause = (
        F.when(
            (F.col("depth") == 0) & (F.col("tag") == kinds.MODAL_TAG), "unknown_mode"
        )
        .when(F.col("tag").isin(kinds.KNOWN_TAGS), "wrong_level")
        .otherwise("unknown_tag")
    )
    return (
        mapping_catalog(tables.current_rules())
        .filter(F.isnull("kind"))
        .join(event_counts, "event_name", "left")
        .select(
            "event_name",
            "target",
            "depth",
            "child",
            cause.alias("cause"),
            or_zero("events"),
        )
    )


def _normalize_name(column: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters in ``column``."""
    return F.translate(
        F.trim(column), string.ascii_uppercase, string.ascii_lowercase
    ).alias("folded")


def unmapped_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event types dropped because they have no active rule, along with any near-matching rule name.

    ``cause`` is no_name, no_rule or switched_off. A near match differs only in ASCII case and surrounding spaces.
    """
    tables = Tables(spark, data_dir)
    rules = (
        tables.current_rules()
        .select("event_name", F.isnotnull("ta_format"))
        .toDF("rule_key", "is_on")
    )
    near_matches = (
        rules.filter("is_on")
        .groupBy(_normalize_name("rule_key"))
        .agg(F.min("rule_key").alias("near_match"))
    )
    cause = (
        F.when(F.isnull("rule_key"), "no_name")
        .when(F.isnull("is_on"), "no_rule")
        .otherwise("switched_off")
    )
    return (
        events_of(tables.messages())
        .groupBy("rule_key")
        .agg(
            F.count("*").alias("events"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .join(rules, "rule_key", "left")
        .filter(~F.col("is_on").eqNullSafe(True))
        .select("*", _normalize_name("rule_key"))
        .join(near_matches, "folded", "left")
        .withColumns({"cause": cause, "rule_key": or_empty("rule_key")})
        .select("cause", "rule_key", "events", "first_seen", "last_seen", "near_match")
    )


def get_source_fields(rules: DataFrame) -> DataFrame:
    """Return each usable rule's ``rule_key`` and an array of its source fields in ``reads``."""

    def get_mapping_sources(mapping: Column) -> Column:
        return (
            F.when(
                mapping["kind"].isin(*_SOURCE_READING_KINDS), F.array(mapping["source"])
            )
            .when(
                mapping["kind"] == kinds.DIRECTION, F.lit(list(DEFAULTS.count_fields))
            )
            .otherwise(F.array())
        )

    sources_per_mapping = F.transform(
        "mappings",
        lambda m: F.coalesce(
            F.flatten(F.transform(m["children"], get_mapping_sources)),
            get_mapping_sources(m),
        ),
    )
    fields = F.array_compact(
        F.array_append(F.flatten(sources_per_mapping), DEFAULTS.name_field)
    )
    return (
        parse_rule_documents(rules)
        .filter(is_usable())
        .select(F.col("event_name").alias("rule_key"), fields.alias("reads"))
    )


def unmapped_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that producers send but the current usable rules drop.

    ``events`` counts events containing the field, and ``filled`` counts those where it is neither null nor empty.
    """
    tables = Tables(spark, data_dir)
    events = Lookup(get_source_fields(tables.current_rules())).join(
        parse_named_events(tables.messages()), ["rule_key"]
    )
    return (
        explode_fields(events, "rule_key", "arrived_at", "reads")
        .filter(~F.array_contains("reads", F.col("field")))
        .groupBy("rule_key", "field")
        .agg(
            F.count("*").alias("events"),
            F.count_if(text_form(F.col("value")) != "").alias("filled"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def find_orphaned_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that are still active after their row was deleted or renamed and would be lost on a cold start.

    ``events_since`` counts the events that have used the rule since it was orphaned.
    """
    tables = Tables(spark, data_dir)
    active_rules = tables.current_rules().filter(F.isnotnull("ta_format"))
    orphans = Lookup(
        get_latest_changes(tables.read("rule_changes"))
        .filter(~F.col("is_set"))
        .join(active_rules, "event_name", "left_semi")
        .select(
            "event_name",
            F.when(F.isnull("after"), "deleted").otherwise("renamed").alias("cause"),
            F.col("after.event_name").alias("renamed_to"),
            F.col("arrived_at").alias("orphaned_at"),
        )
    )
    events = parse_named_events(tables.messages()).select(
        "message_id", "arrived_at", F.col("rule_key").alias("event_name")
    )
    event_counts = (
        orphans.join(
            events,
            ["event_name"],
            "left_semi",
            condition=F.col("arrived_at") >= F.col("orphaned_at"),
        )
        .groupBy("event_name")
        .agg(F.count("*").alias("events_since"))
    )
    return orphans.rows.join(event_counts, "event_name", "left").select(
        *orphans.rows.columns, or_zero("events_since")
    )


def propose_mappings(events: DataFrame) -> DataFrame:
    """Propose a target and the narrowest compatible tag for each rule key and field with non-null values."""
    value = F.col("value")
    is_bigint = F.schema_of_variant(value) == "BIGINT"
    is_integral = is_bigint | (
        (json_type(value) == "number") & ~has_fraction(text_form(value))
    )
    source = F.col("field")
    standard_target = lookup_constant(
        source, {name: target for name, (target, _) in STANDARD_MAPPINGS.items()}
    )
    standard_tag = lookup_constant(
        source, {name: tag for name, (_, tag) in STANDARD_MAPPINGS.items()}
    )
    inferred_tag = (
        F.when(F.col("all_whole"), "Number")
        .when(F.col("all_flags"), "Boolean")
        .otherwise("String")
    )
    return (
        explode_fields(events, "rule_key")
        .filter(~F.is_variant_null(value))
        .groupBy("rule_key", "field")
        .agg(
            F.count("*").alias("seen"),
            F.every(is_integral).alias("all_whole"),
            F.every(json_type(value) == "boolean").alias("all_flags"),
        )
        .select(
            "rule_key",
            source.alias("source"),
            F.coalesce(standard_target, source).alias("target"),
            F.coalesce(standard_tag, inferred_tag).alias("tag"),
            "seen",
        )
    )


def build_rule_documents(proposals: DataFrame) -> DataFrame:
    """Build one rule row per rule key from the proposed mappings, adding a time zone offset mapping."""
    zone_mappings = proposals.withColumns(
        {
            "source": F.lit(""),
            "target": F.lit(conventions.ZONE_MEMBER),
            "tag": F.lit("Zone"),
        }
    )
    # If a field name collides with a standard target, the standard mapping takes precedence.
    entry = F.max_by(F.array("source", "tag"), F.col("source") != F.col("target"))
    document = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("target", "entry")))
    )
    return (
        proposals.unionByName(zone_mappings)
        .groupBy("rule_key", "target")
        .agg(entry.alias("entry"))
        .groupBy(F.col("rule_key").alias("event_name"))
        .agg(F.to_json(document).alias("ta_format"))
    )


def draft_missing_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a draft rule to ``<output>/drafts`` for each event type that never had one, and return the mappings.

    Standard fields map to their standard targets. Other fields keep their names and are tagged Number or Boolean if
    all their values fit that type, and String otherwise.
    """
    tables = Tables(spark, data_dir)
    known_keys = Lookup(
        tables.current_rules().select(F.col("event_name").alias("rule_key"))
    )
    proposals = materialize(
        propose_mappings(
            known_keys.join(
                parse_named_events(tables.messages()), ["rule_key"], "left_anti"
            )
        )
    )
    store(
        build_rule_documents(proposals),
        f"{output or new_temp_path(spark, 'drafts')}/drafts",
    )
    return proposals
