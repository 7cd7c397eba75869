"""Diagnostics for dropped events: top failing source values and suggested rule rollbacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackloom import kinds
from trackloom.conventions import DEFAULTS
from trackloom.functions import conversions
from trackloom.functions.expressions import or_zero
from trackloom.operators import mapping
from trackloom.operators.events import field_texts, with_column_evaluated_once
from trackloom.operators.normalizer import (
    BAD_VALUE,
    Normalizer,
    explode_results,
    is_emitted,
)
from trackloom.operators.rule_documents import (
    is_broken,
    is_usable,
    parse_rule_documents,
)
from trackloom.sources.tables import Tables


def _mapping_source_fields(entry: Column) -> Column:
    """Return a ``(child, source, child_kind)`` struct for each field read by a mapping or its children."""

    def field_struct(child: Column, source: Column, kind: Column) -> Column:
        return F.struct(
            child.alias("child"), source.alias("source"), kind.alias("child_kind")
        )

    def child_fields(child: Column) -> Column:
        count_fields = F.array(*map(F.lit, DEFAULTS.count_fields))
        sources = F.when(child["kind"] == kinds.DIRECTION, count_fields).otherwise(
            F.array(child["source"])
        )
        return F.transform(
            sources, lambda source: field_struct(child["target"], source, child["kind"])
        )

    null_string = F.lit(None).cast("string")
    direct_fields = F.array(field_struct(null_string, entry["source"], null_string))
    return F.coalesce(
        F.flatten(F.transform(entry["children"], child_fields)), direct_fields
    )


def _is_failure_cause() -> Column:
    """Return a predicate matching the source fields that caused their mapping to fail."""
    text = F.col("value_text")
    kind = F.col("child_kind")
    number = mapping.source_number(F.col("source"), text)
    return (
        F.when(F.isnull("child"), True)
        .when(
            kind == kinds.NUMBER,
            conversions.to_number(text, number) == conversions.failure_marker(),
        )
        .when(
            kind == kinds.BOOLEAN,
            conversions.to_boolean(text, number) == conversions.failure_marker(),
        )
        .when(
            kind == kinds.DIRECTION,
            F.isnull(conversions.value_or_null(conversions.to_number(text, number))),
        )
    )


def top_failing_values(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the most frequently rejected source values for each active mapping and each nested child mapping.

    The values show whether the rule or the producer needs fixing. ``child`` is null for a single-field mapping.
    A direction mapping reports each unparseable count field as its ``source``. A null ``value_text`` means the field
    was missing or null.
    """
    tables = Tables(spark, data_dir)
    outcomes = Normalizer.for_members(tables.current_rules()).outcomes(
        tables.messages()
    )
    event_cols = ["rule_key", "message_id", "document", "verbatim"]
    source_fields = (
        explode_results(
            outcomes.filter(F.col("outcome") == BAD_VALUE),
            *event_cols,
            entry=F.col("mappings"),
        )
        .filter(F.col("result") == conversions.failure_marker())
        .select(*event_cols, "target", F.inline(_mapping_source_fields(F.col("entry"))))
    )
    rank_window = Window.partitionBy("rule_key", "target", "child").orderBy(
        F.desc("events"), "source", "value_text"
    )
    return (
        with_column_evaluated_once(
            source_fields, "value_text", F.try_element_at(field_texts(), "source")
        )
        .filter(_is_failure_cause())
        .groupBy("rule_key", "target", "child", "source", "value_text")
        .agg(
            F.count("*").alias("events"), F.min("message_id").alias("first_message_id")
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select(
            "rule_key",
            "target",
            "child",
            "position",
            "source",
            "value_text",
            "events",
            "first_message_id",
        )
    )


def last_usable_versions(versions: DataFrame) -> DataFrame:
    """Return the last usable version, if any, of each currently broken rule, and when that version was replaced."""
    fallback = F.struct(
        "rule_version", "ta_format", F.col("valid_to").alias("replaced_at")
    )
    return (
        parse_rule_documents(versions)
        .groupBy("event_name")
        .agg(
            F.max_by(is_broken(), "rule_version").alias("is_broken"),
            F.max(F.when(is_usable(), fallback)).alias("last"),
        )
        .filter("is_broken")
        .select("event_name", "last.*")
    )


def suggest_rule_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a rollback version for each broken rule, with counts of lost and recoverable events.

    Events are counted from the time that version was replaced. A rule that was never usable has a null
    ``rule_version`` and ``replaced_at``; all of its events count as lost and none as recoverable.
    """
    tables = Tables(spark, data_dir)
    normalizer = Normalizer.for_members(last_usable_versions(tables.rule_versions()))
    recovery_counts = (
        normalizer.outcomes(tables.messages())
        .filter(
            F.isnotnull("status")
            & (F.isnull("replaced_at") | (F.col("arrived_at") >= F.col("replaced_at")))
        )
        .groupBy("rule_key")
        .agg(F.count("*").alias("lost"), F.count_if(is_emitted()).alias("recoverable"))
    )
    return normalizer.rules.join(recovery_counts, "rule_key", "left").select(
        "rule_key",
        "rule_version",
        "replaced_at",
        or_zero("lost"),
        or_zero("recoverable"),
    )
