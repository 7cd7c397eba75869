"""Parse rule documents, ``{target: [source, tag, mode?], ...}``, into arrays of mappings.

Parsing runs once per rule on the small side of the join, so events are joined to already parsed rules.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom import kinds
from trackloom.conventions import TOP_LEVEL_MARKER
from trackloom.functions.expressions import let, lookup_constant
from trackloom.functions.json_values import element_texts, members_of, parse_object
from trackloom.functions.lenient import strict_json
from trackloom.operators.events import with_column_evaluated_once, with_document

OFF = "off"
USABLE = "usable"


def _parse_child_mapping(entry: Column) -> Column:
    def build_mapping(parts: Column) -> Column:
        return F.struct(
            entry["key"].alias("target"),
            F.get(parts, 0).alias("source"),
            F.get(parts, 1).alias("tag"),
            lookup_constant(F.get(parts, 1), kinds.CHILD_TAGS).alias("kind"),
            F.coalesce(F.array_size(parts), F.lit(0)).alias("arity"),
        )

    return let(element_texts(entry["value"]), build_mapping)


def _parse_mapping(entry: Column, lenient: bool) -> Column:
    def build_mapping(parts: Column) -> Column:
        source, tag, mode = (F.get(parts, index) for index in range(3))
        kind = F.when(
            tag == kinds.MODAL_TAG, lookup_constant(mode, kinds.MODES)
        ).otherwise(lookup_constant(tag, kinds.TOP_LEVEL_TAGS))
        subrule = (
            let(strict_json(source), parse_object) if lenient else parse_object(source)
        )
        children = F.sort_array(
            F.transform(F.map_entries(members_of(subrule)), _parse_child_mapping)
        )
        return F.struct(
            (~entry["key"].contains(TOP_LEVEL_MARKER)).alias("is_property"),
            entry["key"].alias("target"),
            source.alias("source"),
            tag.alias("tag"),
            mode.alias("mode"),
            kind.alias("kind"),
            F.coalesce(F.array_size(parts), F.lit(0)).alias("arity"),
            F.when(kind == kinds.NESTED_OBJECT, children).alias("children"),
        )

    return let(element_texts(entry["value"]), build_mapping)


@cache
def _parse_mappings(lenient: bool) -> Column:
    entries = F.map_entries(members_of(F.col("document")))
    return F.sort_array(
        F.transform(entries, lambda entry: _parse_mapping(entry, lenient))
    )


@cache
def _rule_status() -> Column:
    def has_too_few_elements(entry: Column) -> Column:
        return entry["arity"] < 2

    def is_missing_mode(mapping: Column) -> Column:
        return (mapping["tag"] == kinds.MODAL_TAG) & (mapping["arity"] < 3)

    def has_invalid_subrule(mapping: Column) -> Column:
        children = mapping["children"]
        return (mapping["kind"] == kinds.NESTED_OBJECT) & (
            F.isnull(children) | F.exists(children, has_too_few_elements)
        )

    return (
        F.when(F.isnull("ta_format"), OFF)
        .when(F.isnull("mappings"), "not_object")
        .when(F.exists("mappings", has_too_few_elements), "bad_entry")
        .when(F.exists("mappings", is_missing_mode), "no_mode")
        .when(F.exists("mappings", has_invalid_subrule), "bad_subrule")
        .otherwise(USABLE)
    )


def parse_rule_documents(rules: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse and validate the rule document in ``ta_format``, adding ``status`` and ``mappings``.

    ``status`` is off, usable, or the first validation error among not_object, bad_entry, no_mode and bad_subrule.
    ``mappings`` is null unless the rule is usable; top-level targets come first, then properties, each sorted by
    target. A mapping's ``kind`` is null if its tag or mode is not recognized at its nesting level. With ``lenient``,
    rules and subrules may use non-standard JSON.
    """
    parsed_df = with_column_evaluated_once(
        with_document(rules, "ta_format", lenient), "mappings", _parse_mappings(lenient)
    )
    validated_df = with_column_evaluated_once(parsed_df, "status", _rule_status())
    return validated_df.select(
        *rules.columns,
        "status",
        F.when(is_usable(), F.col("mappings")).alias("mappings"),
    )


def is_usable() -> Column:
    """Return whether the row's rule can be applied."""
    return F.col("status") == USABLE


def is_broken() -> Column:
    """Return whether the row's rule document failed validation."""
    return ~F.col("status").isin(OFF, USABLE)


def mapping_catalog(rules: DataFrame) -> DataFrame:
    """Flatten the usable rules into one row per mapping (depth 0) and per child of a nested object (depth 1)."""
    parent_row = F.struct(
        F.lit(0).alias("depth"),
        F.lit("").alias("child"),
        F.when(F.isnull("children"), F.col("source")).alias("source"),
        "tag",
        "mode",
        "kind",
    )
    child_rows = F.transform(
        "children",
        lambda child: F.struct(
            F.lit(1).alias("depth"),
            child["target"].alias("child"),
            child["source"].alias("source"),
            child["tag"].alias("tag"),
            F.lit(None).cast("string").alias("mode"),
            child["kind"].alias("kind"),
        ),
    )
    rows = F.concat(F.array(parent_row), F.coalesce(child_rows, F.array()))
    return (
        parse_rule_documents(rules)
        .select("event_name", F.inline("mappings"))
        .select("event_name", "target", F.inline(rows))
    )
