"""Apply a rule's mappings to an event and build the track record from the results.

Rules are treated as data: one expression evaluates every rule, so the query plan does not grow with the rule count.
The expressions here read a parsed event's ``payload``, ``document``, ``verbatim``, ``is_plain``, ``event_name`` and
``rule_key``, and the :func:`rule_columns` of its rule. ``results`` holds each mapping's conversion result, in order.

The larger expressions are built once and cached, since each expression node requires a call into the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackloom import kinds
from trackloom.conventions import PROPERTIES_MEMBER, TYPE_MEMBER, Conventions
from trackloom.functions import conversions
from trackloom.functions.expressions import first_match, let, lookup_constant
from trackloom.functions.json_values import (
    build_json_object,
    escape,
    is_number,
    members_of,
    text_form,
)
from trackloom.functions.plain_json import plain_members
from trackloom.functions.verbatim import marked_members, unmarked
from trackloom.operators.events import event_document, field_texts

FieldReader = Callable[[Column], Column]

_QUOTED_KINDS = [
    kind for kind, json_type in kinds.JSON_TYPES.items() if json_type == "string"
]


def _conversion_step(mapping: Column, *extra_cols: Column) -> Column:
    """Build the struct needed to convert a value: its source field, its kind code and any ``extra_cols``."""
    return F.struct(
        mapping["source"].alias("source"),
        lookup_constant(mapping["kind"], kinds.CODES).alias("code"),
        *extra_cols,
    )


def _json_delimiters(mapping: Column) -> Column:
    """Build the JSON prefix and suffix used to serialize a mapping's value."""
    quote = F.when(mapping["kind"].isin(_QUOTED_KINDS), '"').otherwise("")
    opening = F.concat(F.lit('"'), escape(mapping["target"]), F.lit('":'), quote)
    return F.struct(opening.alias("opening"), quote.alias("closing"))


@cache
def rule_columns() -> dict[str, Column]:
    """Split a rule's ``mappings`` into parallel arrays, so each step copies only what it needs into an event's row.

    A rule's own ``#type`` mapping is converted, and so can fail, but has no JSON delimiters and is never serialized.
    """

    def build_step(mapping: Column) -> Column:
        children = F.transform(
            mapping["children"],
            lambda child: _conversion_step(
                child, _json_delimiters(child).alias("frame")
            ),
        )
        return _conversion_step(mapping, children.alias("children"))

    return {
        "targets": F.col("mappings.target"),
        "kinds": F.col("mappings.kind"),
        "codes": F.transform(
            "mappings.kind", lambda kind: lookup_constant(kind, kinds.CODES)
        ),
        "steps": F.transform("mappings", build_step),
        "frames": F.transform(
            "mappings",
            lambda mapping: F.when(
                mapping["target"] != TYPE_MEMBER, _json_delimiters(mapping)
            ),
        ),
        "json_types": F.transform(
            "mappings.kind", lambda kind: lookup_constant(kind, kinds.JSON_TYPES)
        ),
        "top_level_count": F.array_size(F.array_remove("mappings.is_property", True)),
    }


def switch_on_kind(code: Column, branches: dict[str, Column]) -> Column:
    """Return the branch matching a kind code, or null. Branches are checked in order; only the match is evaluated."""
    return first_match(
        *((code == kinds.CODES[kind], branch) for kind, branch in branches.items())
    )


def source_number(
    source: Column, text: Column, document: Column | None = None
) -> Column:
    """Return ``text``, the text value of the field ``source``, if that field is a JSON number; otherwise null."""
    document = F.col("document") if document is None else document
    return F.when(
        text.rlike(r"\A-?\d")
        & is_number(F.try_element_at(members_of(document), source)),
        text,
    )


def _raw_source_number(source: Column, text: Column) -> Column:
    """Like :func:`source_number`, but skip parsing when ``text`` cannot be a JSON string in the payload."""
    payload = F.col("payload")
    may_be_string = payload.contains(
        F.concat(F.lit('"'), text, F.lit('"'))
    ) | payload.contains("\\u")
    is_unquoted_number = text.rlike(r"\A-?\d[\d.]*+\z") & ~may_be_string
    return first_match(
        (is_unquoted_number, text),
        otherwise=source_number(source, text, event_document()),
    )


def with_fields(func: Callable[[FieldReader], Column]) -> Column:
    """Call ``func`` with a reader that returns any event field as text."""
    is_unmarked = F.isnull("verbatim")

    def to_text(value: Column) -> Column:
        return F.when(is_unmarked, text_form(value)).otherwise(
            unmarked(text_form(value))
        )

    fields = F.when(is_unmarked, members_of(F.col("document"))).otherwise(
        marked_members(F.col("verbatim"))
    )
    return let(
        fields,
        lambda values: func(lambda name: to_text(F.try_element_at(values, name))),
    )


def _with_raw_fields(func: Callable[[FieldReader], Column]) -> Column:
    """Like :func:`with_fields`, but skip variant parsing for plain events, so nested objects keep their keys as is.

    This only affects string conversions, which must use :func:`_exact_text`.
    """
    is_plain = F.col("is_plain")

    def with_texts(texts: Column) -> Column:
        def make_reader(keys: Column) -> FieldReader:
            return lambda name: first_match(
                (
                    is_plain,
                    F.get(
                        F.map_values(texts), F.size(texts) - F.find_in_set(name, keys)
                    ),
                ),
                otherwise=F.try_element_at(texts, name),
            )

        # Search in reverse so that the last occurrence of a duplicate key takes precedence.
        return let(
            F.array_join(F.reverse(F.map_keys(texts)), ","),
            lambda keys: func(make_reader(keys)),
        )

    return let(
        F.when(is_plain, plain_members(F.col("payload"))).otherwise(field_texts()),
        with_texts,
    )


def _exact_text(source: Column, text: Column) -> Column:
    """Return the field ``source`` as text, reserializing it if ``text`` from :func:`_with_raw_fields` is a raw object."""
    parsed_text = text_form(F.try_element_at(members_of(event_document()), source))
    return first_match(
        (text.startswith("{") & F.col("is_plain"), parsed_text), otherwise=text
    )


def _zip_sources(
    mappings: Column, read_field: FieldReader, func: Callable[[Column, Column], Column]
) -> Column:
    return F.zip_with(mappings, F.transform(mappings["source"], read_field), func)


def map_sources(func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(step, text)`` to each of the rule's ``steps`` and its source field's text, returning an array."""
    return with_fields(
        lambda read_field: _zip_sources(F.col("steps"), read_field, func)
    )


def _format_member(frame: Column, result: Column) -> Column:
    """Format a result that needs no escaping as ``"target":value``. Return null if the result is null."""
    return F.concat(frame["opening"], result, frame["closing"])


def _format_escaped_member(frame: Column, result: Column) -> Column:
    return _format_member(
        frame, F.when(frame["closing"] == "", result).otherwise(escape(result))
    )


def counts(read_field: FieldReader, conventions: Conventions) -> Column:
    """Return an event's counts before and after a change as an array of two integers, each null if unparseable."""

    def parse_count(name: Column) -> Column:
        number = let(
            read_field(name),
            lambda text: conversions.to_number(text, _raw_source_number(name, text)),
        )
        return number.try_cast(conversions.INTEGER)

    return F.transform(F.array(*map(F.lit, conventions.count_fields)), parse_count)


def _nested_object(
    children: Column, read_field: FieldReader, conventions: Conventions
) -> Column:
    """Build a nested JSON object from the event's top-level fields. Strings are neither truncated nor aliased."""

    def convert(child: Column, text: Column) -> Column:
        number = _raw_source_number(child["source"], text)
        branches = {
            kinds.STRING: _exact_text(child["source"], text),
            kinds.NUMBER: conversions.to_number(text, number),
            kinds.BOOLEAN: conversions.to_boolean(text, number),
            kinds.DIRECTION: let(
                counts(read_field, conventions),
                lambda pair: conversions.change_direction(
                    pair[0], pair[1], conventions
                ),
            ),
        }
        return switch_on_kind(child["code"], branches)

    return let(
        _zip_sources(children, read_field, convert),
        lambda values: F.when(
            F.array_contains(values, conversions.failure_marker()),
            conversions.failure_marker(),
        ).otherwise(
            build_json_object(
                F.zip_with(children["frame"], values, _format_escaped_member)
            )
        ),
    )


@cache
def results(conventions: Conventions, needed: tuple[str, ...]) -> Column:
    """Return the result of each of the rule's mappings. Kinds not in ``needed`` are omitted from the query plan."""

    def to_string(text: Column) -> Column:
        return conversions.to_string(text, conventions)

    def convert_all(read_field: FieldReader) -> Column:
        def convert(step: Column, code: Column, text: Column) -> Column:
            source = step["source"]
            number = _raw_source_number(source, text)
            is_aliased_name = F.col("is_aliased") & (source == conventions.name_field)
            branches = {
                kinds.STRING: lambda: first_match(
                    (is_aliased_name, F.col("rule_key")),
                    (text.startswith("{"), let(_exact_text(source, text), to_string)),
                    otherwise=to_string(text),
                ),
                kinds.NUMBER: lambda: conversions.to_number(text, number),
                kinds.BOOLEAN: lambda: conversions.to_boolean(text, number),
                kinds.DATE: lambda: conversions.to_time(text, number, conventions),
                kinds.ZONE: lambda: F.lit(str(conventions.zone_offset_hours)),
                kinds.ORIGINAL_NAME: lambda: F.col("event_name"),
                kinds.LIST: lambda: conversions.to_list(text, source, conventions),
                kinds.WRAPPED_ARRAY: lambda: conversions.unwrap_array(
                    text, source, conventions
                ),
                kinds.NESTED_OBJECT: lambda: _nested_object(
                    step["children"], read_field, conventions
                ),
            }
            return switch_on_kind(code, {kind: branches[kind]() for kind in needed})

        return F.zip_with(
            "steps",
            "codes",
            lambda step, code: let(
                read_field(step["source"]), lambda text: convert(step, code, text)
            ),
        )

    return F.when(F.array_size("steps") > 0, _with_raw_fields(convert_all)).otherwise(
        F.array()
    )


def has_failure() -> Column:
    """Return whether any mapping failed to convert its value."""
    return F.array_position("results", conversions.failure_marker()) > 0


@cache
def failed_targets() -> Column:
    """Return the sorted targets of the mappings whose conversion failed."""
    return F.sort_array(
        F.filter(
            "targets",
            lambda _, index: F.get("results", index) == conversions.failure_marker(),
        )
    )


def _value_for_target(array_col: str, target: str) -> Column:
    return F.get(array_col, F.array_position("targets", target).cast("int") - 1)


def member(target: str) -> Column:
    """Return the record's value for ``target`` as text, whether it is a top-level field or a property."""
    return _value_for_target("results", target)


def member_type(target: str) -> Column:
    """Return the JSON type that the rule assigns to ``target``, or null if it has no such mapping."""
    return lookup_constant(_value_for_target("kinds", target), kinds.JSON_TYPES)


def _properties(values: Column) -> Column:
    top_level_count = F.col("top_level_count")
    return F.slice(values, top_level_count + 1, F.array_size(values) - top_level_count)


@cache
def property_count() -> Column:
    """Return the number of properties in a record."""
    # With no match, array_contains returns null only if the array has a null, so most records skip the slow count.
    has_nulls = F.isnull(F.array_contains("results", conversions.failure_marker()))
    return F.when(
        has_nulls, F.array_size(F.array_compact(_properties(F.col("results"))))
    ).otherwise(F.array_size("results") - F.col("top_level_count"))


@cache
def record_json(conventions: Conventions) -> Column:
    """Serialize the track record as JSON. Key order is fixed, so equal records produce identical strings."""
    # A string only needs escaping if the payload contains escapes, or it is an alias or a serialized array or object.
    payload = F.col("payload")
    may_be_nested = payload.contains("[") | F.ltrim(payload, F.lit("{")).contains("{")
    may_need_escapes = F.col("is_aliased") | payload.contains("\\") | may_be_nested
    all_members = F.when(
        may_need_escapes, F.zip_with("frames", "results", _format_escaped_member)
    ).otherwise(F.zip_with("frames", "results", _format_member))
    type_member_json = f"{json.dumps(TYPE_MEMBER)}:{json.dumps(conventions.record_type, ensure_ascii=False)}"
    return let(
        all_members,
        lambda members: build_json_object(
            F.slice(members, 1, F.col("top_level_count")),
            F.lit(type_member_json),
            F.concat(
                F.lit(f"{json.dumps(PROPERTIES_MEMBER)}:"),
                build_json_object(_properties(members)),
            ),
        ),
    )
