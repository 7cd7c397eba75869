"""Parse topic messages into events."""

from __future__ import annotations

import re
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.conventions import DEFAULTS, TIME_FIELD, Conventions
from trackloom.functions.expressions import let, null_if_empty, lookup_constant
from trackloom.functions.json_values import (
    member_at,
    member_texts,
    members_of,
    parse_object,
    parse_plain_integer,
    text_form,
)
from trackloom.functions.lenient import strict_json
from trackloom.functions.plain_json import plain_name
from trackloom.functions.verbatim import (
    marked,
    marked_members,
    may_be_altered,
    unmarked,
    with_canonical_numbers,
)
from trackloom.session import allow_duplicate_keys


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter and join condition that it pushes down.
    Wrapping the expression in a generator prevents this.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def select_evaluated_once(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Select expensive columns without re-evaluating them in later filters; see :func:`with_column_evaluated_once`."""
    return rows.select(F.inline(F.array(F.struct(*columns))))


@cache
def _parsed(column: str) -> Column:
    return parse_object(F.col(column))


@cache
def _parse_verbatim(column: str) -> Column:
    return F.when(
        F.isnotnull("document") & may_be_altered(F.col(column)),
        F.try_parse_json(marked(F.col(column))),
    )


def _repair_rejected_json(
    parsed_df: DataFrame, column: str, is_rejected: Column
) -> DataFrame:
    """Reparse rejected text after converting it to strict JSON. On success, replace it and set ``respelled``."""
    retry_result = let(
        strict_json(F.col(column)),
        lambda text: F.struct(text.alias("text"), parse_object(text).alias("document")),
    )
    retried_df = with_column_evaluated_once(
        parsed_df, "second_try", F.when(is_rejected, retry_result)
    )
    is_repaired = F.isnotnull("second_try.document")
    return retried_df.withColumns(
        {
            "respelled": is_repaired,
            column: F.when(is_repaired, F.col("second_try.text")).otherwise(
                F.col(column)
            ),
            "document": F.coalesce("document", "second_try.document"),
        }
    ).drop("second_try")


def with_document(
    rows: DataFrame,
    column: str = "payload",
    lenient: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Parse the JSON in ``column`` into ``document``, which is null unless the text is a JSON object.

    Also adds ``verbatim``, a copy parsed with markers that preserve the original text. It is null except for the few
    documents that parsing may alter. Rows that do not match the condition ``only`` are left unparsed.
    """
    allow_duplicate_keys(rows.sparkSession)
    only = F.lit(True) if only is None else only
    parsed_df = with_column_evaluated_once(
        rows, "document", F.when(only, _parsed(column))
    )
    if lenient:
        parsed_df = _repair_rejected_json(
            parsed_df, column, only & F.isnull("document")
        )
    return parsed_df.withColumn("verbatim", _parse_verbatim(column))


def field(*keys: str) -> Column:
    """Return the value of a top-level or nested field of a parsed row, or SQL null if it is missing."""
    return member_at(F.col("document"), *keys)


@cache
def field_text(*keys: str) -> Column:
    """Return a :func:`field` as text."""
    parsed_text, marked_text = (
        member_at(F.col(name), *keys, as_type="string")
        for name in ("document", "verbatim")
    )
    return F.when(F.isnull("verbatim"), parsed_text).otherwise(unmarked(marked_text))


@cache
def field_texts() -> Column:
    """Return a map from field name to text value for all fields of a parsed row."""
    exact_texts = F.transform_values(
        marked_members(F.col("verbatim")), lambda _, value: unmarked(text_form(value))
    )
    return F.when(F.isnull("verbatim"), member_texts(F.col("document"))).otherwise(
        exact_texts
    )


def canonical_text() -> Column:
    """Serialize a parsed row so that two rows are equal if and only if their values and JSON types match."""
    exact_text = with_canonical_numbers(unmarked(text_form(F.col("verbatim"))))
    return F.when(F.isnull("verbatim"), text_form(F.col("document"))).otherwise(
        exact_text
    )


def event_time_ms(conventions: Conventions = DEFAULTS) -> Column:
    """Return the event time in epoch milliseconds, or null if the time field is not a plain integer."""
    return parse_plain_integer(field_text(TIME_FIELD)) - conventions.clock_shift_ms


def _with_event_name(
    events: DataFrame, event_name: Column, conventions: Conventions
) -> DataFrame:
    named_df = with_column_evaluated_once(events, "event_name", event_name)
    name = F.col("event_name")
    return named_df.withColumn(
        "rule_key", F.coalesce(lookup_constant(name, dict(conventions.aliases)), name)
    )


def parse_messages(
    messages: DataFrame, conventions: Conventions = DEFAULTS
) -> DataFrame:
    """Add ``document``, ``event_name`` and ``rule_key`` to every message. All three are null for non-events."""
    parsed_df = with_document(messages, lenient=conventions.lenient)
    return _with_event_name(parsed_df, field_text(conventions.name_field), conventions)


def with_event_names(
    messages: DataFrame, conventions: Conventions = DEFAULTS
) -> DataFrame:
    """Like :func:`parse_messages`, but skip parsing named events in plain JSON, as conversion does not need it.

    Their ``document`` is null; use :func:`event_document` to parse it on demand.
    """
    scanned_df = with_column_evaluated_once(
        messages, "plain_name", plain_name(F.col("payload"), conventions.name_field)
    )
    parsed_df = with_document(
        scanned_df, lenient=conventions.lenient, only=F.col("plain_name") == ""
    )
    name = F.coalesce(
        null_if_empty(F.col("plain_name")), field_text(conventions.name_field)
    )
    return _with_event_name(parsed_df, name, conventions).drop("plain_name")


def event_document() -> Column:
    """Return the ``document`` of a row from :func:`with_event_names`, parsing the payload if it was skipped."""
    return F.coalesce(
        "document", F.when(F.isnotnull("event_name"), F.try_parse_json("payload"))
    )


def events_of(messages: DataFrame, conventions: Conventions = DEFAULTS) -> DataFrame:
    """Parse messages and keep those that are JSON objects."""
    return parse_messages(messages, conventions).filter(F.isnotnull("document"))


def parse_named_events(
    messages: DataFrame, conventions: Conventions = DEFAULTS
) -> DataFrame:
    """Parse messages and keep those that have an event name."""
    return parse_messages(messages, conventions).filter(F.isnotnull("event_name"))


def explode_fields(events: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Return one row per event and top-level field, with ``keep_cols``, ``field`` and ``value``."""
    return events.select(
        *keep_cols, F.explode(members_of(F.col("document"))).alias("field", "value")
    )


def explode_field_texts(events: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Return one row per event and top-level field, with ``keep_cols``, ``field`` and its value as ``text``."""
    return events.select(*keep_cols, F.explode(field_texts()).alias("field", "text"))


def prefilter_by_keywords(messages: DataFrame, *keywords: str) -> DataFrame:
    """Filter out, without parsing, messages that cannot contain any of ``keywords`` as a key or string value.

    JSON can only encode these keywords literally or with ``\\u`` escapes, so there are no false negatives.
    """
    if not all(re.fullmatch(r"\w+", keyword) for keyword in keywords):
        raise ValueError(
            f"only letters, digits and underscores can be searched for: {keywords}"
        )
    payload = F.col("payload")
    return messages.filter(
        reduce(or_, [payload.contains(text) for text in (*keywords, "\\u")])
    )
