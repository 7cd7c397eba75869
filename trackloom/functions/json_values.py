"""Schemaless JSON parsing and serialization.

Parsed JSON is stored as a variant, which preserves each value's JSON type. The *text form* of a string is its
content, and that of any other value is its compact JSON with sorted keys; null has none. Keys are literal: dots are
not path separators. Where Spark would alter a text form, :mod:`trackloom.functions.verbatim` preserves it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackloom.functions.expressions import let, lookup_constant

# JSON types, keyed by the first two letters of the type that Spark reports for a variant.
_JSON_TYPES = {
    "ST": "string",
    "BI": "number",
    "DE": "number",
    "DO": "number",
    "BO": "boolean",
    "OB": "object",
    "AR": "array",
    "VO": "null",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Spark parser limits. Lengths are in characters; only the nesting limit is exclusive.
_MAX_NUMBER_LENGTH = 1000
_MAX_KEY_LENGTH = 50_000
_NESTING_DEPTH_LIMIT = 1000
_MAX_VALUE_BYTES = 16 << 20


def build_number_regex(pattern: str) -> str:
    """Build a regex that captures each JSON number starting with ``pattern`` in group 2.

    Group 1 captures everything since the previous match, so that digits inside strings are skipped.
    """
    return rf'\G((?:[^"\d-]++|{STRING_TOKEN}|(?!{pattern})[-+.\deE]++)*+)({_NUMBER_TOKEN})(?=\s*+[,\]}}])'


def _mask_long_numbers(text: Column) -> Column:
    """Replace numbers that are too long to parse with a placeholder. Their digits are read verbatim instead."""
    long_number_regex = build_number_regex(rf"[-+.\deE]{{{_MAX_NUMBER_LENGTH}}}")
    return F.when(
        F.octet_length(text) > _MAX_NUMBER_LENGTH,
        F.regexp_replace(text, long_number_regex, "$1 1e99"),
    ).otherwise(text)


def exceeds_parser_limits(text: Column) -> Column:
    """Check whether ``text`` is in braces but Spark cannot validate it due to its depth, size or key length."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        return (
            F.when(depth >= _NESTING_DEPTH_LIMIT, depth)
            .when(bracket.isin("[", "{"), depth + 1)
            .otherwise(depth - 1)
        )

    brackets = F.regexp_extract_all(
        F.regexp_replace(text, f"{STRING_TOKEN}?", ""), F.lit(r"[\[\]{}]"), 0
    )
    keys = F.regexp_extract_all(
        text, F.lit(rf"({STRING_TOKEN})\s*+:|{STRING_TOKEN}?"), 1
    )
    is_in_braces = (
        (F.octet_length(text) > _NESTING_DEPTH_LIMIT)
        & text.rlike(r"\A\s*+\{")
        & text.rlike(r"\}\s*+\z")
    )
    return is_in_braces & (
        (F.octet_length(text) > _MAX_VALUE_BYTES)
        | (F.aggregate(brackets, F.lit(0), update_depth) >= _NESTING_DEPTH_LIMIT)
        | F.exists(keys, lambda quoted_key: F.length(quoted_key) - 2 > _MAX_KEY_LENGTH)
    )


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant if it is exactly one strict JSON object, otherwise return null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is parsed as the first
    of two array elements. The second is a sentinel that must be read back: the text's hash, which it cannot contain.

    Requires :func:`trackloom.session.allow_duplicate_keys`.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        _mask_long_numbers(text),
        F.lit(","),
        sentinel.cast("string"),
        F.lit("]"),
    )
    parsed = let(
        F.from_json(wrapped, F.lit("array<variant>"), _STRICT_JSON_OPTIONS),
        lambda pair: F.when(
            F.try_variant_get(F.get(pair, 1), "$", "bigint") == sentinel, F.get(pair, 0)
        ),
    )
    return F.when(text.startswith("{") | text.rlike(r"\A\s+\{"), parsed)


def member_at(value: Column, *keys: str, as_type: str = "variant") -> Column:
    """Return the nested value at the path given by the constant ``keys``, or SQL null if it is missing."""
    return F.try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), as_type
    )


def members_of(value: Column) -> Column:
    """Return an object's members as a map of variants, or null if ``value`` is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def member_texts(value: Column) -> Column:
    """Return an object's members as a map of text forms, or null if ``value`` is not an object."""
    return F.try_variant_get(value, "$", "map<string,string>")


def elements_of(value: Column) -> Column:
    """Return an array's elements as variants, or null if ``value`` is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def element_texts(value: Column) -> Column:
    """Return an array's elements as text forms, or null if ``value`` is not an array."""
    return F.try_variant_get(value, "$", "array<string>")


def text_form(value: Column) -> Column:
    """Return a value's text form, or null if it is missing or JSON null."""
    return F.try_variant_get(value, "$", "string")


def json_type(value: Column) -> Column:
    """Return the JSON type name (null, boolean, number, string, array or object), or SQL null for a missing value."""
    return lookup_constant(F.substring(F.schema_of_variant(value), 1, 2), _JSON_TYPES)


def is_number(value: Column) -> Column:
    """Check whether a value is a JSON number. Return SQL null for a missing value."""
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def parse_plain_integer(text: Column) -> Column:
    """Parse a string of 1 to 15 ASCII digits as a bigint. Return null for anything else."""
    return F.regexp_extract(text, r"\A\d{1,15}\z", 0).try_cast("bigint")


def escape(text: Column) -> Column:
    """Escape ``text`` for use inside a JSON string literal."""
    escaped = F.regexp_replace(F.to_json(F.array(text)), r'\A\["|"\]\z', "")
    return F.when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(text)


def build_json_object(*members: Column) -> Column:
    """Build a JSON object from ``"key":value`` strings or arrays of them, skipping nulls."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
