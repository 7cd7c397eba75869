"""Fast path for JSON that Spark's ``from_json`` parses losslessly, at a fraction of the cost of a variant.

An object is *plain* if it is short, shallow, single-line strict JSON with ASCII keys and numbers that round-trip
unchanged. It needs neither a check for trailing content nor :mod:`trackloom.functions.verbatim`.
This only selects the cheaper parser: all other input falls back to the general one.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text within this size cannot exceed the key length limit of Spark's parser.
_MAX_TEXT_BYTES = 50_000

# Java matches an enumerated character class with one table lookup, whereas ranges cost one call each.
_KEY_CHARACTERS = string.ascii_letters + string.digits + "_#$@.- "
_KEY = f'"[{re.escape(_KEY_CHARACTERS)}]+"'
_UNESCAPED = r'[^"\\' + "".join(rf"\x{code:02x}" for code in range(32)) + "]"
_STRING = rf'"{_UNESCAPED}*(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F]|[fF]{{4}})\p{{XDigit}}{{4}}){_UNESCAPED}*)*+"'
_SHORT_DECIMAL = r"-?(?:0|[1-9]\d{0,3})\.\d{0,2}[1-9]"
_INTEGER = r"-?[1-9]\d{0,17}+|0"
_SCALAR = rf"{_STRING}|{_INTEGER}|{_SHORT_DECIMAL}|true|false|null"


def _object_pattern(member: str) -> str:
    return rf'\{{(?:(?:{member})(?:, ?(?=")|(?=\}})))*+\}}'


def _array_pattern(element: str) -> str:
    return rf"\[(?:(?:{element})(?:, ?+(?!\])|(?=\])))*+\]"


def _nested_object_pattern(depth: int, key_regex: str = _KEY) -> str:
    return _object_pattern(f"{key_regex}: ?(?:{_value_pattern(depth, key_regex)})")


def _value_pattern(depth: int, key_regex: str) -> str:
    if not depth:
        return _SCALAR
    return f"{_SCALAR}|{_nested_object_pattern(depth - 1, key_regex)}|{_array_pattern(_value_pattern(depth - 1, key_regex))}"


def _object_with_key_pattern(key: str, value: str, other_values: str) -> str:
    """Build an anchored regex for an object in which every top-level ``key`` has a value matching ``value``."""
    if not re.fullmatch(_KEY, f'"{key}"'):
        return r"\A(?!)()"
    quoted_key = f'"{re.escape(key)}"'
    return (
        r"\A"
        + _object_pattern(
            f"(?!{quoted_key}){_KEY}: ?(?:{other_values})|{quoted_key}: ?{value}"
        )
        + r"\z"
    )


def _is_within_size_limit(text: Column) -> Column:
    return F.octet_length(text) <= _MAX_TEXT_BYTES


def is_plain(text: Column) -> Column:
    """Check whether ``text`` is a plain object."""
    return _is_within_size_limit(text) & text.rlike(rf"\A{_nested_object_pattern(3)}\z")


def is_plain_with_nested_object(text: Column, key: str) -> Column:
    """Check whether ``text`` is a plain object with only objects under ``key`` and only scalars under other keys."""
    return _is_within_size_limit(text) & text.rlike(
        _object_with_key_pattern(key, _nested_object_pattern(2), _SCALAR)
    )


def plain_name(text: Column, key: str) -> Column:
    """Extract the escape-free string under ``key`` from a plain object with no array members.

    Return an empty string for any other input. The key must occur only once across all nesting levels. The long
    pattern is only used for matching, since ``regexp_extract`` compares its whole pattern with the previous one on
    every row.
    """
    if not re.fullmatch(_KEY, f'"{key}"'):
        return F.lit("")
    quoted_key = f'"{re.escape(key)}"'
    other_key = f"(?!{quoted_key}){_KEY}"
    other_member = f'{other_key}:(?:"{_UNESCAPED}*"|{_INTEGER}| ?(?:{_SCALAR}|{_nested_object_pattern(2, other_key)}))'
    name_member = f'{quoted_key}: ?"({_UNESCAPED}*)"'
    has_name = _is_within_size_limit(text) & text.rlike(
        rf"\A\{{(?:{other_member}, ?+)*+{name_member}(?:, ?+{other_member}(?=[,}}]))*+\}}\z"
    )
    return F.when(has_name, F.regexp_extract(text, name_member, 1)).otherwise("")


def wraps_integer_objects(
    text: Column, key: Column, single_members: bool = False
) -> Column:
    """Check whether ``text`` is compact, plain and holds only an array like ``[{"id":1,"n":2}]`` under ``key``."""
    member = f"{_KEY}:(?:{_INTEGER})"
    element = (
        rf"\{{{member}\}}" if single_members else rf"\{{{member}(?:,{member})*+\}}"
    )
    has_key = text.startswith("{") & (
        F.substring_index(text, '"', 2) == F.concat(F.lit('{"'), key)
    )
    return (
        has_key
        & _is_within_size_limit(text)
        & text.rlike(rf"\A\{{{_KEY}:\[(?:{element}(?:,{element})*+)?\]\}}\z")
    )


def mask_plain_values(text: Column, preserved_key: str) -> Column:
    """Replace plain strings, numbers and scalar arrays in ``text`` with ``"0"``, ``0`` and ``[0]``.

    Validity, keys, member types and the values under ``preserved_key`` are unchanged, as is everything from the first
    non-plain token onward. Documents that differ only in masked values therefore need to be parsed just once.
    """
    quoted_key = f'"{re.escape(preserved_key)}"'
    value_end = r"(?=[,\]}])"
    skipped = rf"[,{{}}\] ]|(?!{quoted_key}){_KEY}:|true|false|null|\[(?=[{{\[])|{quoted_key}: ?(?:{_SCALAR}){value_end}"
    value = rf'(")(?:{_STRING[1:]})|{_INTEGER}|{_SHORT_DECIMAL}|(\[)(?:(?:{_SCALAR})(?:, ?(?:{_SCALAR}))*+)?(\])'
    masked = F.regexp_replace(
        text, rf"\G((?:{skipped})*+)(?:{value}){value_end}", r"$1$2$3\0$4$2"
    )
    return F.when(_is_within_size_limit(text), masked).otherwise(text)


def plain_members(text: Column) -> Column:
    """Parse a plain object into a map of strings, preserving duplicate keys.

    Scalars are returned as their text forms, and objects as compact JSON with their keys as originally written.
    """
    return F.from_json(text, F.lit("map<string,string>"))
