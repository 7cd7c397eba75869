"""Lossless text forms for the few JSON documents that do not round-trip through Spark.

Spark parses numbers with an exponent or more than 38 digits as doubles, drops the sign of negative zero, and sorts
keys by UTF-16 code unit instead of code point. A document that may be affected is parsed a second time with markers
that protect these values, and the markers are then stripped from its text forms.

Each marker is the noncharacter U+FFFF plus one character. Followed by ``n``, it starts a string-encoded number.
Doubled, it precedes a character above U+FFFF so that it sorts last. Followed by a space, it is a literal U+FFFF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackloom.functions.expressions import let
from trackloom.functions.json_values import STRING_TOKEN, members_of, build_number_regex

_MARK = "\uffff"
_LOSSY_NUMBER = r"-?(?:[\d.]{39}|[\d.]++[eE])|-0[.0]*+(?!\d)"
_BEYOND_U_FFFF = r"\\u[dD][89abAB]|[\x{10000}-\x{10FFFF}]"
_UNESCAPED = r"(?<!\\)((?:\\\\)*+)"

# A number whose decimal point is further than this from its first digit is compared in scientific notation.
_MAX_PLAIN_DIGITS = 40


def may_be_altered(text: Column) -> Column:
    """Cheaply check whether JSON text may need markers, with no false negatives and few false positives."""
    has_lossy_number = text.rlike(
        rf"[:,\[]\s*+(?=[-\d])(?={_LOSSY_NUMBER})[-+.\deE]++\s*+[,\]}}]"
    )
    may_have_non_bmp = (F.octet_length(text) - F.length(text) >= 3) | text.contains(
        "\\u"
    )
    return has_lossy_number | (may_have_non_bmp & text.rlike(_BEYOND_U_FFFF))


def has_mark(text: Column) -> Column:
    """Check whether ``text`` contains the marker prefix, U+FFFF."""
    return text.contains(_MARK)


def marked(text: Column) -> Column:
    """Add markers to JSON text. The result is valid JSON if and only if ``text`` is."""
    escaped = F.regexp_replace(
        text, rf"{_UNESCAPED}(?:\\u[fF]{{4}}|{_MARK})", f"$1{_MARK} "
    )
    with_sort_markers = F.regexp_replace(
        escaped, f"{_UNESCAPED}({_BEYOND_U_FFFF})", f"$1{_MARK}{_MARK}$2"
    )
    return F.regexp_replace(
        with_sort_markers, build_number_regex(_LOSSY_NUMBER), f'$1"{_MARK}n$2"'
    )


def unmarked(text: Column) -> Column:
    """Strip the markers from a key or text form of a marked document."""
    return F.regexp_replace(
        text, f'"{_MARK}n([^"]*+)"|{_MARK}[n{_MARK}]|({_MARK}) ', "$1$2"
    )


def marked_members(document: Column) -> Column:
    """Return a marked object's members with markers stripped from the keys only, or null if it is not an object."""
    return F.transform_keys(members_of(document), lambda key, _: unmarked(key))


def _canonical_number(number: Column) -> Column:
    all_digits = F.regexp_replace(number, r"[eE].*|\D", "")
    digits = F.btrim(all_digits, F.lit("0"))
    exponent = F.coalesce(
        F.regexp_extract(number, r"[eE](.+)", 1).try_cast("decimal(30,0)"), F.lit(0)
    )
    point_position = (
        exponent
        + F.length(F.regexp_extract(number, r"\d+", 0))
        - F.length(F.regexp_extract(all_digits, "0*", 0))
    )

    def format_decimal(position: Column) -> Column:
        integer_part = F.when(
            position > 0, F.rpad(digits, position, F.lit("0"))
        ).otherwise("0")
        fraction = F.concat(
            F.repeat(F.lit("0"), -position),
            F.substr(digits, F.greatest(position, F.lit(0)) + 1),
        )
        return F.concat_ws(".", integer_part, F.when(fraction != "", fraction))

    unsigned = F.when(
        F.abs(point_position) <= _MAX_PLAIN_DIGITS,
        let(point_position.cast("int"), format_decimal),
    ).otherwise(
        F.concat(F.lit("0."), digits, F.lit("e"), point_position.cast("string"))
    )
    return F.when(digits == "", "0").otherwise(
        F.concat(F.regexp_extract(number, r"\A-?", 0), unsigned)
    )


def with_canonical_numbers(compact_json: Column) -> Column:
    """Canonicalize the numbers in a text form so equal values match, using Spark's format for unmarked numbers."""
    tokens = F.regexp_extract_all(
        compact_json, F.lit(rf'{STRING_TOKEN}|[-\d][-+.\deE]*+|[^"\d-]++'), 0
    )
    normalized = F.transform(
        tokens, lambda x: F.when(x.rlike(r"\A[-\d]"), _canonical_number(x)).otherwise(x)
    )
    return F.array_join(normalized, "")
