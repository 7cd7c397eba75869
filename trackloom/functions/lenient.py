"""Normalization of non-standard JSON and date formats for the strict parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackloom.functions.expressions import let, null_if_empty, lookup_constant

_DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_COMMENT = r"/\*.*?\*/|//[^\n]*+"
_WHITESPACE_OR_COMMENTS = rf"(?:\s++|{_COMMENT})*+"
_UNQUOTED_TOKEN = r"[^\s\"'{}\[\]:,/\x{FEFF}]++"
_COMMAS = rf"(?:{_WHITESPACE_OR_COMMENTS},)"
# Unquoted keys include their colon and extra commas include the adjacent bracket, so that each token can be
# classified by its first and last characters.
_TOKEN = (
    rf"(?s){_DOUBLE_QUOTED}|{_SINGLE_QUOTED}|{_COMMENT}|{_UNQUOTED_TOKEN}(?:\s*+:)?"
    rf"|[{{\[]{_COMMAS}++|,{_COMMAS}*+(?:{_WHITESPACE_OR_COMMENTS}[}}\]])?|[^\s\x{{FEFF}}]"
)

# Scripting-language literals and their JSON equivalents.
_CONSTANTS = {
    "None": "null",
    "undefined": "null",
    "NaN": "null",
    "True": "true",
    "False": "false",
}
_CONTROL_CHAR_ESCAPES = {"\n": r"\n", "\r": r"\r", "\t": r"\t"}

_LOOSE_DATE = (
    r"\A\s*(\d{4})[-/.年](\d\d?)[-/.月](\d\d?)日?"
    r"(?:[ T]+(\d\d?)[:时](\d\d?)分?(?::?(\d\d?)秒?(?:[.,](\d{1,9}))?)?"
    r"\s*(?:(Z|UTC|GMT)|(?:UTC|GMT)?([+-])(\d\d?)(?::?(\d\d))?)?)?\s*\z"
)


def _normalize_string(piece: Column) -> Column:
    content = F.substr(piece, F.lit(2), F.length(piece) - 2)
    # Both patterns consume other escape sequences whole, so an escaped backslash is never read as escaping a quote.
    unescaped = F.regexp_replace(content, r"""(?s)\\(['"])|(\\.)""", "$1$2")
    escaped = F.replace(unescaped, F.lit('"'), F.lit(r"\""))
    for control_char, escape_sequence in _CONTROL_CHAR_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(control_char), F.lit(escape_sequence))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def _normalize_token(piece: Column) -> Column:
    return (
        F.when(F.length(piece) == 1, piece)
        .when(piece.rlike(r"\A['\"]"), _normalize_string(piece))
        .when(piece.startswith("/"), F.lit(""))
        .when(piece.startswith(","), F.right(piece, F.lit(1)))
        .when(piece.endswith(","), F.left(piece, F.lit(1)))
        .when(piece.endswith(":"), F.regexp_replace(piece, r"\A(\S+?)\s*:\z", '"$1":'))
        .otherwise(F.coalesce(lookup_constant(piece, _CONSTANTS), piece))
    )


def strict_json(text: Column) -> Column:
    """Normalize single quotes, unquoted keys, comments, extra commas and scripting literals to strict JSON.

    Input that is truncated or has trailing content is not repaired and remains malformed.
    """
    return F.concat_ws(
        " ", F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), 0), _normalize_token)
    )


def extract_epoch_millis(text: Column) -> Column:
    """The epoch milliseconds in ``/Date(1741247005356)/``; null for other text."""
    return F.regexp_extract(text, r"\A/Date\((\d+)\)/\z", 1).try_cast("bigint")


def normalize_date(text: Column) -> Column:
    """Convert a date such as ``2025/3/7 9:05`` or ``07.03.2025`` to ISO 8601. Return null if it is unrecognized."""
    return let(
        F.regexp_replace(text, r"\A\s*(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1"),
        _normalize_year_first_date,
    )


def _normalize_year_first_date(text: Column) -> Column:
    def get_group(index: int) -> Column:
        return F.regexp_extract(text, _LOOSE_DATE, index)

    def pad_group(index: int) -> Column:
        return F.lpad(get_group(index), 2, "0")

    offset = let(
        get_group(9),
        lambda sign: F.concat(
            null_if_empty(sign), pad_group(10), F.lit(":"), pad_group(11)
        ),
    )
    zone = F.when(get_group(8) != "", "Z").otherwise(F.coalesce(offset, F.lit("")))
    parts = [
        get_group(1),
        *map(pad_group, range(2, 7)),
        F.rpad(get_group(7), 3, "0"),
        zone,
    ]
    return F.when(
        text.rlike(_LOOSE_DATE), F.format_string("%s-%s-%sT%s:%s:%s.%s%s", *parts)
    )
