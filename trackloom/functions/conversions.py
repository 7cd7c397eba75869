"""Field conversions available to rules.

Each conversion returns a string: the text form of the converted value, null if the value is absent and should be
omitted, or :func:`failure_marker` if the value is invalid and its event should be rejected.

``text`` is the text form of the source field and must be cheap to evaluate. ``number`` is the same text if the
field is a JSON number, otherwise null. It may be expensive, as it is only evaluated when ``text`` is ambiguous.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackloom.conventions import Conventions
from trackloom.functions.expressions import first_match, let, or_empty, lookup_constant
from trackloom.functions.json_values import (
    element_texts,
    elements_of,
    members_of,
    parse_object,
    text_form,
)
from trackloom.functions.lenient import (
    extract_epoch_millis,
    normalize_date,
    strict_json,
)
from trackloom.functions.plain_json import is_plain, wraps_integer_objects
from trackloom.functions.times import format_instant, parse_instant
from trackloom.functions.verbatim import has_mark, marked, marked_members, unmarked

INTEGER = "decimal(38,0)"

# String values that producers use for booleans and missing numbers.
TRUE_TEXTS = ("true", "1", "Y", "T")
FALSE_TEXTS = ("false", "0", "N", "F", "")
NO_NUMBER_TEXTS = ("", "null")


def failure_marker() -> Column:
    """Return the sentinel for an invalid value: a byte that is never valid UTF-8, so it cannot come from JSON."""
    return F.expr("CAST(X'FF' AS STRING)")


def value_or_null(result: Column) -> Column:
    """Return the converted text, or null if the value was absent or invalid."""
    return F.when(result != failure_marker(), result)


def status(result: Column) -> Column:
    """Classify a conversion result as ok, absent or failed."""
    return (
        F.when(F.isnull(result), "absent")
        .when(result == failure_marker(), "failed")
        .otherwise("ok")
    )


def _with_decimal_parts(
    number: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with a JSON number's digits and the width of its integer part after applying the exponent."""
    exponent = F.coalesce(
        F.regexp_extract(number, r"[eE](.+)", 1).try_cast("double"), F.lit(0.0)
    )
    point_position = F.length(F.regexp_extract(number, r"\d+", 0)) + exponent
    width = F.greatest(F.lit(0), F.least(point_position, F.length(number) + 39)).cast(
        "int"
    )
    return func(F.regexp_replace(number, r"[eE].*|\D", ""), width)


def whole_part(number: Column) -> Column:
    """Truncate a JSON number toward zero, or return null beyond 38 digits. Works on text to avoid precision loss."""
    sign = F.regexp_extract(number, r"\A-?", 0)
    digits = _with_decimal_parts(
        number, lambda digits, width: F.rpad(digits, width, F.lit("0"))
    )
    return F.concat(sign, F.lit("0"), digits).try_cast(INTEGER)


def has_fraction(number: Column) -> Column:
    """Check whether a JSON number has a nonzero fractional part. ``2.0`` and ``1e3`` do not."""
    return _with_decimal_parts(
        number, lambda digits, width: F.substr(digits, width + 1).rlike("[1-9]")
    )


def is_too_long(text: Column, conventions: Conventions) -> Column:
    """Check whether ``text`` is too long for the analytics store. The cheap byte count short-circuits most rows."""
    return (F.octet_length(text) >= conventions.text_limit) & (
        F.length(text) >= conventions.text_limit
    )


def to_string(text: Column, conventions: Conventions) -> Column:
    """Convert any value to a string, truncating it if it is too long."""
    truncated = F.substring(text, 1, conventions.text_cut)
    return first_match((is_too_long(text, conventions), truncated), otherwise=text)


def to_number(text: Column, number: Column) -> Column:
    """Convert a digit string or a number to an integer of up to 38 digits, truncating toward zero."""
    numeric_text = F.when(text.rlike(r"\A[+-]?\d+\z"), text).otherwise(number)
    return first_match(
        (text.rlike(r"\A(?:0|-?[1-9]\d{0,37})\z"), text),
        (
            ~text.isin(*NO_NUMBER_TEXTS),
            F.coalesce(let(numeric_text, whole_part).cast("string"), failure_marker()),
        ),
    )


def to_boolean(text: Column, number: Column) -> Column:
    """Convert a value to a boolean. A missing value is false, and a number is true only if its integer part is 1."""
    is_one = let(
        number,
        lambda value: F.when(F.isnotnull(value), whole_part(value).eqNullSafe(1)),
    )
    boolean_map = dict.fromkeys(FALSE_TEXTS, "false") | dict.fromkeys(
        TRUE_TEXTS, "true"
    )
    return F.coalesce(
        lookup_constant(or_empty(text), boolean_map),
        is_one.cast("string"),
        failure_marker(),
    )


def to_time(text: Column, number: Column, conventions: Conventions) -> Column:
    """Format epoch milliseconds or a date string in the local time zone, correcting the producers' clock offset."""

    def parse_date(date_text: Column) -> Column:
        return parse_instant(date_text, conventions.zone_offset_ms)

    is_epoch = text.rlike(r"\A\d+\z") | (text.rlike(r"\A-\d+\z") & F.isnotnull(number))
    parsed_ms = parse_date(text)
    if conventions.lenient:
        numeric_ms = let(number, whole_part).try_cast("bigint")
        parsed_ms = F.coalesce(
            numeric_ms,
            extract_epoch_millis(text),
            let(normalize_date(text), parse_date),
        )
    epoch_ms = F.when(is_epoch, text.try_cast("bigint")).otherwise(parsed_ms)
    offset_ms = conventions.zone_offset_ms - conventions.clock_shift_ms
    return F.coalesce(
        let(epoch_ms, lambda instant: format_instant(instant, offset_ms)),
        failure_marker(),
    )


def _pair_values(pairs: Column) -> Column:
    """Extract the second colon-delimited field of each element in an array such as ``[{"id":1},{"id":2}]``."""

    def extract_value(pair: Column) -> Column:
        content = F.substr(pair, F.lit(2), F.length(pair) - 2)
        return F.get(F.split(F.regexp_replace(content, r"(?<!:):++\z", ""), ":"), 1)

    return let(
        F.transform(F.transform(element_texts(pairs), unmarked), extract_value),
        lambda values: F.when(F.forall(values, F.isnotnull), F.to_json(values)),
    )


def _delimited_values(text: Column) -> Column:
    """Split comma-terminated text into a JSON array. The last character is dropped even if it is not a comma."""
    return let(
        F.regexp_replace(F.left(text, F.length(text) - 1), r"(?<!,),++\z", ""),
        lambda body: F.when(
            (body != "") | (F.length(text) == 1), F.to_json(F.split(body, ","))
        ).when(text != "", "[]"),
    )


def _parse_wrapper(text: Column, conventions: Conventions) -> Column:
    """Parse an object or JSON-encoded object into a map of marked members. Return null for anything else."""
    document = let(
        marked(strict_json(text) if conventions.lenient else text), parse_object
    )
    return F.when(
        is_plain(text) & ~has_mark(text), members_of(F.try_parse_json(text))
    ).when(text.contains("{"), marked_members(document))


def to_list(text: Column, source: Column, conventions: Conventions) -> Column:
    """Build a list of strings from pairs wrapped in an object under the field's own name, or from delimited text.

    Lists of words or integers need no escaping, so they are rewritten without parsing.
    """
    words = F.concat(
        F.lit('["'),
        F.replace(F.rtrim(text, F.lit(",")), F.lit(","), F.lit('","')),
        F.lit('"]'),
    )
    integers = F.regexp_replace(
        text, r'\A[^\[]++|\{(")[^:]++:([^}]++)\}|\}\z', "$1$2$1"
    )
    values = let(
        _parse_wrapper(text, conventions),
        lambda wrapper: F.when(F.isnull(wrapper), _delimited_values(text)).otherwise(
            _pair_values(F.try_element_at(wrapper, source))
        ),
    )
    return first_match(
        (text.rlike(r"\A(?:[\w.-]++,)++\z"), words),
        (wraps_integer_objects(text, source, single_members=True), integers),
        otherwise=F.coalesce(values, failure_marker()),
    )


def _has_sorted_keys(array_text: Column) -> Column:
    """Check whether a compact array of integer-valued objects is already in text form, with sorted, distinct keys."""
    keys = F.regexp_replace(array_text, r'":[-\d]++|[\[\]{"]', "")
    return F.forall(
        F.array_distinct(F.split(F.replace(keys, F.lit("},"), F.lit("}")), r"\}")),
        lambda key_list: key_list
        == F.array_join(F.sort_array(F.array_distinct(F.split(key_list, ","))), ","),
    )


def unwrap_array(text: Column, source: Column, conventions: Conventions) -> Column:
    """Extract, unchanged, the array that a wrapper object holds under the field's own name."""

    def unwrap(inner: Column) -> Column:
        is_array_or_null = F.is_variant_null(inner) | F.isnotnull(elements_of(inner))
        return F.when(is_array_or_null, unmarked(text_form(inner))).when(
            F.isnotnull(inner), failure_marker()
        )

    raw_array = F.regexp_extract(text, r"\[.*\]", 0)
    parsed = let(
        _parse_wrapper(text, conventions),
        lambda wrapper: F.when(F.isnull(wrapper), failure_marker()).otherwise(
            let(F.try_element_at(wrapper, source), unwrap)
        ),
    )
    is_text_form = first_match(
        (wraps_integer_objects(text, source), _has_sorted_keys(raw_array))
    )
    return first_match((is_text_form, raw_array), otherwise=parsed)


def change_direction(
    old_count: Column, new_count: Column, conventions: Conventions
) -> Column:
    """Label the direction of change between two integers. Return the failure marker if either is null."""
    return (
        F.when(new_count > old_count, conventions.increase_label)
        .when(new_count <= old_count, conventions.decrease_label)
        .otherwise(failure_marker())
    )
