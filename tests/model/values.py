"""Pure-Python helpers for JSON parsing, rule validation and per-value type conversion."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import cache

ALIASES = dict.fromkeys(
    ("sub_seven_day_remind", "remind_message_sended", "seven_day_remind_back"), "remind"
)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
FAILED = object()


class Fractional:
    """A JSON number whose literal has a fractional part or an exponent."""

    def __init__(self, written: str) -> None:
        self.exact = Decimal(written)
        is_short_decimal = "e" not in written.lower() and len(written.lstrip("-")) <= 38
        should_strip_zeros = is_short_decimal and (self.exact or written[0] != "-")
        self.text = written.rstrip("0").rstrip(".") if should_strip_zeros else written

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Fractional) and self.exact == other.exact


class NegativeZero(int):
    """The JSON integer literal ``-0``."""

    text = "-0"


def _parse_integer(written: str) -> int:
    return NegativeZero() if written == "-0" else int(written)


def is_integer(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def _reject_constant(constant: str):
    raise ValueError(constant)


def parse_object(text: str | None) -> dict | None:
    try:
        value = json.loads(
            text,
            parse_float=Fractional,
            parse_int=_parse_integer,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def as_object(value) -> dict | None:
    """Return a dict for a JSON object or a string that encodes one, otherwise None."""
    return (
        value
        if isinstance(value, dict)
        else parse_object(value) if isinstance(value, str) else None
    )


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.text
        if isinstance(value, (Fractional, NegativeZero))
        else json.dumps(value, ensure_ascii=False)
    )


def text_of(value) -> str | None:
    return value if value is None or isinstance(value, str) else compact(value)


def type_of(value) -> str:
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "number")


def plain(value) -> int | None:
    text = text_of(value) or ""
    return int(text) if re.fullmatch("[0-9]{1,15}", text) else None


def is_whole(value) -> bool:
    return is_integer(value) or (
        isinstance(value, Fractional) and value.exact == int(value.exact)
    )


def day_of(time) -> date | None:
    """Return the date of a record timestamp, or None if the timestamp is invalid."""
    if not isinstance(time, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}", time, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(time).date()
    except ValueError:
        return None


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def parts(entry: list) -> tuple[str | None, str | None, str | None]:
    """Return the source, tag and mode of a rule entry."""
    source, tag, mode = (text_of(part) for part in [*entry, None][:3])
    return source, tag, mode


def is_nested(entry: list) -> bool:
    return parts(entry)[1:] == ("JSONARRAY", "1")


def children_of(entry: list) -> dict:
    return as_object(entry[0]) if is_nested(entry) else {}


@cache
def rule_status(text: str | None) -> str:
    def is_valid_entry(entry) -> bool:
        return isinstance(entry, list) and len(entry) >= 2

    rule = parse_object(text)
    if text is None:
        return "off"
    if rule is None:
        return "not_object"
    if not all(map(is_valid_entry, rule.values())):
        return "bad_entry"
    if any(entry[1] == "JSONARRAY" and len(entry) == 2 for entry in rule.values()):
        return "no_mode"
    if any(
        sub is None or not all(map(is_valid_entry, sub.values()))
        for sub in map(children_of, rule.values())
    ):
        return "bad_subrule"
    return "usable"


@cache
def entries_of(text: str | None) -> dict:
    """Return a rule's entries, or an empty dict if the rule is not usable."""
    return parse_object(text) if rule_status(text) == "usable" else {}


def to_number(value):
    if value is None or value in ("", "null"):
        return None
    if isinstance(value, Fractional):
        value = int(value.exact)
    elif isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value):
        value = int(value)
    return int(value) if is_integer(value) and abs(value) < 10**38 else FAILED


def to_boolean(value):
    if value is None or isinstance(value, bool):
        return bool(value)
    if type_of(value) == "number":
        return 1 <= getattr(value, "exact", value) < 2
    if value in ("true", "1", "Y", "T"):
        return True
    return False if value in ("false", "0", "N", "F", "") else FAILED


def to_time(value):
    iso_pattern = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:[0-5]\d)?)?"
    try:
        if is_integer(value) or (
            isinstance(value, str) and re.fullmatch("[0-9]+", value)
        ):
            epoch_ms = int(value)
        elif isinstance(value, str) and re.fullmatch(iso_pattern, value, re.ASCII):
            parsed = datetime.fromisoformat(value)
            epoch_ms = to_epoch_millis(
                parsed
                if parsed.tzinfo
                else parsed.replace(tzinfo=timezone(timedelta(hours=8)))
            )
        else:
            return FAILED
        # Subtracting eight hours and formatting in UTC+8 cancel out, so no offset is applied.
        return (datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)).isoformat(
            " ", "milliseconds"
        )
    except (ValueError, OverflowError):
        return FAILED


def _split(text: str, separator: str) -> list[str]:
    tokens = text.split(separator)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def to_list(value, source):
    wrapper = as_object(value)
    if wrapper is None:
        return _split(text_of(value)[:-1], ",") if text_of(value) else FAILED
    if not isinstance(wrapper.get(source), list):
        return FAILED
    pairs = [_split((text_of(element) or "")[1:-1], ":") for element in wrapper[source]]
    return (
        [pair[1] for pair in pairs] if all(len(pair) > 1 for pair in pairs) else FAILED
    )


def unwrap(value, source):
    wrapper = as_object(value)
    return (
        wrapper.get(source)
        if wrapper is not None and type_of(wrapper.get(source)) in ("array", "null")
        else FAILED
    )


def counts_of(event: dict) -> list[int | None]:
    return [
        None if count is FAILED else count
        for count in (to_number(event.get(k)) for k in ("old_cnt", "new_cnt"))
    ]


def direction_of(event: dict):
    old, new = counts_of(event)
    return FAILED if old is None or new is None else "增加" if new > old else "减少"


def _build_nested_object(event: dict, children: dict):
    converters = {
        "String": text_of,
        "Number": to_number,
        "Boolean": to_boolean,
        "CHANGETYPE": lambda _: direction_of(event),
    }
    fields = {}
    for name, (source, tag, _) in zip(children, map(parts, children.values())):
        fields[name] = converters[tag](event.get(source)) if tag in converters else None
    non_null = {name: value for name, value in fields.items() if value is not None}
    return FAILED if FAILED in non_null.values() else non_null


def apply_entry(event: dict, entry: list):
    """Apply a top-level rule entry to an event, returning a JSON value, None if absent, or FAILED."""
    source, tag, mode = parts(entry)
    value = event.get(source)
    event_name = text_of(event.get("_eventname"))
    if tag == "String":
        text = (
            ALIASES.get(event_name, event_name)
            if source == "_eventname"
            else text_of(value)
        )
        return text[:2000] if text is not None and len(text) >= 2048 else text
    converters = {
        "Number": lambda: to_number(value),
        "Boolean": lambda: to_boolean(value),
        "Date": lambda: to_time(value),
        "Zone": lambda: 8,
        "REMINDTYPE": lambda: event_name,
        "Array": lambda: to_list(value, source),
        ("JSONARRAY", "0"): lambda: unwrap(value, source),
        ("JSONARRAY", "1"): lambda: _build_nested_object(event, children_of(entry)),
    }
    converter = converters.get(tag) or converters.get((tag, mode))
    return converter() if converter else None


def build_record(values: dict) -> dict:
    non_null = {target: value for target, value in values.items() if value is not None}
    top_level = {target: value for target, value in non_null.items() if "#" in target}
    return {
        **top_level,
        "#type": "track",
        "properties": {k: v for k, v in non_null.items() if k not in top_level},
    }
