"""Tests for converting single values with single mappings, against hand-computed expected results."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import as_json, event
from tests.model import values
from trackloom.conventions import DEFAULTS, Conventions
from trackloom.operators.normalizer import Normalizer

ABSENT = "<absent>"
REJECTED = "<rejected>"
MISSING = None

RULES = {
    **{
        tag: {"out": ["x", tag]}
        for tag in (
            "String",
            "Number",
            "Boolean",
            "Date",
            "Zone",
            "Array",
            "string",
            "CHANGETYPE",
        )
    },
    "wrapped": {"out": ["x", "JSONARRAY", "0"]},
    "mode 2": {"out": ["x", "JSONARRAY", "2"]},
    "child": {
        "out": [{"text": ["x", "String"], "when": ["x", "Date"]}, "JSONARRAY", "1"]
    },
    "typed child": {
        "out": [{"n": ["x", "Number"], "b": ["x", "Boolean"]}, "JSONARRAY", 1]
    },
}


def cases_expecting(expected, *raw_values: str | None) -> list[tuple]:
    return [(raw, expected) for raw in raw_values]


FORTY_DIGITS = "1234567890" * 4

# Values whose text must be preserved verbatim, even though numeric parsing or UTF-16 key ordering would change it.
VERBATIM = [
    *(
        "1e400",
        "-0",
        "-0.0",
        "1E+3",
        f"1.{FORTY_DIGITS}",
        f"[{FORTY_DIGITS}]",
        "9" * 1001,
    ),
    *(
        '{"～":-0,"\uffff":1,"🙂":"1e5"}',
        r'["\\ud83d","\\\"",2e0,"' + '\uffffn1","\uffff\uffff🙂"]',
    ),
]

# For each rule, pairs of (raw JSON value in the payload, expected value in the record).
CASES = {
    "String": [
        (json.dumps("🙂" * 2047), "🙂" * 2047),
        (json.dumps("🙂" * 2048), "🙂" * 2000),
        ("7", "7"),
        ("true", "true"),
        ('""', ""),
        ('"1.5E3"', "1.5E3"),
        ('{"b":[1, 2.5],"a":null}', '{"a":null,"b":[1,2.5]}'),
        (r'"\"\\\n\u0001"', '"\\\n\x01'),
        ("12345678901234567.89", "12345678901234567.89"),
        ("1234567890" * 5, "1234567890" * 5),
        (r'{"\ud83d\ude42":1, "\uFFFF":2, "\uff5e":3}', '{"～":3,"\uffff":2,"🙂":1}'),
        *zip(VERBATIM, VERBATIM),
        *cases_expecting(ABSENT, "null", MISSING),
    ],
    "Number": [
        ("-2.7", -2),
        ('"12"', 12),
        ("1e3", 1000),
        ("25.5E-1", 2),
        ("1e23", 10**23),
        ("1.2345678901234567890123e22", 12345678901234567890123),
        *cases_expecting(7, '"+007"', f'"{"0" * 60}7"'),
        *cases_expecting(0, "-0.5", '"-0"', "1e-400", "0e99", "0." + "9" * 50),
        *cases_expecting(10**38 - 1, "9" * 38, "9" * 38 + ".9"),
        *cases_expecting(ABSENT, '""', '"null"', "null", MISSING),
        *cases_expecting(
            REJECTED,
            '"2.7"',
            '"1e3"',
            '" 5"',
            r'"5\n"',
            '"٣"',
            "true",
            "[1]",
            "1e38",
            "1e400",
        ),
        ("9" * 1001, REJECTED),
        ("7." + "9" * 1001, 7),
    ],
    "Boolean": [
        *cases_expecting(
            True,
            "true",
            "1",
            "1.9",
            "1." + "9" * 45,
            "0.1e1",
            '"true"',
            '"1"',
            '"Y"',
            '"T"',
        ),
        *cases_expecting(
            False,
            "false",
            "0",
            "2",
            "-1",
            "1e99",
            '""',
            '"N"',
            '"F"',
            '"0"',
            "null",
            MISSING,
        ),
        *cases_expecting(
            REJECTED, '"yes"', '"True"', '"2"', '"1.5"', '"null"', "{}", "[]"
        ),
    ],
    "Date": [
        ("0", "1970-01-01 00:00:00.000"),
        ("-1", "1969-12-31 23:59:59.999"),
        ('"0010"', "1970-01-01 00:00:00.010"),
        ("1741247005356", "2025-03-06 07:43:25.356"),
        ("253402300799999", "9999-12-31 23:59:59.999"),
        ('"2024-03-01"', "2024-02-29 16:00:00.000"),
        ('"2025-03-09 02:30:00"', "2025-03-08 18:30:00.000"),
        ('"2025-03-09T02:30:00.500Z"', "2025-03-09 02:30:00.500"),
        ('"2025-03-09 02:30:00-05:30"', "2025-03-09 08:00:00.000"),
        *cases_expecting(
            REJECTED, MISSING, "null", '""', '"-1"', "1.5", "253402300800000", "9" * 19
        ),
        *cases_expecting(
            REJECTED,
            '"2025-02-29"',
            '"2025-03-09Z"',
            '"2025-03-09 10:00"',
            '"2025/03/09"',
        ),
    ],
    "Zone": cases_expecting(8, '"ignored"', MISSING),
    "Array": [
        ('"1,2,3,"', ["1", "2", "3"]),
        ('"1,2,3"', ["1", "2"]),
        ('"a,,b,,,"', ["a", "", "b"]),
        ('","', [""]),
        ('",,"', []),
        ("[1,2]", ["[1", "2"]),
        ("120", ["12"]),
        (FORTY_DIGITS, [FORTY_DIGITS[:-1]]),
        (f'{{"x":[{{"id":{FORTY_DIGITS}}},{{"id":-0}}]}}', [FORTY_DIGITS, "-0"]),
        ('"{1e5:2e5}"', ["{1e5:2e5"]),
        ('{"x":[]}', []),
        (r'"{\"x\":[\"<a:b>\"]}"', ["b"]),
        ('{"x":[{"id":1},{"id":"a"},{"n":2,"id":1}]}', ["1", '"a"', '1,"n"']),
        *cases_expecting(
            REJECTED,
            '{"x":[{}]}',
            '{"x":[null]}',
            '{"x":["<a:>"]}',
            '{"y":[]}',
            '""',
            MISSING,
        ),
    ],
    "wrapped": [
        ('{"x":[{"id":1},2.5,null]}', [{"id": 1}, 2.5, None]),
        (r'" {\"x\":[[]]} "', [[]]),
        (f'{{"x":[1e400,{FORTY_DIGITS}]}}', [json.loads("1e400"), int(FORTY_DIGITS)]),
        *cases_expecting(ABSENT, '{"y":[]}', '{"x":null}'),
        *cases_expecting(REJECTED, '{"x":"[]"}', "[1]", MISSING),
    ],
    "child": [
        (json.dumps("a" * 5000), {"text": "a" * 5000}),
        (MISSING, {}),
        *((raw, {"text": raw}) for raw in VERBATIM),
    ],
    "typed child": [
        ("1.5", {"n": 1, "b": True}),
        (MISSING, {"b": False}),
        ('"Y"', REJECTED),
    ],
    **{unknown: [("1", ABSENT)] for unknown in ("string", "CHANGETYPE", "mode 2")},
}


def build_normalizer(
    spark, rules: dict, conventions: Conventions = DEFAULTS
) -> Normalizer:
    rows = [(name, as_json(rule)) for name, rule in rules.items()]
    return Normalizer(
        spark.createDataFrame(rows, "event_name string, ta_format string"), conventions
    )


def convert(spark, normalizer: Normalizer, payloads: list) -> list:
    """Return the parsed record for each payload, or its outcome if no record was produced."""
    messages = spark.createDataFrame(
        list(enumerate(map(as_json, payloads))), "message_id bigint, payload string"
    )
    rows = sorted(
        normalizer.convert(messages).select("message_id", "outcome", "record").collect()
    )
    return [json.loads(row.record) if row.record else row.outcome for row in rows]


def build_payload(rule: str, raw: str | None) -> str:
    return f'{{"_eventname":"{rule}"' + ("}" if raw is MISSING else f',"x":{raw}}}')


def out_of(record):
    return (
        REJECTED if record == "bad_value" else record["properties"].get("out", ABSENT)
    )


@pytest.fixture(scope="module")
def normalizer(spark):
    return build_normalizer(spark, RULES)


@pytest.mark.parametrize("rule", CASES)
def test_values_convert_to_expected_results(spark, normalizer, rule):
    records = convert(
        spark, normalizer, [build_payload(rule, raw) for raw, _ in CASES[rule]]
    )
    assert [
        (raw, out_of(record)) for (raw, _), record in zip(CASES[rule], records)
    ] == CASES[rule]


def test_results_do_not_depend_on_ansi_mode(spark, configure):
    configure("spark.sql.ansi.enabled", "false")
    cases = [
        (build_payload(rule, raw), expected)
        for rule in CASES
        for raw, expected in CASES[rule]
    ]
    records = convert(
        spark, build_normalizer(spark, RULES), [payload for payload, _ in cases]
    )
    assert [
        (payload, out_of(record)) for (payload, _), record in zip(cases, records)
    ] == cases


_TEXTS = st.text('01-+.,:eE{}[]"\\ xTY\né🙂', max_size=8)
_JSON = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**38) + 1, 10**38 - 1) | _TEXTS,
    lambda inner: st.one_of(
        st.lists(inner, max_size=3),
        st.dictionaries(st.just("x") | _TEXTS, inner, max_size=2),
        inner.map(json.dumps),
    ),
    max_leaves=6,
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_JSON, min_size=60, max_size=60))
def test_arbitrary_values_match_reference_model(spark, normalizer, fields):
    events = [event(rule, x=field) for field in fields for rule in RULES]
    results = [
        values.apply_entry(payload, RULES[payload["_eventname"]]["out"])
        for payload in events
    ]
    expected = [
        REJECTED if result is values.FAILED else ABSENT if result is None else result
        for result in results
    ]
    assert list(map(out_of, convert(spark, normalizer, events))) == expected


def test_payload_must_be_a_single_strict_json_object(spark, normalizer):
    # Synthetic test data, intentionally malformed.
    invalid = [
        None,
        "",
        "null",
        "12",
        "[{}]",
        '{"a":1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{'a':1}",
        "{a:1}",
    ]
    invalid += [
        '{"a":1,}',
        '{"a":01}',
        '{"a":NaN}',
        '{"a":"\t"}',
        r'{"a":"\x"}',
        "\ufeff{}",
        "\f{}",
        "{}//",
    ]
    assert convert(spark, normalizer, [*invalid, " \r\n{\t} \n"]) == ["invalid"] * len(
        invalid
    ) + ["unmapped"]


def test_record_layout(spark):
    rule = {
        "a#b": ["x", "Number"],
        "#type": ["x", "String"],
        "properties": ["x", "String"],
        "dotted": ["x.y", "String"],
    }
    duplicate_key_rule = '{"out":["x","Date"],"out":["x","Number"]}'
    normalizer = build_normalizer(
        spark, {"full": rule, "empty": {}, "repeated": duplicate_key_rule}
    )
    payloads = [
        event("full", x=1, unlisted=2, **{"x.y": 3}),
        event("empty", x=1),
        '{"x":1,"_eventname":"repeated","x":2}',
    ]
    assert convert(spark, normalizer, payloads) == [
        {"a#b": 1, "#type": "track", "properties": {"properties": "1", "dotted": "3"}},
        {"#type": "track", "properties": {}},
        {"#type": "track", "properties": {"out": 2}},
    ]


def test_aliased_events_share_a_rule_and_keep_their_name(spark):
    name = ["_eventname", "String"]
    rule = {
        "key": name,
        "original": ["", "REMINDTYPE"],
        "child": [{"name": name}, "JSONARRAY", "1"],
    }
    aliased = "sub_seven_day_remind"
    [record] = convert(
        spark, build_normalizer(spark, {"remind": rule, aliased: {}}), [event(aliased)]
    )
    assert record["properties"] == {
        "key": "remind",
        "original": aliased,
        "child": {"name": aliased},
    }
    assert convert(spark, build_normalizer(spark, {aliased: {}}), [event(aliased)]) == [
        "unmapped"
    ]


def test_conventions_can_be_overridden(spark):
    conventions = replace(
        DEFAULTS,
        name_field="kind",
        aliases=(("old", 'the "new"'),),
        record_type="audit",
        text_limit=12,
        text_cut=2,
        clock_shift_hours=0,
        zone_offset_hours=-5,
        count_fields=("from", "to"),
        increase_label="up",
    )
    rule = {
        "name": ["kind", "String"],
        "text": ["text", "String"],
        "at": ["at", "Date"],
        "zone": ["", "Zone"],
    }
    rule["move"] = [{"way": ["", "CHANGETYPE"]}, "JSONARRAY", "1"]
    payload = {"kind": "old", "text": "abcdefghijkl", "at": 0, "from": "9", "to": 10}
    properties = {
        "name": 'the "new"',
        "text": "ab",
        "at": "1969-12-31 19:00:00.000",
        "zone": -5,
        "move": {"way": "up"},
    }
    records = convert(
        spark, build_normalizer(spark, {'the "new"': rule}, conventions), [payload]
    )
    assert records == [{"#type": "audit", "properties": properties}]


@pytest.fixture(scope="module")
def lenient(spark):
    return build_normalizer(spark, RULES, replace(DEFAULTS, lenient=True))


def test_lenient_mode_parses_nonstandard_json(spark, lenient):
    # Synthetic test data, intentionally non-standard JSON.
    cases = {
        "{'_eventname': 'String', 'x': 'plain'}": "plain",
        r"""{_eventname:"String", x : 'it\'s "so", a:b // no comment \\'}""": 'it\'s "so", a:b // no comment \\',
        "{'_eventname': 'String', 'x': [True, None, {名: -1.5, 2: '',},], }": '[true,null,{"2":"","名":-1.5}]',
        '\ufeff/* hello */ {"_eventname": "String", // note\n "x": "two\nlines", /* end */ }': "two\nlines",
        "{_eventname: 'Number', x: 1e23}": 10**23,
        "{,_eventname: 'String',, x: [,1, ,2,[,],',,',],}": '[1,2,[],",,"]',
        """{_eventname: 'Array', x: "{'x':[{'id':1},{id:2}]}"}""": ["1", "2"],
        """{"_eventname": "wrapped", "x": "{x:[,'a']}"}""": ["a"],
        "{_eventname: 'child', x: '" + "\\'" * 30_000 + "'}": {"text": "'" * 30_000},
    }
    assert list(map(out_of, convert(spark, lenient, list(cases)))) == list(
        cases.values()
    )
    invalid = [
        "{_eventname: 'String', x: 'cut",
        "{_eventname: 'String'} ok",
        "{_eventname: String}",
        "{x: 1 2}",
        None,
    ]
    assert convert(spark, lenient, invalid) == ["invalid"] * len(invalid)


def test_lenient_mode_parses_nonstandard_json_rules(spark):
    # Synthetic test data, intentionally non-standard JSON.
    rules = {
        "e": """{n: ['x', 'Number',], 'o': ["{'t': ['x', 'String']}", 'JSONARRAY', '1']}"""
    }
    [record] = convert(
        spark,
        build_normalizer(spark, rules, replace(DEFAULTS, lenient=True)),
        [event("e", x=1)],
    )
    assert record["properties"] == {"n": 1, "o": {"t": "1"}}
    assert convert(spark, build_normalizer(spark, rules), [event("e", x=1)]) == [
        "broken_rule"
    ]


def test_lenient_mode_parses_nonstandard_dates(spark, lenient):
    cases = {
        "2025/3/7": "2025-03-06 16:00:00.000",
        " 2025.03.07 9:05 ": "2025-03-07 01:05:00.000",
        "2025年3月7日 9时5分1秒": "2025-03-07 01:05:01.000",
        "2025-03-07T09:05:01.123456+0100": "2025-03-07 08:05:01.123",
        "2025-03-07 09:05:01,5 UTC": "2025-03-07 09:05:01.500",
        "2025-03-07 09:05 GMT-2": "2025-03-07 11:05:00.000",
        "07.03.2025 09:05:01": "2025-03-07 01:05:01.000",
        "/Date(1500)/": "1970-01-01 00:00:01.500",
        -1.9: "1969-12-31 23:59:59.999",
        "2025/2/30": REJECTED,
        "03/07/2025": REJECTED,
    }
    assert list(
        map(out_of, convert(spark, lenient, [event("Date", x=text) for text in cases]))
    ) == list(cases.values())


def test_lenient_mode_round_trips_python_repr_of_real_events(spark, traffic):
    class RawNumber(str):
        __repr__ = str.__str__

    rules = {name: traffic.current(name).text for name in traffic.versions}
    payloads = [
        repr(json.loads(c.message.payload, parse_float=RawNumber))
        for c in traffic.emitted
    ]
    records = convert(
        spark, build_normalizer(spark, rules, replace(DEFAULTS, lenient=True)), payloads
    )
    assert records == [json.loads(values.compact(c.record)) for c in traffic.emitted]
