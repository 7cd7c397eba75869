"""Generate tables that cover as many edge cases as possible. All data, including the corrupted text, is synthetic.

Account, device, item, event id and topic partition each have a hot key holding about a third of the rows. Arrival
times have ties and are not ordered by offset or id, and every field occasionally has a value of the wrong type.
"""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.builders import START, as_json, at, change, write_tables
from tests.model.dataset import Dataset
from tests.model.values import ALIASES, compact, to_epoch_millis

_TIME_SPAN_MINUTES = 28 * 24 * 60

# Serialized JSON values, as they appear in payloads.
EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "1",
        "2",
        "-1",
        "7",
        "-2.7",
        "1.5",
        "0.25",
        "1e3",
        "2.55E1",
        "9" * 38,
    ),
    *(
        "-0",
        "1e400",
        "1234567890" * 4,
        "1." + "1234567890" * 4,
        '[-0.0,1E+2,{"～":1,"🙂":2}]',
    ),
    *("[]", "[1,2]", '[null,{"b":1,"a":[2.5]}]', "{}", '{"b":{"c":null},"a":"x"}'),
    *map(
        json.dumps,
        (
            "",
            "null",
            "12",
            "+012",
            "-0",
            "2.7",
            " 5",
            "5\n",
            "１２",
            "yes",
            "Y",
            "F",
            "TRUE",
            "9" * 39,
        ),
    ),
    *map(
        json.dumps,
        (
            ",",
            ",,",
            "1,2,3,",
            "1,2,3",
            "a,,b,,,",
            "🙂",
            'say "hi"\\',
            "tab\there",
            "{",
            '{"a":1} x',
        ),
    ),
    *map(
        json.dumps,
        (
            "2025-03-09",
            "2025-03-09 02:30:00",
            "2025-03-09T02:30:00.120Z",
            "2025-03-09T02:30:00-05:30",
        ),
    ),
    *map(
        json.dumps,
        (
            "2025-02-30",
            "2025-3-9",
            "2025-03-09 24:00:00",
            "0001-01-01",
            "1582-10-10",
            "-5",
        ),
    ),
    *map(
        json.dumps,
        (
            "é" * 2047,
            "🙂" * 2048,
            json.dumps({"deep": json.dumps({"er": [[{"a/b": 1}]]})}),
        ),
    ),
]
_WRAPPED_ARRAYS = [
    *(
        '{"bag":[{"id":1},{"id":"a"},{"n":2,"id":1},{"id":1}]}',
        '{"bag":[]}',
        '{"bag":["<k:v>","{a::b}","{:x}"]}',
    ),
    *(
        '{"bag":[{"id":"é🙂"},{"id":"a:b"}]}',
        '{"bag":[{}]}',
        '{"bag":[null]}',
        '{"bag":["{a:}"]}',
        '{"bag":null}',
    ),
    *(
        '{"bag":"[1]"}',
        '{"other":[1]}',
        '{"bag":1,"bag":[{"id":12345678901234567890.5}]}',
    ),
    '{"bag":[{"id":1e400},{"id":%s}]}' % ("1234567890" * 4),
]
_INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "12",
    '"text"',
    "[{}]",
    "{",
    "{} {}",
    "{}]",
    "{},{}",
    "{'a':1}",
    "{a:1}",
    '{"a":NaN}',
]

_COMMON_MAPPINGS = {
    "#event_name": ["_eventname", "String"],
    "#account_id": ["_accountid", "String"],
    "#distinct_id": ["_distinctid", "String"],
    "#time": ["_time", "Date"],
    "#zone_offset": ["", "Zone"],
    "level": ["level", "Number"],
}
_ITEM_CHANGE_MAPPINGS = {
    "item": ["item_id", "String"],
    "before": ["old_cnt", "Number"],
    "after": ["new_cnt", "String"],
    "direction": ["", "CHANGETYPE", "ignored"],
    'the "name"': ["_eventname", "String"],
    "x": ["x", "String"],
    "when": ["_time", "Date"],
    "flag": ["flag", "Boolean"],
}
_VALID_RULES = {
    "register": {
        **_COMMON_MAPPINGS,
        "level": ["level", "String"],
        "total_pay_money": ["x", "String"],
        "a.b": ["a.b", "String"],
    },
    "order_paid": {
        **_COMMON_MAPPINGS,
        "total_pay_money": ["x", "Number"],
        "Level": ["flag", "Boolean"],
        "#type": ["level", "Number"],
    },
    "remind": {
        **_COMMON_MAPPINGS,
        "remind_type": [None, "REMINDTYPE"],
        "origin": [_ITEM_CHANGE_MAPPINGS | {"direction": ["", "?"]}, "JSONARRAY", 1],
    },
    "item_change": {
        **_COMMON_MAPPINGS,
        "change": [json.dumps(_ITEM_CHANGE_MAPPINGS), "JSONARRAY", "1"],
        "spare": [{}, "JSONARRAY", "1"],
    },
    "match_result": {
        **_COMMON_MAPPINGS,
        "mode": ["flag", "String"],
        "teammate": ["x", "String"],
        "duration": ["old_cnt", "Number"],
        "score": ["new_cnt", "String"],
        "change": ["x", "String"],
    },
    "lists": {
        **_COMMON_MAPPINGS,
        "bag": ["bag", "Array"],
        "properties": ["x", "Array"],
        "a#b": ["level", "String", None, 4],
    },
    "wrapped": {
        "#event_name": ["level", "Number"],
        "#time": ["x", "String"],
        "bag": ["bag", "JSONARRAY", 0],
        "": ["x", "String"],
    },
    "flags": {
        "flag": ["x", "Boolean"],
        "a": ["x", "string"],
        "b": ["x", None],
        "c": ["", "CHANGETYPE"],
        "d": ["x", "JSONARRAY", None],
    },
    "dates": {
        **_COMMON_MAPPINGS,
        "#time": ["x", "Date"],
        'we"ird\n`名`': ["x", "String"],
    },
    "": {},
    "7": {"#account_id": ["x", "Number"], "#time": ["_time", "Date"]},
    "sub_seven_day_remind": {"never": ["x", "String"]},
}
_INVALID_RULES = [
    *(
        None,
        "",
        "[]",
        '{"a":["x","String"]',
        '{"a":["x","String"]} x',
        {"a": "String"},
        {"a": ["x"]},
        {"a": None},
    ),
    *(
        {"a": ["x", "JSONARRAY"]},
        {"a": ["x", "JSONARRAY", "1"]},
        {"a": [{"c": ["x"]}, "JSONARRAY", "1"]},
    ),
]
_UNSTABLE_RULE_NAMES = ["unstable", "deleted", "renamed", "Renamed "]
_EVENT_NAMES = [
    *_VALID_RULES,
    *ALIASES,
    *_UNSTABLE_RULE_NAMES,
    "REGISTER ",
    "twin_a",
    "twin_b",
    "twin_c",
    "名字",
]


def _skewed_key(rng: Random, prefix: str, cardinality: int) -> str:
    return (
        f"{prefix}0"
        if rng.random() < 1 / 3
        else f"{prefix}{rng.randrange(cardinality)}"
    )


def _random_minute(rng: Random) -> int:
    """Sample a minute offset from a set that includes midnights and is small enough to produce ties."""
    return rng.randrange(28) * 24 * 60 + rng.choice(
        [0, 0, 14, 15, 30, 31, 60, 900, 1439]
    )


def _corrupt_fields(rng: Random, fields: dict, probability: float) -> dict[str, str]:
    """Serialize each field as JSON, replacing it with an edge-case value with the given ``probability``."""
    return {
        key: (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < probability
            else json.dumps(fields[key])
        )
        for key in fields
    }


def _random_payload(rng: Random, minute: int) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(_INVALID_PAYLOADS)
    name = "item_change" if rng.random() < 0.25 else rng.choice(_EVENT_NAMES)
    account = _skewed_key(rng, "a", 60)
    event_time_ms = to_epoch_millis(at(minute - rng.choice([0, 0, 0, 1, 30, 3000, -5])))
    base_fields = {
        "_eventname": name,
        "_accountid": account,
        "_distinctid": rng.choice(
            ["d000000000000", f"a{int(account[1:]) // 2}", f"own{account}"]
        ),
        "_keyid": _skewed_key(rng, "k", 2000),
        "_time": event_time_ms + 28_800_000,
        "time": str(event_time_ms // 1000 + rng.choice([0, 0, 3600])),
        "group_id": rng.randrange(3),
        "level": rng.randrange(5),
        "flag": rng.choice([0, 1, "T", False]),
        "item_id": _skewed_key(rng, "i", 3),
        "old_cnt": rng.randrange(3),
        "new_cnt": rng.randrange(3),
        **(
            {f"twin{index}": True for index in range(4 + (name == "twin_c"))}
            if name.startswith("twin")
            else {}
        ),
    }
    fields = _corrupt_fields(rng, base_fields, 0.03)
    wrapped = rng.choice(_WRAPPED_ARRAYS)
    fields["bag"] = rng.choice(
        [wrapped, json.dumps(f" {wrapped}\n"), rng.choice(EDGE_CASE_VALUES)]
    )
    fields["x"] = rng.choice(EDGE_CASE_VALUES)
    if rng.random() < 0.2:
        fields[rng.choice(["a.b", "x/*", "x/a", "X", "", "#time", "#zone_offset"])] = (
            rng.choice(EDGE_CASE_VALUES)
        )
    members = [
        f"{json.dumps(key)}:{value}"
        for key, value in fields.items()
        if rng.random() > 0.02
    ]
    if rng.random() < 0.1:
        members.insert(
            rng.randrange(len(members) + 1),
            f'"{rng.choice(["x", "level"])}":{rng.choice(EDGE_CASE_VALUES)}',
        )
    payload = rng.choice(["{%s}", "{%s}", "{%s}", " {\r\n%s }\n"]) % ",".join(members)
    if rng.random() < 0.1:
        payload = payload.replace("_", "\\u005f")
    return payload


def _generate_messages(rng: Random, count: int) -> list[tuple]:
    rows = []
    for message_id, offset in enumerate(rng.sample(range(3 * count), count), start=-5):
        minute = _random_minute(rng)
        arrived_at = at(minute) + timedelta(microseconds=rng.choice([0, 0, 1, 999]))
        rows.append(
            (
                message_id,
                int(_skewed_key(rng, "", 60)),
                offset,
                arrived_at,
                None,
                _random_payload(rng, minute),
            )
        )
    return rows


def _random_rule(rng: Random):
    return rng.choice([*_VALID_RULES.values(), *_INVALID_RULES])


def _generate_rule_changes(rng: Random) -> list[tuple]:
    edits = []
    for _ in range(90):
        name = rng.choice(
            [*_UNSTABLE_RULE_NAMES, "item_change", "remind", "lists", None]
        )
        row = (name, _random_rule(rng))
        other_row = (rng.choice(_UNSTABLE_RULE_NAMES), _random_rule(rng))
        after, before = rng.choice(
            [(row, None), (row, row), (None, row), (row, other_row)]
        )
        edits += [(_random_minute(rng), after, before)] * rng.choice([1, 1, 2])
    cutoff_minute = _TIME_SPAN_MINUTES - 2
    edits += [
        (cutoff_minute + 1, (name, _VALID_RULES[name]), None)
        for name in ("item_change", "remind", "lists")
    ]
    edits += [
        (cutoff_minute + 1, (name, _COMMON_MAPPINGS), None)
        for name in ("deleted", "renamed")
    ]
    edits += [
        (cutoff_minute + 1, None, ("deleted", _COMMON_MAPPINGS)),
        (cutoff_minute + 1, ("Renamed ", None), ("renamed", _COMMON_MAPPINGS)),
    ]
    edits += [(cutoff_minute + 1, ("unstable", "{"), None)]
    rows = [change(index, *edit) for index, edit in enumerate(edits)]
    noise_payloads = [
        None,
        "",
        "[]",
        '{"ts_ms":1}',
        '{"ts_ms":1}',
        '{"after":"{}"}',
        '{"after":{}}',
        '{"after":{"event_name":5,"ta_format":{}}}',
    ]
    return rows + [
        (1000 + index, at(_random_minute(rng)), payload)
        for index, payload in enumerate(noise_payloads)
    ]


def _generate_deliveries(rng: Random) -> list[tuple]:
    chain_edges = [
        {"#account_id": f"c{index:03}", "#distinct_id": f"link{index + step}"}
        for index in range(70)
        for step in (0, 1)
    ]
    star_edges = [
        {"#account_id": f"h{index}", "#distinct_id": "arcade"} for index in range(50)
    ]
    payloads = [*map(as_json, chain_edges + star_edges), *_INVALID_PAYLOADS]
    for _ in range(300):
        base_fields = {
            "#account_id": _skewed_key(rng, "a", 80),
            "#distinct_id": rng.choice(["", None, "d000000000000"]),
            "#event_name": rng.choice(["register", "order_paid", "lists", "gone", 1]),
            "#time": f"2025-02-{rng.randint(20, 30)} {rng.choice(['00', '23', '23', '24'])}:59:59.999",
            "#type": "track",
            "properties": {
                "level": rng.choice([3, "4", -1, None, 2.5]),
                rng.choice(["bag", "old"]): [],
            },
        }
        fields = _corrupt_fields(rng, base_fields, 0.05)
        payloads.append(
            "{" + ",".join(f'"{key}":{value}' for key, value in fields.items()) + "}"
        )
    payloads += [payloads[-1]] * 200 + rng.sample(payloads, 40)
    rows = [
        (index, START - timedelta(days=rng.randrange(5)), payload)
        for index, payload in enumerate(payloads)
    ]
    return rows + rng.sample(rows, 30)


def _generate_other_changes(rng: Random) -> list[tuple]:
    tables = ["game_conf.partner_rules"] * 3 + [
        "game_conf.staged_rules",
        "game_test.mapping_rules",
        "game_conf",
        None,
    ]
    names = [*_UNSTABLE_RULE_NAMES, "remind", "twin_a", None]
    return [
        change(
            index,
            _random_minute(rng),
            (rng.choice(names), _random_rule(rng)),
            table=rng.choice(tables),
        )
        for index in range(60)
    ]


def _generate_faulty_output(rng: Random, dataset: Dataset) -> list[tuple]:
    """Return the expected records with some dropped, duplicated, reformatted, modified, truncated or sent early."""
    deliveries = [(START, None), (START, "{}"), (START, "[]")]
    for conversion in dataset.expected:
        payload = compact(conversion.record)
        reformatted = payload.replace("#type", r"\u0023type").replace(
            ":8,", " : 0.8e1, "
        )
        variants = [reformatted, payload.replace(":8,", ':"8",'), payload[:-1]]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            delay = timedelta(
                microseconds=rng.choice([-1, 0, 999, rng.randrange(10**11)])
            )
            deliveries.append(
                (
                    conversion.message.arrived_at + delay,
                    rng.choice([payload] * 9 + variants),
                )
            )
    rows = [(index, *delivery) for index, delivery in enumerate(deliveries)]
    return rows + rng.sample(rows, 20)


def write_edge_case_tables(
    data_dir: Path, seed: int = 1, num_messages: int = 2500
) -> str:
    rng = Random(seed)
    snapshot = [
        (name, _random_rule(rng)) for name in (*_VALID_RULES, "unstable", None, None)
    ]
    snapshot += _VALID_RULES.items()
    drafts = [
        (rng.choice([*_EVENT_NAMES, None, "unseen"]), _random_rule(rng))
        for _ in range(40)
    ]
    drafts += [
        ("dates", _VALID_RULES["dates"]),
        ("register", dict(reversed(_VALID_RULES["register"].items()))),
    ]
    commits = [
        (
            rng.choice(["normalizer", "other"]),
            int(_skewed_key(rng, "", 70)),
            rng.randrange(3 * num_messages),
            at(_random_minute(rng)),
        )
        for _ in range(400)
    ]
    tables = {
        "raw_events": _generate_messages(rng, num_messages),
        "mapping_rules": [
            (index, name, as_json(rule)) for index, (name, rule) in enumerate(snapshot)
        ],
        "rule_changes": _generate_rule_changes(rng),
        "staged_rules": [
            (index, name, as_json(rule)) for index, (name, rule) in enumerate(drafts)
        ],
        "offset_commits": commits + commits[:20],
        "track_archive": _generate_deliveries(rng),
        "other_changes": _generate_other_changes(rng),
    }
    tables["audit_input"] = [
        (message_id, arrived_at, payload)
        for message_id, _, _, arrived_at, _, payload in tables["raw_events"]
    ]
    tables["audit_output"] = _generate_faulty_output(
        rng, Dataset(write_tables(data_dir, **tables))
    )
    return write_tables(
        data_dir, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )
