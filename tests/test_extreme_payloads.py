"""Tests that very deep, wide or long payloads are processed in full without failing any job."""

from __future__ import annotations

import json

import pytest

from tests.builders import assert_rows, event, message, write_tables
from tests.model import conversion_jobs, traffic_jobs
from tests.model.dataset import Dataset
from trackloom import Normalizer, Tables
from trackloom.jobs import available_jobs
from trackloom.sources.outputs import RecordLines, RoutedTable

RULES = {
    "text": {
        "cut": ["x", "String"],
        "whole": [{"text": ["x", "String"]}, "JSONARRAY", "1"],
    },
    "list": {"list": ["x", "Array"]},
    "wrapped": {"wrapped": ["x", "JSONARRAY", "0"]},
    "number": {
        "number": ["x", "Number"],
        "date": ["x", "Date"],
        "flag": ["x", "Boolean"],
    },
}


def nested(depth: int) -> str:
    return '{"x":[' * depth + "1" + "]}" * depth


@pytest.fixture(scope="module")
def extreme(tmp_path_factory) -> Dataset:
    fields = [
        json.loads(nested(60)),
        {"x": [{"id": index % 7} for index in range(20_000)]},
        json.dumps({"x": [json.dumps({"x": json.dumps({"x": "\0"})})]}),
        *(text * 100_000 for text in (",", "a,", "\\", '"', "{", " ", "🙂")),
        "7" * 4000,
    ]
    events = [event(name, x=field) for name in RULES for field in fields]
    events.append(event("text", **{f"é{index}": index for index in range(5000)}, x=1))
    messages = [message(index, payload) for index, payload in enumerate(events)]
    return Dataset(
        write_tables(tmp_path_factory.mktemp("extreme"), RULES, raw_events=messages)
    )


@pytest.mark.parametrize(
    "expected",
    [
        conversion_jobs.normalize_events,
        traffic_jobs.infer_event_schemas,
        traffic_jobs.discover_nested_paths,
    ],
)
def test_extreme_payloads_are_fully_processed(spark, extreme, expected):
    assert_rows(
        available_jobs()[expected.__name__](spark, extreme.folder), expected(extreme)
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("infer_event_schemas", 2),
        ("discover_nested_paths", 2 + 2 * 495),
    ],
)
def test_nested_payloads_are_valid_only_within_parser_depth_limit(
    spark, tmp_path, job, rows
):
    messages = [
        message(depth, f'{{"_eventname":"text","x":{nested(depth)}}}')
        for depth in (495, 20_000)
    ]
    assert (
        len(
            available_jobs()[job](
                spark, write_tables(tmp_path, RULES, raw_events=messages)
            ).collect()
        )
        == rows
    )


def test_well_formed_events_are_not_silently_dropped(spark, tmp_path):
    # The last two payloads are synthetic test data, intentionally malformed.
    members = [
        f'"unread":{"7" * 5000}',
        f'"{"k" * 50_001}":1',
        f'"x":{nested(500)}',
        f'"x":"{"[" * 60_000}",',
        "?",
    ]
    messages = [
        message(index, f'{{"_eventname":"text",{member}}}')
        for index, member in enumerate(members)
    ]
    tables = Tables(
        spark, write_tables(tmp_path, RULES, raw_events=[*messages, message(5, None)])
    )
    table = RoutedTable(spark, f"{tmp_path}/table")
    lines = RecordLines(spark, f"{tmp_path}/lines")
    for sink in (table, lines):
        sink.write(Normalizer(tables.current_rules()).convert(tables.messages()))
    assert_rows(table.records().select("message_id"), [(0,)])
    assert_rows(
        table.rejects().select("message_id", "parser_limit"),
        [(index, index < 3) for index in range(1, 6)],
    )
    assert [json.loads(row.value)["reason"] for row in lines.rejects().collect()] == [
        "parser_limit"
    ] * 2
