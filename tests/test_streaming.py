"""Tests for streaming jobs across rule changes, restarts and micro-batch replays after a crash."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pytest

from tests.builders import (
    assert_rows,
    at,
    event,
    message,
    count_written_rows,
    write_rows,
    write_tables,
)
from trackloom import Tables
from trackloom.sources.files import file_stream
from trackloom.sources.outputs import RoutedTable
from trackloom.sources.replay import SEGMENT_SETTING
from trackloom.sources.tables import SCHEMAS
from trackloom.streaming import dedupe, field_registry, landing, monitoring, sessions
from trackloom.streaming.batches import AVAILABLE_NOW

NUMBER = {"n": ["x", "Number"]}
TEXT = {"n": ["x", "String"]}
MINUTE_MS, SHIFT_MS = 60_000, 28_800_000


class Topic:
    """A directory-backed fake topic that writes one file per publish call."""

    def __init__(self, spark, base_dir: Path, table: str) -> None:
        self._folder = base_dir / f"{table}_topic"
        self._table = table
        self._files = 0
        self._folder.mkdir()
        self.stream = file_stream(spark, str(self._folder), "parquet", SCHEMAS[table])

    def publish(self, *rows: tuple) -> None:
        self._files += 1
        write_rows(self._folder / f"{self._files}.parquet", self._table, rows)


@pytest.fixture
def events(spark, tmp_path) -> Topic:
    return Topic(spark, tmp_path, "raw_events")


@pytest.fixture
def feed(spark, tmp_path) -> Topic:
    return Topic(spark, tmp_path, "rule_changes")


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    return Tables(
        spark, write_tables(tmp_path, {"e": NUMBER, "timed": {"#time": ["x", "Date"]}})
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def simulate_crash_before_commit(output: str, checkpoint: str = "checkpoint") -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(output, checkpoint, "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_crash(start, output: str, topic: Topic, *batches: list[tuple]) -> None:
    """Run a job once per batch, replay the last batch after a simulated crash, then run it with no new input."""
    for rows in batches:
        topic.publish(*rows)
        start(output, AVAILABLE_NOW).awaitTermination()
    simulate_crash_before_commit(output)
    for _ in range(2):
        start(output, AVAILABLE_NOW).awaitTermination()


def values_in(sink: RoutedTable) -> list[tuple]:
    rows = sink.records().select("message_id", "rule_version", "record").collect()
    return sorted((*row[:2], json.loads(row.record)["properties"]["n"]) for row in rows)


def test_landing_writes_messages_unchanged_exactly_once(spark, events, output):
    rows = [message(1, "two\nlines"), message(2, None, 24 * 60), message(3, "")]
    start = partial(landing.start_landing, events.stream)
    run_with_crash(start, output, events, rows[:1], rows[1:])
    assert_rows(
        landing.landed_messages(spark, output), [(*row, row[3].date()) for row in rows]
    )


def test_multi_file_topic_is_streamed_in_place_in_bounded_batches(
    spark, tmp_path, output, configure
):
    for index in range(4):
        write_rows(
            tmp_path / "raw_events.parquet" / f"{index}.parquet",
            "raw_events",
            [message(index, "{}")],
        )
    configure(
        SEGMENT_SETTING,
        max(path.stat().st_size for path in tmp_path.glob("*/*.parquet")),
    )
    assert_rows(
        landing.land_raw_events(spark, str(tmp_path), output).select("messages"), [(4,)]
    )
    assert len(list(Path(output).glob("checkpoint/commits/[0-9]*"))) == 4
    assert not Path(output, "replay").exists()


def test_late_events_update_hourly_counts_exactly_once(spark, events, tables, output):
    batches = [[message(index, event("timed", x=index))] for index in (1, 2)]
    start = partial(
        monitoring.start_hourly_counts, events.stream, tables.current_rules()
    )
    run_with_crash(start, output, events, *batches)
    assert_rows(
        monitoring.hourly_count_table(spark, output).read(),
        [("timed", "1970-01-01 00", 2, at(2), "2020-01")],
    )


def test_deduplication_state_survives_restart(spark, events, output):
    first = [
        message(2, event("e", _keyid="k"), 1),
        message(1, event("retry", _keyid="k"), 2),
        message(3, "{}"),
    ]
    second = [
        message(4, event("e", _keyid="k")),
        message(5, '{ "_keyid" : "K" }'),
        message(6, "{}"),
        message(7, "[]"),
    ]
    start = partial(dedupe.start_dedupe, events.stream)
    run_with_crash(start, output, events, first, second)
    expected = [
        (*first[0], "k", "e"),
        (*first[2], None, None),
        (*second[1], "K", None),
        (*second[2], None, None),
    ]
    assert_rows(dedupe.deduplicated_events(spark, output), expected)


def test_events_without_id_add_no_state_and_batch_is_read_once(spark, events, output):
    events.publish(
        *(
            message(index, event("e", _keyid="k" if index < 10 else ""))
            for index in range(1000)
        )
    )
    query = dedupe.start_dedupe(events.stream, output, AVAILABLE_NOW)
    query.awaitTermination()
    [progress] = query.recentProgress
    assert (progress.numInputRows, progress.stateOperators[0].numRowsTotal) == (1000, 1)
    assert dedupe.deduplicated_events(spark, output).count() == 991


def test_fields_are_registered_once(spark, events, output):
    first = [
        message(2**63 - 1, event("e", x=1), 0),
        message(-(2**63), event("e", x=1), 1),
    ]
    second = [message(2, event("e", x="1", y=None))]
    start = partial(field_registry.start_field_registry, events.stream)
    run_with_crash(start, output, events, first, second)
    assert_rows(
        field_registry.field_registry(spark, output)
        .read()
        .drop("event_name", "first_seen"),
        [
            ("_eventname", "string", 2**63 - 1, 0),
            ("x", "number", 2**63 - 1, 0),
            ("x", "string", 2, 1),
        ],
    )


def test_late_event_merges_sessions_without_rewriting_other_days(spark, events, output):
    midnight = 20_150 * 24 * 60

    def build_message(message_id: int, minute: int) -> tuple:
        return message(
            message_id,
            {"_accountid": "a", "_time": (midnight + minute) * MINUTE_MS + SHIFT_MS},
        )

    first = [
        build_message(1, -31),
        build_message(2, 29),
        build_message(3, 60),
        build_message(4, 9000),
    ]
    start = partial(sessions.start_sessions, events.stream)
    run_with_crash(start, output, events, first, [build_message(5, -1)])
    spans = [(-31, 29, 3), (60, 60, 1), (9000, 9000, 1)]
    assert_rows(
        sessions.session_table(spark, output).read().drop("days"),
        [
            ("a", (midnight + start) * MINUTE_MS, (midnight + end) * MINUTE_MS, count)
            for start, end, count in spans
        ],
    )
    assert len(list(Path(output).rglob("days=20156_20156"))) == 1


def test_event_does_not_rewrite_sessions_of_other_accounts(spark, events, output):
    for accounts, expected_count in ((range(500), 500), ([7], 501)):
        events.publish(
            *(
                message(account, {"_accountid": account, "_time": 1741247005356})
                for account in accounts
            )
        )
        sessions.start_sessions(events.stream, output, AVAILABLE_NOW).awaitTermination()
        assert count_written_rows(f"{output}/sessions") == expected_count
    assert_rows(
        sessions.session_table(spark, output).read().groupBy("events").count(),
        [(1, 499), (2, 1)],
    )
