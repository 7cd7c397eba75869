"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.model.values import compact, parse_object

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_COLUMNS = {
    "raw_events": {
        "message_id": _ID,
        "topic_partition": _ID,
        "topic_offset": _ID,
        "arrived_at": _TIME,
        "message_key": _TEXT,
        "payload": _TEXT,
    },
    "mapping_rules": {"rule_id": _ID, "event_name": _TEXT, "ta_format": _TEXT},
    "rule_changes": {"change_id": _ID, "arrived_at": _TIME, "payload": _TEXT},
    "staged_rules": {"draft_id": _ID, "event_name": _TEXT, "ta_format": _TEXT},
    "offset_commits": {
        "consumer_group": _TEXT,
        "topic_partition": _ID,
        "next_offset": _ID,
        "committed_at": _TIME,
    },
    "track_archive": {"record_id": _ID, "delivered_at": _TIME, "payload": _TEXT},
    "partner_events": {"message_id": _ID, "arrived_at": _TIME, "payload": _TEXT},
    "other_changes": {"change_id": _ID, "arrived_at": _TIME, "payload": _TEXT},
    "audit_input": {"message_id": _ID, "arrived_at": _TIME, "payload": _TEXT},
    "audit_output": {"record_id": _ID, "delivered_at": _TIME, "payload": _TEXT},
}


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def as_json(value) -> str | None:
    """Serialize ``value`` as JSON, passing strings and None through unchanged."""
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, ensure_ascii=False)
    )


def message(
    message_id: int, payload, minute: float | None = None, partition: int = 0
) -> tuple:
    """Build an input topic row, using ``message_id`` as the offset and the default arrival minute."""
    return (
        message_id,
        partition,
        message_id,
        at(message_id if minute is None else minute),
        None,
        as_json(payload),
    )


def event(name: str, **fields) -> dict:
    return {"_eventname": name, **fields}


def change(
    change_id: int,
    minute: float,
    after: tuple | None = None,
    before: tuple | None = None,
    table: str | None = "game_conf.mapping_rules",
) -> tuple:
    """Build a CDC row for a rule change. The before and after images are ``(name, rule)`` tuples."""
    images = {"before": before, "after": after}
    envelope = {
        side: row and {"event_name": row[0], "ta_format": as_json(row[1])}
        for side, row in images.items()
    }
    source = table and dict(zip(("db", "table"), table.split(".")))
    return (
        change_id,
        at(minute),
        as_json({**envelope, "source": source, "op": "u" if after else "d"}),
    )


def count_written_rows(data_dir: Path | str) -> int:
    """Count the rows in all Parquet part files under ``data_dir``, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(data_dir).rglob("part-*.parquet")
    )


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Atomically write ``rows`` to a single Parquet file with the schema of ``table``."""
    columns = _COLUMNS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        temp_path,
    )
    temp_path.replace(path)


def write_tables(
    data_dir: Path, rules: dict | None = None, **tables: Iterable[tuple]
) -> str:
    """Write all tables to ``data_dir``, empty by default. ``rules`` populates ``mapping_rules`` by event name."""
    if rules:
        tables["mapping_rules"] = [
            (index, name, as_json(rule))
            for index, (name, rule) in enumerate(rules.items())
        ]
    for name in _COLUMNS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def _to_comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, Decimal):
        return int(value)
    return tuple(value) if isinstance(value, list) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, canonicalizing the ``record`` JSON because its key order is not significant."""
    record_mask = [name == "record" for name in df.columns]
    return [
        tuple(
            compact(parse_object(value)) if is_record and value else value
            for is_record, value in zip(record_mask, row)
        )
        for row in df.collect()
    ]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the ``expected`` rows, in any order."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_to_comparable, row)) for row in rows)
        for rows in (collect_rows(df), expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows: {str(unexpected[:3])[:1500]}\n"
            f"{len(missing)} missing rows: {str(missing[:3])[:1500]}"
        )
