"""In-memory dataset loaded from a directory of Parquet tables, with rule versions and per-message conversions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model.values import (
    ALIASES,
    FAILED,
    apply_entry,
    entries_of,
    parse_object,
    build_record,
    rule_status,
    text_of,
)


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


@dataclass
class RuleVersion:
    number: int | None = None
    text: str | None = None
    arrived_at: datetime | None = None
    change_id: int | None = None


class Conversion:
    """The result of applying a rule version to a message."""

    def __init__(self, message: SimpleNamespace, version: RuleVersion) -> None:
        self.message, self.version = message, version
        self.id = message.message_id
        self.key = message.key
        self.event = message.event
        self.entries = entries_of(version.text)
        self.values = {
            target: apply_entry(self.event, entry)
            for target, entry in self.entries.items()
        }
        self.failed = sorted(
            target for target, value in self.values.items() if value is FAILED
        )
        if self.event is None:
            self.outcome = "invalid"
        elif version.text is None:
            self.outcome = "unmapped"
        elif rule_status(version.text) != "usable":
            self.outcome = "broken_rule"
        else:
            self.outcome = "bad_value" if self.failed else "emitted"
        self.record = build_record(self.values) if self.outcome == "emitted" else None
        self.properties = self.record["properties"] if self.record else None


def _parse_row_image(envelope: dict | None, image_key: str) -> SimpleNamespace | None:
    row = (envelope or {}).get(image_key)
    if not isinstance(row, dict):
        return None
    return SimpleNamespace(
        name=text_of(row.get("event_name")), text=text_of(row.get("ta_format"))
    )


class Dataset:
    def __init__(self, folder: str) -> None:
        self.folder = folder

    def table(self, name: str) -> list[SimpleNamespace]:
        """Read a table and return its rows sorted by the first column."""
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        return [
            SimpleNamespace(**row)
            for row in table.sort_by(table.column_names[0]).to_pylist()
        ]

    def newest(self, name: str) -> dict[str, str | None]:
        return {
            row.event_name: row.ta_format
            for row in self.table(name)
            if row.event_name is not None
        }

    @cached_property
    def messages(self) -> list[SimpleNamespace]:
        return self.topic("raw_events")

    def topic(self, name: str) -> list[SimpleNamespace]:
        """Return a topic's parsed messages in arrival order."""
        messages = sorted(self.table(name), key=lambda row: row.arrived_at)
        for message in messages:
            message.event = parse_object(message.payload)
            message.name = text_of((message.event or {}).get("_eventname"))
            message.key = ALIASES.get(message.name, message.name)
            message.day = message.arrived_at.date()
        return messages

    @cached_property
    def events(self) -> list[SimpleNamespace]:
        return [message for message in self.messages if message.event is not None]

    @cached_property
    def named(self) -> list[SimpleNamespace]:
        return [message for message in self.messages if message.name is not None]

    @cached_property
    def changes(self) -> list[SimpleNamespace]:
        return self.feed("rule_changes")

    def feed(self, name: str) -> list[SimpleNamespace]:
        """Return a CDC feed's parsed changes in arrival order."""
        changes = sorted(self.table(name), key=lambda row: row.arrived_at)
        for change in changes:
            change.envelope = parse_object(change.payload)
            change.before, change.after = _parse_row_image(
                change.envelope, "before"
            ), _parse_row_image(change.envelope, "after")
        return changes

    @cached_property
    def archived(self) -> list[dict]:
        parsed = map(parse_object, {row.payload for row in self.table("track_archive")})
        return [record for record in parsed if record is not None]

    @cached_property
    def versions(self) -> dict[str, list[RuleVersion]]:
        versions = {
            name: [RuleVersion(1, text)]
            for name, text in self.newest("mapping_rules").items()
        }
        for change in self.changes:
            if change.after and change.after.name is not None:
                history = versions.setdefault(change.after.name, [])
                history.append(
                    RuleVersion(
                        len(history) + 1,
                        change.after.text,
                        change.arrived_at,
                        change.change_id,
                    )
                )
        return versions

    def current(self, key: str | None) -> RuleVersion:
        return self.versions.get(key, [RuleVersion()])[-1]

    def version_when(
        self, key: str | None, has_arrived: Callable[[datetime], bool]
    ) -> RuleVersion:
        available_versions = [
            version
            for version in self.versions.get(key, [])
            if version.arrived_at is None or has_arrived(version.arrived_at)
        ]
        return available_versions[-1] if available_versions else RuleVersion()

    @cached_property
    def now(self) -> list[Conversion]:
        """All messages, each converted with the latest version of its rule."""
        return [
            Conversion(message, self.current(message.key)) for message in self.messages
        ]

    @cached_property
    def then(self) -> list[Conversion]:
        """All messages, each converted with the rule version in effect at its arrival time."""
        return list(map(self._at_arrival, self.messages))

    def _at_arrival(self, message: SimpleNamespace) -> Conversion:
        return Conversion(
            message, self.version_when(message.key, message.arrived_at.__ge__)
        )

    @cached_property
    def expected(self) -> list[Conversion]:
        """Conversions whose records the audited deployment should have emitted."""
        return [
            conversion
            for conversion in map(self._at_arrival, self.topic("audit_input"))
            if conversion.record
        ]

    @cached_property
    def emitted(self) -> list[Conversion]:
        return [conversion for conversion in self.now if conversion.record]
