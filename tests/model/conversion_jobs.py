"""Expected output of the event conversion jobs. Each public function is named after the job it models."""

from __future__ import annotations

from datetime import datetime, timezone

from tests.model.dataset import Conversion, Dataset, RuleVersion, group_by
from tests.model.values import (
    FAILED,
    as_object,
    children_of,
    compact,
    counts_of,
    direction_of,
    to_epoch_millis,
    parts,
    plain,
    text_of,
    type_of,
)


def _property_count_and_json(conversion: Conversion) -> tuple:
    return len(conversion.properties), compact(conversion.record)


def _account_and_time(conversion: Conversion) -> tuple:
    return text_of(conversion.record.get("#account_id")), text_of(
        conversion.record.get("#time")
    )


def _group_by_event_name(conversions: list[Conversion]) -> dict:
    return group_by(
        (c for c in conversions if c.record),
        lambda c: text_of(c.record.get("#event_name")) or "",
    )


def _count_properties(conversions: list[Conversion]) -> int:
    return sum(len(c.properties) for c in conversions)


def normalize_events(data: Dataset):
    return [
        (c.id, c.key, *_account_and_time(c), *_property_count_and_json(c))
        for c in data.emitted
    ]


def normalize_event_stream(data: Dataset):
    return normalize_events(data)


def live_rule_updates(data: Dataset):
    return [
        (
            c.id,
            c.key,
            c.version.number,
            *_account_and_time(c),
            *_property_count_and_json(c),
        )
        for c in data.then
        if c.record
    ]


def publish_reader_progress(data: Dataset):
    batch_ends = [datetime(2025, 3, day, tzinfo=timezone.utc) for day in (8, 15, 22)]
    max_offsets = {}
    for batch_number, batch in group_by(
        data.then, lambda c: 1 + sum(c.message.arrived_at >= end for end in batch_ends)
    ).items():
        for partition, consumed in group_by(
            batch, lambda c: c.message.topic_partition
        ).items():
            batch_max_offset = max(c.message.topic_offset for c in consumed)
            max_offsets[partition] = max(
                batch_max_offset, max_offsets.get(partition, batch_max_offset)
            )
            counts = len(consumed), sum(bool(c.record) for c in consumed)
            yield batch_number, "track_service", partition, max_offsets[
                partition
            ] + 1, batch[-1].message.arrived_at, *counts


def follow_listed_tables(data: Dataset):
    rules = {
        name: ("mapping_rules", None, text)
        for name, text in data.newest("mapping_rules").items()
    }
    for message in sorted(
        [*data.changes, *data.feed("other_changes"), *data.messages],
        key=lambda row: row.arrived_at,
    ):
        if hasattr(message, "message_id"):
            *origin, text = rules.get(message.key, (None,))
            if (c := Conversion(message, RuleVersion(text=text))).record:
                yield c.id, c.key, *origin, *_property_count_and_json(c)
        elif (
            message.after
            and message.after.name is not None
            and isinstance(source := message.envelope.get("source"), dict)
        ):
            if source.get("db") == "game_conf" and source.get("table") in (
                "mapping_rules",
                "partner_rules",
            ):
                rules[message.after.name] = (
                    source["table"],
                    message.change_id,
                    message.after.text,
                )


def restart_after_failure(data: Dataset):
    outage_start = datetime(2025, 3, 15, tzinfo=timezone.utc)
    has_failure = int(
        any(message.arrived_at >= outage_start for message in data.messages)
    )
    emitted = [c for c in data.then if c.record]
    before_outage = [c for c in emitted if c.message.arrived_at < outage_start]
    yield "passing", 2 * has_failure, 0, len(emitted), _count_properties(emitted)
    yield "lasting", 3 * has_failure, has_failure, len(
        before_outage
    ), _count_properties(before_outage)


def checkpoint_resume(data: Dataset):
    stop_time = datetime(2025, 3, 15, tzinfo=timezone.utc)
    for c in data.then:
        if c.record:
            yield c.id, (
                1 if c.message.arrived_at < stop_time else 2
            ), c.key, c.version.number, *_property_count_and_json(c)


def run_from_settings(data: Dataset):
    for name, group in _group_by_event_name(data.then).items():
        times = [text_of(c.record["#time"]) for c in group if "#time" in c.record]
        yield name, len(group), _count_properties(group), min(times, default=None), max(
            times, default=None
        )


def start_from_latest(data: Dataset):
    start_time = datetime(2025, 3, 14, tzinfo=timezone.utc)
    rules = data.newest("mapping_rules")
    for message in sorted([*data.changes, *data.named], key=lambda row: row.arrived_at):
        if hasattr(message, "change_id"):
            if message.before and message.arrived_at < start_time:
                rules.pop(message.before.name, None)
            if message.after:
                rules[message.after.name] = message.after.text
        elif (
            message.arrived_at >= start_time
            and (
                c := Conversion(message, RuleVersion(text=rules.get(message.key)))
            ).record
        ):
            yield c.id, c.key, _account_and_time(c)[1], *_property_count_and_json(c)


def resume_from_committed_offsets(data: Dataset):
    commits = sorted(
        data.table("offset_commits"),
        key=lambda row: (row.committed_at, row.next_offset),
    )
    start_offsets = {
        row.topic_partition: row.next_offset
        for row in commits
        if row.consumer_group == "normalizer"
    }
    for c in data.emitted:
        partition = c.message.topic_partition
        offset = c.message.topic_offset
        if partition in start_offsets and offset >= start_offsets[partition]:
            yield c.id, partition, offset, c.key, *_property_count_and_json(c)


def normalize_fail_fast(data: Dataset):
    for partition, group in group_by(
        data.now, lambda c: c.message.topic_partition
    ).items():
        emitted_count = 0
        for processed_count, c in enumerate(
            sorted(group, key=lambda c: c.message.topic_offset)
        ):
            if c.outcome in ("broken_rule", "bad_value"):
                yield partition, emitted_count, c.message.topic_offset, c.id, c.outcome, len(
                    group
                ) - processed_count
                break
            emitted_count += bool(c.record)
        else:
            yield partition, emitted_count, None, None, None, 0


def replay_with_rule_history(data: Dataset):
    for key, group in group_by(
        (c for c in data.then if c.record), lambda c: (c.message.day, c.key)
    ).items():
        versions = {c.version.number for c in group}
        yield *key, len(group), len(versions), max(versions), _count_properties(group)


def quarantine_rejects(data: Dataset):
    return [
        (c.id, c.outcome, c.key, len(c.failed), min(c.failed, default=None))
        for c in data.now
        if not c.record
    ]


def redrive_dropped_events(data: Dataset):
    for old, new in zip(data.then, data.now):
        if new.record and not old.record:
            yield new.id, new.key, old.outcome, new.version.number, *_property_count_and_json(
                new
            )


def restate_records(data: Dataset):
    for old, new in zip(data.then, data.now):
        if old.record and new.record:
            action = (
                "unchanged" if compact(old.record) == compact(new.record) else "updated"
            )
            yield new.id, new.key, action, len(old.properties), len(new.properties)
        elif old.record:
            yield new.id, new.key, "deleted", len(old.properties), None
        elif new.record:
            yield new.id, new.key, "inserted", None, len(new.properties)


def export_typed_tables(data: Dataset):
    column_types = {
        "String": "text",
        "REMINDTYPE": "text",
        "Number": "integer",
        "Zone": "integer",
    }
    column_types |= {"Boolean": "flag", "Date": "time", "Array": "list"}
    for key, group in group_by(data.emitted, lambda c: c.key).items():
        for target, entry in group[0].entries.items():
            _, tag, mode = parts(entry)
            column_type = (
                "json"
                if tag == "JSONARRAY" and mode in ("0", "1")
                else column_types.get(tag)
            )
            if column_type and target != "#type":
                yield key, target, column_type, len(group), sum(
                    c.values[target] is not None for c in group
                )


def parse_events(data: Dataset):
    return [
        (message.message_id, message.name, len(message.event))
        for message in data.events
    ]


def rule_lookup(data: Dataset):
    matched = [c for c in data.now if c.version.text is not None]
    return [
        (c.id, c.message.name, c.key, c.version.number, len(c.version.text))
        for c in matched
    ]


def rule_as_of(data: Dataset):
    def get_version_at(key: str, event_time_ms: int | None) -> int | None:
        return (
            None
            if event_time_ms is None
            else data.version_when(
                key, lambda ts: to_epoch_millis(ts) <= event_time_ms - 28_800_000
            ).number
        )

    matched = [c for c in data.then if c.version.text is not None]
    return [
        (
            c.id,
            c.key,
            c.version.number,
            get_version_at(c.key, plain(c.event.get("_time"))),
        )
        for c in matched
    ]


def project_by_rule(data: Dataset):
    for c in data.emitted:
        for target, value in {**c.values, "#type": "track"}.items():
            if value is not None:
                yield c.id, target, "top" if "#" in target else "properties", type_of(
                    value
                ), text_of(value)


def _iter_mapping_results(data: Dataset, tag: str, mode: str | None = None):
    """Yield (conversion, target, source value, status, converted value) for each event and mapping with ``tag``."""
    for c in data.now:
        for target, entry in c.entries.items():
            if parts(entry)[1] == tag and mode in (None, parts(entry)[2]):
                value = c.values[target]
                status = (
                    "failed" if value is FAILED else "absent" if value is None else "ok"
                )
                yield c, target, c.event.get(parts(entry)[0]), status, (
                    value if status == "ok" else None
                )


def convert_strings(data: Dataset):
    for c, target, source, _, value in _iter_mapping_results(data, "String"):
        yield c.id, target, value, len(text_of(source) or "") >= 2048


def convert_numbers(data: Dataset):
    return [
        (c.id, target, status, value)
        for c, target, _, status, value in _iter_mapping_results(data, "Number")
    ]


def convert_booleans(data: Dataset):
    return [
        (c.id, target, status, value)
        for c, target, _, status, value in _iter_mapping_results(data, "Boolean")
    ]


def convert_times(data: Dataset):
    for tag in ("Date", "Zone"):
        for c, target, _, status, value in _iter_mapping_results(data, tag):
            yield c.id, target, tag, status, text_of(value)


def convert_pair_arrays(data: Dataset):
    for c, target, source, status, value in _iter_mapping_results(data, "Array"):
        if as_object(source) is not None:
            yield c.id, target, status, value


def convert_delimited_arrays(data: Dataset):
    for c, target, source, status, value in _iter_mapping_results(data, "Array"):
        if as_object(source) is None:
            yield c.id, target, status, value


def convert_wrapped_arrays(data: Dataset):
    for c, target, _, status, value in _iter_mapping_results(data, "JSONARRAY", "0"):
        yield c.id, target, status, None if value is None else len(value), text_of(
            value
        )


def convert_nested_objects(data: Dataset):
    for c, target, _, status, value in _iter_mapping_results(data, "JSONARRAY", "1"):
        yield c.id, target, status, None if value is None else len(value), text_of(
            value
        )


def convert_change_direction(data: Dataset):
    for c, target, *_ in _iter_mapping_results(data, "JSONARRAY", "1"):
        direction = direction_of(c.event)
        result = (None, "failed") if direction is FAILED else (direction, "ok")
        for child, entry in children_of(c.entries[target]).items():
            if entry[1] == "CHANGETYPE":
                yield c.id, target, child, *counts_of(c.event), *result


def convert_original_names(data: Dataset):
    return [
        (c.id, target, name, c.key, name != c.key)
        for c, target, _, _, name in _iter_mapping_results(data, "REMINDTYPE")
    ]
