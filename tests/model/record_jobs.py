"""Expected output of jobs that read converted or archived records. Each public function is named after the job it models."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

from tests.model.dataset import Dataset, group_by
from tests.model.values import (
    Fractional,
    day_of,
    parse_object,
    parts,
    plain,
    text_of,
    type_of,
)


def _dated_records(data: Dataset, rule_key: str | None = None) -> list[dict]:
    return [
        c.record
        for c in data.emitted
        if rule_key in (None, c.key) and day_of(c.record.get("#time"))
    ]


def _record_date(record: dict):
    return day_of(record.get("#time"))


def _count_distinct(records: list[dict], field: str) -> int:
    return len({text_of(record.get(field)) for record in records} - {None, ""})


def _group_by_account(records: list[dict]) -> dict:
    accounts = group_by(
        filter(_record_date, records), lambda record: text_of(record.get("#account_id"))
    )
    return {account: group for account, group in accounts.items() if account}


def compact_track_archive(data: Dataset):
    for payload, group in group_by(
        data.table("track_archive"), lambda row: row.payload
    ).items():
        if (record := parse_object(payload)) is not None:
            delivered_at, record_id = min(
                (row.delivered_at, row.record_id) for row in group
            )
            yield record_id, delivered_at, len(
                {row.record_id for row in group}
            ), text_of(record.get("#event_name")), _record_date(record)


def validate_track_archive(data: Dataset):
    for record_id, payload in {
        row.record_id: row.payload for row in data.table("track_archive")
    }.items():
        record = parse_object(payload) or {}
        checks = {
            "not_object": parse_object(payload) is None,
            "wrong_type": record.get("#type") != "track",
            "no_event_name": not text_of(record.get("#event_name")),
            "no_identity": not text_of(record.get("#account_id"))
            and not text_of(record.get("#distinct_id")),
            "bad_time": not _record_date(record),
            "bad_properties": not isinstance(record.get("properties"), dict),
            "ok": True,
        }
        yield record_id, next(status for status, applies in checks.items() if applies)


def upsert_account_profiles(data: Dataset):
    def get_latest_value(records: list[dict], name: str) -> int | None:
        records_with_properties = [
            record for record in records if isinstance(record.get("properties"), dict)
        ]
        values = [
            (record["#time"], plain(record["properties"].get(name)))
            for record in records_with_properties
        ]
        return max(
            (pair for pair in values if pair[1] is not None), default=("", None)
        )[1]

    for account, records in _group_by_account(
        data.archived + _dated_records(data)
    ).items():
        times = [record["#time"] for record in records]
        yield account, min(times), max(times), get_latest_value(
            records, "level"
        ), get_latest_value(records, "total_pay_money")


def property_type_conflicts(data: Dataset):
    property_usage = defaultdict(lambda: defaultdict(list))
    for c in data.emitted:
        for name, value in c.properties.items():
            property_usage[name][type_of(value)].append(c.key)
    for name, keys_by_type in property_usage.items():
        dominant_type = min(
            (-len(keys), json_type) for json_type, keys in keys_by_type.items()
        )[1]
        if len(keys_by_type) > 1:
            yield from (
                (
                    name,
                    json_type,
                    len(keys),
                    len(set(keys)),
                    min(keys),
                    json_type == dominant_type,
                )
                for json_type, keys in keys_by_type.items()
            )


def output_schema_changes(data: Dataset):
    def infer_schemas(records: list[dict]) -> dict:
        schemas = {}
        for record in records:
            name, properties = text_of(record.get("#event_name")), record.get(
                "properties"
            )
            if name is not None and isinstance(properties, dict):
                schemas.setdefault(name, set()).update(
                    (key, type_of(value)) for key, value in properties.items()
                )
        return schemas

    def format_types(schema: set, key: str) -> str | None:
        return (
            ",".join(sorted(json_type for field, json_type in schema if field == key))
            or None
        )

    old_schemas = infer_schemas(data.archived)
    new_schemas = infer_schemas([c.record for c in data.emitted])
    for name in old_schemas.keys() & new_schemas.keys():
        for key in {key for key, _ in old_schemas[name] ^ new_schemas[name]}:
            old = format_types(old_schemas[name], key)
            new = format_types(new_schemas[name], key)
            yield name, key, (
                "added" if old is None else "removed" if new is None else "retyped"
            ), old, new


def daily_active_accounts(data: Dataset):
    for day, records in group_by(_dated_records(data), _record_date).items():
        records_by_event = group_by(
            records, lambda record: text_of(record.get("#event_name"))
        )
        new_count, paying_count = (
            _count_distinct(records_by_event[name], "#account_id")
            for name in ("register", "order_paid")
        )
        yield day, len(records), _count_distinct(
            records, "#account_id"
        ), _count_distinct(records, "#distinct_id"), new_count, paying_count


def retention_cohorts(data: Dataset):
    active_counts = Counter()
    for records in _group_by_account(data.archived + _dated_records(data)).values():
        if signup_dates := [
            _record_date(record)
            for record in records
            if record.get("#event_name") == "register"
        ]:
            active_counts.update(
                {
                    (min(signup_dates), (day - min(signup_dates)).days)
                    for day in map(_record_date, records)
                    if day >= min(signup_dates)
                }
            )
    return [
        (day, offset, count, active_counts[day, 0], count / active_counts[day, 0])
        for (day, offset), count in active_counts.items()
    ]


def reminder_funnel(data: Dataset):
    step_counts = defaultdict(lambda: [0, 0, 0])
    for records in _group_by_account(_dated_records(data, "remind")).values():
        step_times = [""]
        for index, step in enumerate(
            ("sub_seven_day_remind", "remind_message_sended", "seven_day_remind_back")
        ):
            times = [
                record["#time"]
                for record in records
                if record["properties"].get("remind_type") == step
            ]
            if not (
                eligible_times := [time for time in times if time >= step_times[-1]]
            ):
                break
            step_times.append(min(eligible_times))
            step_counts[day_of(step_times[1])][index] += 1
    return [(day, *counts) for day, counts in step_counts.items()]


def item_flow(data: Dataset):
    flows = defaultdict(list)
    for record in _dated_records(data):
        if isinstance(change := record["properties"].get("change"), dict):
            dimensions = [text_of(change.get(name)) for name in ("item", "direction")]
            before = plain(change.get("before"))
            after = plain(change.get("after"))
            if None not in (*dimensions, before, after):
                flows[(_record_date(record), *dimensions)].append(
                    (after - before, record)
                )
    for key, group in flows.items():
        deltas, records = zip(*group)
        yield *key, len(group), deltas.count(0), sum(deltas), _count_distinct(
            records, "#account_id"
        )


def match_summary(data: Dataset):
    def compute_mean(matches: list[dict], name: str) -> float | None:
        numbers = [
            match[name] for match in matches if type_of(match.get(name)) == "number"
        ]
        return fmean(numbers) if numbers else None

    groups = group_by(
        _dated_records(data, "match_result"),
        lambda r: (_record_date(r), text_of(r["properties"].get("mode")) or ""),
    )
    for key, records in groups.items():
        matches = [record["properties"] for record in records]
        team_match_count = sum(
            text_of(match.get("teammate")) not in (None, "", "0") for match in matches
        )
        yield *key, len(matches), team_match_count, compute_mean(
            matches, "duration"
        ), compute_mean(matches, "score")


def top_list_elements(data: Dataset):
    lists = defaultdict(list)
    for c in data.emitted:
        for target, entry in c.entries.items():
            if parts(entry)[1] == "Array":
                lists[c.key, target].append(c.values[target])
    for key, group in lists.items():
        counts = Counter(element for elements in group for element in elements)
        ranked = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))
        for rank, (element, count) in enumerate(ranked[:10], 1):
            yield *key, rank, element, count, sum(
                element in elements for elements in group
            )


def stream_hourly_counts(data: Dataset):
    dated = (c for c in data.emitted if _record_date(c.record))
    for key, group in group_by(
        dated, lambda c: (c.key, c.record["#time"][:13])
    ).items():
        yield *key, len(group), group[-1].message.arrived_at


def stream_reject_alerts(data: Dataset):
    windows = defaultdict(Counter)
    for c in data.then:
        if c.version.text is not None:
            arrived_at = c.message.arrived_at
            latest_window_start = arrived_at.replace(
                minute=arrived_at.minute // 15 * 15, second=0, microsecond=0
            )
            for slide_index in range(4):
                windows[
                    c.key, latest_window_start - timedelta(minutes=15 * slide_index)
                ][c.outcome] += 1
    for key, outcomes in windows.items():
        rejected_count = outcomes.total() - outcomes["emitted"]
        if 2 * rejected_count > outcomes.total():
            yield *key, outcomes.total(), rejected_count, outcomes["broken_rule"]


def _reconciliation_key(record: dict) -> tuple:
    return tuple(
        text_of(record.get(field)) or ""
        for field in ("#account_id", "#event_name", "#time")
    )


def _comparison_key(value):
    if isinstance(value, dict):
        return frozenset(
            (key, _comparison_key(field_value)) for key, field_value in value.items()
        )
    if isinstance(value, list):
        return "array", *map(_comparison_key, value)
    return type_of(value), value.exact if isinstance(value, Fractional) else value


def _audited_deliveries(data: Dataset) -> dict[tuple, list]:
    rows = {row.record_id: row for row in data.table("audit_output")}.values()
    for row in rows:
        row.record = parse_object(row.payload)
    return group_by(
        (row for row in rows if row.record is not None),
        lambda row: _reconciliation_key(row.record),
    )


def reconcile_output_topic(data: Dataset):
    expected = group_by(data.expected, lambda c: _reconciliation_key(c.record))
    delivered = _audited_deliveries(data)
    for key in expected.keys() | delivered.keys():
        expected_counts, delivered_counts = (
            Counter(_comparison_key(row.record) for row in side[key])
            for side in (expected, delivered)
        )
        duplicated = sum(
            count
            for record, count in (delivered_counts - expected_counts).items()
            if record in expected_counts
        )
        missing = (expected_counts - delivered_counts).total()
        unexpected = sum(
            delivered_counts[record]
            for record in delivered_counts.keys() - expected_counts.keys()
        )
        altered = min(missing, unexpected)
        if duplicated or missing or unexpected:
            discrepancies = duplicated, altered, missing - altered, unexpected - altered
            id_lists = [c.id for c in expected[key]], [
                row.record_id for row in delivered[key]
            ]
            min_ids = (min(ids, default=None) for ids in id_lists)
            yield *key, expected_counts.total(), delivered_counts.total(), (
                expected_counts & delivered_counts
            ).total(), *discrepancies, *min_ids


def delivery_latency(data: Dataset):
    delivered = _audited_deliveries(data)
    for key, group in group_by(data.expected, lambda c: (c.message.day, c.key)).items():
        latencies = []
        for c in group:
            delays = (
                row.delivered_at - c.message.arrived_at
                for row in delivered[_reconciliation_key(c.record)]
            )
            latencies += sorted(
                delay // timedelta(milliseconds=1)
                for delay in delays
                if delay >= timedelta()
            )[:1]
        latencies.sort()
        ranks = (-(-percentile * len(latencies) // 100) for percentile in (50, 99, 100))
        yield *key, len(group), len(latencies), *(
            latencies[rank - 1] if rank else None for rank in ranks
        )
