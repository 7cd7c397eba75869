"""Expected rows for the raw traffic analysis jobs. Each function is named after the job it models."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise

from tests.model.dataset import Dataset, group_by
from tests.model.values import as_object, to_epoch_millis, plain, text_of, type_of

_SHIFT_MS = 28_800_000


def _group_by_name(data: Dataset) -> dict:
    return group_by(data.named, lambda msg: msg.name)


def land_raw_events(data: Dataset):
    for key, group in group_by(
        data.messages, lambda msg: (msg.day, msg.topic_partition)
    ).items():
        payloads = [msg.payload.encode() for msg in group if msg.payload is not None]
        offsets = [msg.topic_offset for msg in group]
        yield *key, len(group), len(group) - len(payloads), sum(
            map(len, payloads)
        ), min(offsets), max(offsets)


def infer_event_schemas(data: Dataset):
    for name, events in _group_by_name(data).items():
        fields = (pair for msg in events for pair in msg.event.items())
        for (field, json_type), group in group_by(
            fields, lambda pair: (pair[0], type_of(pair[1]))
        ).items():
            max_length = (
                max(len(value) for _, value in group) if json_type == "string" else None
            )
            yield name, field, json_type, len(group), len(group) / len(
                events
            ), max_length


def schema_drift(data: Dataset):
    def infer_majority_schema(events: list) -> dict:
        counts = Counter(
            (field, type_of(value))
            for msg in events
            for field, value in msg.event.items()
        )
        return dict(pair for pair, count in counts.items() if 2 * count > len(events))

    for name, events in _group_by_name(data).items():
        schemas = [
            (day, infer_majority_schema(group))
            for day, group in group_by(events, lambda msg: msg.day).items()
        ]
        for (previous_day, old), (day, new) in pairwise(schemas):
            for field in old.keys() | new.keys():
                if old.get(field) != new.get(field):
                    yield name, field, day, previous_day, old.get(
                        field, "none"
                    ), new.get(field, "none")


def clock_offset_audit(data: Dataset):
    for key, group in group_by(
        data.events, lambda msg: (msg.day, text_of(msg.event.get("group_id")) or "")
    ).items():
        times = [
            (plain(msg.event.get("_time")), plain(msg.event.get("time")))
            for msg in group
        ]
        offsets = Counter(
            pair[0] // 1000 - pair[1] for pair in times if None not in pair
        )
        most_common_offset = min(
            ((-count, offset) for offset, count in offsets.items()), default=(0, None)
        )[1]
        yield *key, len(group), offsets.total(), offsets[28_800], most_common_offset


def late_event_report(data: Dataset):
    limits = {
        "early": 0,
        "minute": 60_000,
        "hour": 3_600_000,
        "day": 86_400_000,
        "later": float("inf"),
    }
    delays = defaultdict(list)
    for msg in data.named:
        if (time := plain(msg.event.get("_time"))) is not None:
            delay = to_epoch_millis(msg.arrived_at) - (time - _SHIFT_MS)
            delays[
                msg.key,
                next(bucket for bucket, limit in limits.items() if delay < limit),
            ].append(delay)
    return [(*key, len(group), min(group), max(group)) for key, group in delays.items()]


def consumer_lag(data: Dataset):
    partitions = group_by(data.messages, lambda msg: msg.topic_partition)
    commits = group_by(
        data.table("offset_commits"),
        lambda row: (row.consumer_group, row.topic_partition, row.committed_at),
    )
    for (consumer_group, partition, ts), group in commits.items():
        offset = max(row.next_offset for row in group)
        backlog = [
            m.arrived_at
            for m in partitions[partition]
            if m.topic_offset >= offset and m.arrived_at <= ts
        ]
        yield consumer_group, partition, ts, offset, len(backlog), min(
            backlog, default=None
        )


def counter_gap_audit(data: Dataset):
    changes = {}
    for msg in data.events:
        ids = [text_of(msg.event.get(field)) for field in ("_accountid", "item_id")]
        numbers = [
            plain(msg.event.get(field)) for field in ("_time", "old_cnt", "new_cnt")
        ]
        if all(ids) and None not in numbers:
            change = (*ids, *numbers)
            changes[change] = min(msg.message_id, changes.get(change, msg.message_id))
    sorted_changes = sorted(changes, key=lambda change: (change[2], changes[change]))
    for key, group in group_by(sorted_changes, lambda change: change[:2]).items():
        gaps = [change[3] - previous[4] for previous, change in pairwise(group)]
        yield *key, len(group), sum(map(bool, gaps)), sum(gaps), group[-1][4]


def find_alias_candidates(data: Dataset):
    def find_majority(sets: list) -> set:
        return {
            item
            for item, count in Counter(item for items in sets for item in items).items()
            if 2 * count > len(sets)
        }

    fields = {
        name: find_majority([msg.event for msg in events])
        for name, events in _group_by_name(data).items()
    }
    common = find_majority(list(fields.values()))
    for left, right in combinations(sorted(fields), 2):
        overlap = len((fields[left] & fields[right]) - common)
        union = len((fields[left] | fields[right]) - common)
        if overlap and 5 * overlap >= 4 * union:
            yield left, right, overlap, overlap / union


def discover_nested_paths(data: Dataset):
    def walk_paths(path: str, value):
        members = (
            [("*", item) for item in value]
            if isinstance(value, list)
            else (as_object(value) or {}).items()
        )
        for key, member in members:
            is_encoded = isinstance(member, str) and as_object(member) is not None
            yield f"{path}/{key}", "encoded" if is_encoded else type_of(member)
            yield from walk_paths(f"{path}/{key}", member)

    rows = (
        (msg.name, *typed_path, msg.message_id)
        for msg in data.named
        for typed_path in walk_paths("", msg.event)
    )
    return [
        (*key, len(group), len(set(group)))
        for key, group in group_by(rows, lambda row: row[:3]).items()
    ]


def resolve_identities(data: Dataset):
    id_pairs = [
        (msg.event.get("_accountid"), msg.event.get("_distinctid"))
        for msg in data.events
    ]
    id_pairs += [
        (record.get("#account_id"), record.get("#distinct_id"))
        for record in data.archived
    ]
    neighbours = defaultdict(set)
    for account, device in (
        (text_of(account), text_of(device)) for account, device in id_pairs
    ):
        if account:
            neighbours["account", account].add(("account", account))
        if account and device and device != "d000000000000":
            neighbours["account", account].add(("device", device))
            neighbours["device", device].add(("account", account))
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours.pop(node)
            } - component
        accounts = [
            node_id for node_type, node_id in component if node_type == "account"
        ]
        yield from (
            (account, min(accounts), len(accounts), len(component) - len(accounts))
            for account in accounts
        )


def stream_dedupe_events(data: Dataset):
    seen = set()
    for msg in data.events:
        key_id = text_of(msg.event.get("_keyid")) or None
        if key_id is None or key_id not in seen:
            seen.add(key_id)
            yield msg.message_id, key_id, msg.name, msg.arrived_at


def stream_new_fields(data: Dataset):
    first_seen = {}
    for msg in data.named:
        for field, value in msg.event.items():
            if value is not None:
                first_seen.setdefault(
                    (msg.name, field, type_of(value)), (msg.message_id, msg.arrived_at)
                )
    return [(*key, *occurrence) for key, occurrence in first_seen.items()]


def stream_account_sessions(data: Dataset):
    activity = [
        (text_of(msg.event.get("_accountid")), plain(msg.event.get("_time")))
        for msg in data.events
    ]
    sessions = []
    for account, ts in sorted(
        (account, ts - _SHIFT_MS)
        for account, ts in activity
        if account and ts is not None
    ):
        if (
            sessions
            and sessions[-1][0] == account
            and ts - sessions[-1][2] <= 30 * 60_000
        ):
            sessions[-1] = (account, sessions[-1][1], ts, sessions[-1][3] + 1)
        else:
            sessions.append((account, ts, ts, 1))
    return sessions
