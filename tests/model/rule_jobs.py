"""Expected rows for the rule management and audit jobs. Each function is named after the job it models."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

from tests.model.dataset import Conversion, Dataset, RuleVersion, group_by
from tests.model.values import (
    FAILED,
    apply_entry,
    as_object,
    children_of,
    compact,
    counts_of,
    entries_of,
    is_nested,
    is_whole,
    parts,
    rule_status,
    text_of,
    type_of,
)

_SHARED_TAGS = ("String", "Number", "Boolean")
_TOP_LEVEL_ONLY_TAGS = ("Date", "Zone", "Array", "JSONARRAY", "REMINDTYPE")


def load_rule_snapshot(data: Dataset):
    rows = [
        (row, table)
        for table in ("mapping_rules", "staged_rules")
        for row in data.table(table)
    ]
    for name, group in group_by(rows, lambda pair: pair[0].event_name).items():
        if name is not None:
            yield name, group[-1][0].ta_format, group[-1][1], len(group)


def cdc_after_images(data: Dataset):
    for change in data.changes:
        if change.after:
            op = text_of(change.envelope.get("op"))
            yield change.change_id, change.arrived_at, op, change.after.name, change.after.text


def latest_rules(data: Dataset):
    return [
        (name, last.text, last.number)
        for name, (*_, last) in data.versions.items()
        if last.text is not None
    ]


def sync_rule_table(data: Dataset):
    return [
        (name, last.text, last.change_id, last.arrived_at)
        for name, (*_, last) in data.versions.items()
    ]


def rule_history(data: Dataset):
    for name, versions in data.versions.items():
        for version, next_version in pairwise([*versions, RuleVersion()]):
            yield name, version.number, version.text, version.arrived_at, next_version.arrived_at


def validate_rules(data: Dataset):
    for name, versions in data.versions.items():
        for version in versions:
            yield name, version.number, rule_status(version.text), version is versions[
                -1
            ]


def expand_rules(data: Dataset):
    for name in data.versions:
        for target, entry in entries_of(data.current(name).text).items():
            source, tag, mode = parts(entry)
            yield name, target, 0, "", None if is_nested(entry) else source, tag, mode
            for child, child_entry in children_of(entry).items():
                yield name, target, 1, child, *parts(child_entry)[:2], None


def rule_version_diff(data: Dataset):
    for name, versions in data.versions.items():
        for base, version in pairwise(
            v for v in versions if rule_status(v.text) == "usable"
        ):
            before = entries_of(base.text)
            after = entries_of(version.text)
            for target in before.keys() | after.keys():
                old = text_of(before.get(target))
                new = text_of(after.get(target))
                if old != new:
                    change_type = (
                        "added"
                        if old is None
                        else "removed" if new is None else "changed"
                    )
                    yield name, version.number, target, base.number, change_type, old, new


def rule_feed_audit(data: Dataset):
    rules = data.newest("mapping_rules")
    seen_payloads = set()
    for change in data.changes:
        before, after = change.before, change.after
        checks = {
            "tombstone": change.payload is None,
            "unreadable": change.envelope is None,
            "no_row": not before and not after,
            "redelivered": change.payload in seen_payloads,
            "gap": before
            and before.name is not None
            and rules.get(before.name, FAILED) != before.text,
            "ok": True,
        }
        yield change.change_id, next(
            status for status, applies in checks.items() if applies
        )
        seen_payloads.add(change.payload)
        if after:
            rules[after.name] = after.text


def promote_staged_rules(data: Dataset):
    drafts = data.newest("staged_rules")
    for name in drafts.keys() | data.versions.keys():
        current_rule = data.current(name).text
        if name not in drafts:
            yield name, "kept", current_rule
        elif rule_status(drafts[name]) not in ("off", "usable"):
            yield name, "refused", current_rule
        elif name not in data.versions:
            yield name, "inserted", drafts[name]
        else:
            yield name, (
                "unchanged" if current_rule == drafts[name] else "updated"
            ), drafts[name]


def skipped_mappings(data: Dataset):
    event_counts = Counter(msg.key for msg in data.named)
    for name, target, depth, child, _, tag, mode in expand_rules(data):
        if tag not in (*_SHARED_TAGS, *_TOP_LEVEL_ONLY_TAGS, "CHANGETYPE"):
            cause = "unknown_tag"
        elif tag in (_TOP_LEVEL_ONLY_TAGS if depth else ("CHANGETYPE",)):
            cause = "wrong_level"
        elif tag == "JSONARRAY" and mode not in ("0", "1"):
            cause = "unknown_mode"
        else:
            continue
        yield name, target, depth, child, cause, event_counts[name]


def unmapped_event_report(data: Dataset):
    def normalize(name: str) -> bytes:
        return name.strip(" ").encode().lower()

    active_names = [
        name for name in data.versions if data.current(name).text is not None
    ]
    for key, group in group_by(data.events, lambda msg: msg.key).items():
        if key not in active_names:
            cause = (
                "no_name"
                if key is None
                else "switched_off" if key in data.versions else "no_rule"
            )
            match = min(
                (
                    n
                    for n in active_names
                    if key is not None and normalize(n) == normalize(key)
                ),
                default=None,
            )
            yield cause, key or "", len(group), group[0].arrived_at, group[
                -1
            ].arrived_at, match


def unmapped_field_report(data: Dataset):
    mapped_fields = set()
    for name, _, depth, _, source, tag, mode in expand_rules(data):
        if tag in _SHARED_TAGS or (
            not depth
            and (tag in ("Date", "Array") or (tag, mode) == ("JSONARRAY", "0"))
        ):
            mapped_fields.add((name, source))
        if depth and tag == "CHANGETYPE":
            mapped_fields |= {(name, "old_cnt"), (name, "new_cnt")}
    mapped_events = [
        msg for msg in data.named if rule_status(data.current(msg.key).text) == "usable"
    ]
    fields = (
        (msg, field)
        for msg in mapped_events
        for field in msg.event
        if field != "_eventname"
    )
    for (key, field), group in group_by(
        fields, lambda pair: (pair[0].key, pair[1])
    ).items():
        if (key, field) not in mapped_fields:
            non_empty_count = sum(bool(text_of(msg.event[field])) for msg, _ in group)
            yield key, field, len(group), non_empty_count, group[-1][0].arrived_at


def mapping_health(data: Dataset):
    by_key = group_by(data.now, lambda c: c.key)
    for name in data.versions:
        for target, entry in entries_of(data.current(name).text).items():
            failed_ids = [c.id for c in by_key[name] if c.values[target] is FAILED]
            null_count = sum(c.values[target] is None for c in by_key[name])
            value_count = len(by_key[name]) - null_count - len(failed_ids)
            yield name, target, parts(entry)[1], value_count, null_count, len(
                failed_ids
            ), min(failed_ids, default=None)


def lossy_conversion_report(data: Dataset):
    def classify_loss(tag: str, value) -> str | None:
        if tag == "String" and len(text_of(value) or "") >= 2048:
            return "truncated"
        if tag == "Number" and type_of(value) == "number" and not is_whole(value):
            return "fraction_cut"
        if (
            tag == "Array"
            and as_object(value) is None
            and not text_of(value).endswith(",")
        ):
            return "last_character"
        return None

    findings = (
        (
            c.key,
            target,
            classify_loss(parts(entry)[1], c.event.get(parts(entry)[0])),
            c.id,
        )
        for c in data.emitted
        for target, entry in c.entries.items()
    )
    for key, group in group_by(findings, lambda finding: finding[:3]).items():
        if key[2]:
            yield *key, len(group), min(finding[3] for finding in group)


def rule_version_usage(data: Dataset):
    by_version = group_by(data.then, lambda c: (c.key, c.version.number))
    for name, version, status, _ in validate_rules(data):
        events = by_version[name, version]
        dropped = [c for c in events if not c.record]
        accounts = {text_of(c.event.get("_accountid")) for c in dropped} - {None, ""}
        state = status if status in ("off", "usable") else "broken"
        yield name, version, state, len(events), len(events) - len(dropped), len(
            dropped
        ), len(accounts)


def orphaned_rules(data: Dataset):
    last_changes = {
        image.name: change
        for change in data.changes
        for image in (change.before, change.after)
        if image
    }
    for name, change in last_changes.items():
        after = change.after
        if data.current(name).text is not None and not (after and after.name == name):
            events_since = sum(
                msg.key == name and msg.arrived_at >= change.arrived_at
                for msg in data.named
            )
            yield name, (
                "renamed" if after else "deleted"
            ), after and after.name, change.arrived_at, events_since


def staged_rule_dry_run(data: Dataset):
    def compare(old: dict | None, new: dict | None) -> str:
        if old and new:
            return "same" if compact(old) == compact(new) else "altered"
        return "lost" if old else "gained" if new else "neither"

    by_key = group_by(data.now, lambda c: c.key)
    for name, draft in data.newest("staged_rules").items():
        counts = Counter(
            compare(c.record, Conversion(c.message, RuleVersion(text=draft)).record)
            for c in by_key[name]
        )
        yield name, len(by_key[name]), *(
            counts[effect]
            for effect in ("gained", "lost", "altered", "same", "neither")
        )


def draft_missing_rules(data: Dataset):
    standard = {
        "_accountid": "#account_id",
        "_distinctid": "#distinct_id",
        "_eventname": "#event_name",
        "_ip": "#ip",
    }
    unmapped = [msg for msg in data.named if msg.key not in data.versions]
    values = (
        (msg.key, field, value)
        for msg in unmapped
        for field, value in msg.event.items()
        if value is not None
    )
    for (key, field), group in group_by(values, lambda row: row[:2]).items():
        if field == "_time":
            target, tag = "#time", "Date"
        elif field in standard:
            target, tag = standard[field], "String"
        elif all(is_whole(value) for *_, value in group):
            target, tag = field, "Number"
        else:
            target = field
            tag = (
                "Boolean"
                if all(isinstance(value, bool) for *_, value in group)
                else "String"
            )
        yield key, field, target, tag, len(group)


def daily_outcome_ledger(data: Dataset):
    for key, group in group_by(
        data.then, lambda c: (c.message.day, c.key or "")
    ).items():
        counts = Counter(c.outcome for c in group)
        outcomes = ("invalid", "unmapped", "broken_rule", "bad_value", "emitted")
        yield *key, len(group), *(counts[outcome] for outcome in outcomes)


def _find_failing_fields(c: Conversion, target: str) -> list[tuple]:
    """Return ``(child, source)`` for each field that caused the mapping to fail."""
    if not is_nested(c.entries[target]):
        return [(None, parts(c.entries[target])[0])]
    failing_fields = []
    for child, entry in children_of(c.entries[target]).items():
        source, tag, _ = parts(entry)
        if tag == "CHANGETYPE":
            counts = zip(("old_cnt", "new_cnt"), counts_of(c.event))
            failing_fields += [(child, name) for name, count in counts if count is None]
        elif tag in ("Number", "Boolean") and apply_entry(c.event, entry) is FAILED:
            failing_fields.append((child, source))
    return failing_fields


def top_failing_values(data: Dataset):
    failures = [
        ((c.key, target, child), (source, text_of(c.event.get(source))), c.id)
        for c in data.now
        for target in c.failed
        for child, source in _find_failing_fields(c, target)
    ]
    for key, group in group_by(failures, lambda failure: failure[0]).items():
        by_value = group_by(group, lambda failure: failure[1])
        ranked = sorted(
            by_value.items(),
            key=lambda pair: (-len(pair[1]), [(t is not None, t) for t in pair[0]]),
        )
        for rank, (value, events) in enumerate(ranked[:5], 1):
            yield *key, rank, *value, len(events), min(
                message_id for _, _, message_id in events
            )


def suggest_rule_rollbacks(data: Dataset):
    for name, versions in data.versions.items():
        if rule_status(versions[-1].text) not in ("usable", "off"):
            target = [
                RuleVersion(),
                *(v for v in versions if rule_status(v.text) == "usable"),
            ][-1]
            broken_at = target.number and versions[target.number].arrived_at
            dropped = [
                m
                for m in data.named
                if m.key == name and (not broken_at or m.arrived_at >= broken_at)
            ]
            yield name, target.number, broken_at, len(dropped), sum(
                bool(Conversion(m, target).record) for m in dropped
            )
