"""Tests for batch job outputs and rerun behaviour."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.builders import (
    as_json,
    assert_rows,
    at,
    change,
    event,
    message,
    count_written_rows,
    write_rows,
    write_tables,
)
from tests.model.values import rule_status
from trackloom import Normalizer, Tables, jobs
from trackloom.plans import (
    accounts,
    archive,
    backfill,
    coverage,
    offsets,
    repairs,
    rule_catalog,
    warehouse,
)
from trackloom.plans.deliveries import reconcile
from trackloom.sources.outputs import RoutedTable
from trackloom.sources.versioned import VersionedTable

NUMBER = {"n": ["x", "Number"]}
TEXT = {"n": ["x", "String"]}
MINUTES_PER_DAY = 24 * 60


def record(value) -> str:
    return json.dumps(
        {"#type": "track", "properties": {"n": value}},
        separators=(",", ":"),
        ensure_ascii=False,
    )


def read_output_lines(output_dir: Path) -> list[str]:
    return sorted(
        line
        for path in output_dir.rglob("part-*")
        for line in path.read_text("utf-8").splitlines()
    )


def test_single_day_replay_overwrites_only_that_partition(spark, tmp_path):
    messages = [
        message(1, event("e", x="a"), MINUTES_PER_DAY - 1),
        message(2, event("e", x="b"), MINUTES_PER_DAY),
        message(3, event("e", x=3), MINUTES_PER_DAY),
    ]
    before_dir = write_tables(tmp_path / "before", {"e": NUMBER}, raw_events=messages)
    after_dir = write_tables(tmp_path / "after", {"e": TEXT}, raw_events=messages)
    backfill.replay_with_rule_history(spark, before_dir, str(tmp_path))
    backfill.replay_with_rule_history(
        spark, after_dir, str(tmp_path), day=date(2025, 3, 1)
    )
    table = backfill.replayed_table(spark, str(tmp_path))
    assert table.partitions == ["2025-03-01", "2025-03-02"]
    assert_rows(
        table.read().select("message_id", "route", "rule_version", "record", "reason"),
        [
            (1, "records", 1, record("a"), None),
            (2, "rejects", 1, None, "bad_value"),
            (3, "records", 1, record(3), None),
        ],
    )


@pytest.fixture
def repaired(tmp_path) -> str:
    """Write a dataset whose rules were added, retyped, disabled or re-saved after the events arrived."""
    names = ["added", "added", "retyped", "off", "same"]
    messages = [
        message(index, event(name, x="a" if index == 1 else 5), index * MINUTES_PER_DAY)
        for index, name in enumerate(names)
    ]
    edits = {
        "added": NUMBER,
        "retyped": TEXT,
        "off": None,
        "same": f" {as_json(NUMBER)}",
    }
    changes = [
        change(index, 9 * MINUTES_PER_DAY, edit)
        for index, edit in enumerate(edits.items())
    ]
    return write_tables(
        tmp_path,
        dict.fromkeys(names[2:], NUMBER),
        raw_events=messages,
        rule_changes=changes,
    )


def test_redrive_is_idempotent(spark, repaired):
    assert_rows(
        backfill.redrive_dropped_events(spark, repaired, repaired),
        [(0, "added", "unmapped", 1, 1, record(5))],
    )
    assert_rows(backfill.redrive_dropped_events(spark, repaired, repaired), [])
    table = backfill.RedriveTable(spark, f"{repaired}/redriven")
    assert_rows(
        table.records().select("message_id", "record"),
        [(index, record(5)) for index in (0, 2, 3, 4)],
    )
    assert_rows(
        table.held().select("message_id", "payload"),
        [(1, as_json(event("added", x="a")))],
    )


def test_restatement_is_idempotent(spark, repaired):
    actions_df = backfill.restate_records(spark, repaired, repaired).select(
        "message_id", "action"
    )
    assert_rows(
        actions_df, [(0, "inserted"), (2, "updated"), (3, "deleted"), (4, "unchanged")]
    )
    table = backfill.record_table(spark, repaired)
    assert_rows(
        table.read().select("message_id", "record"),
        [(0, record(5)), (2, record("5")), (4, record(5))],
    )
    assert_rows(
        backfill.restate_records(spark, repaired, repaired).select("action"),
        [("unchanged",)] * 3,
    )
    assert backfill.record_table(spark, repaired).version == table.version
    assert count_written_rows(table.path) == 3 + 2


def test_offsets_are_committed_only_after_records_are_written(
    spark, tmp_path, monkeypatch
):
    messages = [
        message(index, event("e", x=index), partition=index % 2) for index in range(6)
    ]
    commits = [
        ("normalizer", 0, 4, at(1)),
        ("normalizer", 0, 1, at(2)),
        ("other", 1, 0, at(3)),
    ]
    data_dir = write_tables(
        tmp_path, {"e": NUMBER}, raw_events=messages, offset_commits=commits
    )

    def resume():
        return offsets.resume_from_committed_offsets(spark, data_dir, data_dir).select(
            "message_id"
        )

    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    for table_class, method_name in (
        (RoutedTable, "write"),
        (VersionedTable, "replace"),
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
            patch.setattr(table_class, method_name, raise_disk_full)
            resume()
    assert_rows(resume(), [(2,), (4,)])
    assert_rows(resume(), [])
    new_messages = [
        message(7, event("e", x=7), partition=1),
        message(8, event("e", x=8), partition=2),
    ]
    write_rows(tmp_path / "raw_events.parquet", "raw_events", messages + new_messages)
    assert_rows(resume(), [(7,), (8,)])
    assert_rows(
        offsets.OffsetReader(spark, data_dir).sink.records().select("message_id"),
        [(2,), (4,), (7,), (8,)],
    )


def test_fail_fast_blocks_on_failing_message_until_rule_is_fixed(spark, tmp_path):
    messages = [
        message(index, event("e", x=value)) for index, value in enumerate((1, "a", 3))
    ]
    before_dir = write_tables(tmp_path / "before", {"e": NUMBER}, raw_events=messages)
    after_dir = write_tables(tmp_path / "after", {"e": TEXT}, raw_events=messages)
    assert_rows(
        offsets.normalize_fail_fast(spark, before_dir, str(tmp_path)),
        [(0, 1, 1, 1, "bad_value", 2)],
    )
    assert_rows(
        offsets.OffsetReader(spark, str(tmp_path))
        .progress.read()
        .select("next_offset"),
        [(1,)],
    )
    assert_rows(
        offsets.normalize_fail_fast(spark, after_dir, str(tmp_path)),
        [(0, 2, None, None, None, 0)],
    )


def test_fail_fast_detects_first_failure_at_high_offset(spark, tmp_path):
    messages = [
        message(
            index,
            event("e", x="a" if index in (3000, 3500) else 1),
            partition=index % 2,
        )
        for index in range(4000)
    ]
    report_df = offsets.normalize_fail_fast(
        spark, write_tables(tmp_path, {"e": NUMBER}, raw_events=messages)
    )
    assert_rows(
        report_df,
        [(0, 1500, 3000, 3000, "bad_value", 500), (1, 2000, None, None, None, 0)],
    )


def test_typed_tables_match_rule_schema_and_replace_old_exports(spark, tmp_path):
    rule = {
        "n": ["big", "Number"],
        "N": ["flag", "Boolean"],
        "#time": ["at", "Date"],
        "list": ["list", "Array"],
        "never": ["missing", "Number"],
        "#type": ["big", "String"],
        "unknown": ["big", "Float"],
    }
    messages = [
        message(
            1,
            event(
                "E/1", big=10**38 - 1, flag="Y", at="2025-03-09T02:30:00Z", list="a,b,"
            ),
        ),
        message(2, event("gone")),
    ]
    for index, rules in enumerate([{"E/1": TEXT, "gone": TEXT}] * 3 + [{"E/1": rule}]):
        data_dir = write_tables(tmp_path / str(index), rules, raw_events=messages)
        warehouse.export_typed_tables(spark, data_dir, str(tmp_path))
    [path] = {
        row.path
        for row in warehouse.column_catalog(spark, str(tmp_path)).read().collect()
    }
    exported_df = spark.read.parquet(path)
    types = [dtype for _, dtype in exported_df.dtypes]
    assert types == [
        "bigint",
        "timestamp_ntz",
        "boolean",
        "array<string>",
        "decimal(38,0)",
        "decimal(38,0)",
    ]
    assert exported_df.collect() == [
        (1, datetime(2025, 3, 9, 2, 30), True, ["a", "b"], 10**38 - 1, None)
    ]
    assert sorted(
        count_written_rows(tables_dir)
        for tables_dir in tmp_path.glob("exports/*/tables")
    ) == [1, 2]


def test_overlapping_archive_loads_count_each_delivery_once(spark, tmp_path):
    dated, undated = as_json({"#time": "2025-02-03 04:05:06.789"}), "{}"
    first_batch = [(5, at(5), dated), (6, at(6), undated), (7, at(7), None)]
    second_batch = [*first_batch, (2, at(2), dated), (2, at(2), dated)]
    for index, deliveries in enumerate((first_batch, second_batch, second_batch)):
        data_dir = write_tables(tmp_path / str(index), track_archive=deliveries)
        result_df = archive.compact_track_archive(spark, data_dir, str(tmp_path))
    assert_rows(
        result_df, [(2, at(2), 2, None, date(2025, 2, 3)), (6, at(6), 1, None, None)]
    )
    compacted = archive.CompactArchive(spark, str(tmp_path))
    assert_rows(compacted.records.read(["2025-02-03"]).select("payload"), [(dated,)])
    assert_rows(compacted.unreadable.read(), [first_batch[2]])


def test_invalid_deliveries_are_quarantined_with_their_payload(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, track_archive=[(1, at(1), '{"#type":"user_set"}')] * 2
    )
    archive.validate_track_archive(spark, data_dir, data_dir)
    quarantine_df = spark.read.parquet(f"{data_dir}/verdicts/route=quarantine")
    assert_rows(quarantine_df, [(1, at(1), '{"#type":"user_set"}', "wrong_type")])


def test_late_and_duplicate_events_do_not_overwrite_newer_profile_values(
    spark, tmp_path
):
    rule = {
        "#account_id": ["who", "String"],
        "#time": ["at", "Date"],
        "level": ["level", "Number"],
    }
    newer_event = event("e", who="a", at=2000, level=3)
    late_event = event("e", who="a", at=1000, level=9)
    for index, payload in enumerate((newer_event, late_event, late_event)):
        data_dir = write_tables(
            tmp_path / str(index), {"e": rule}, raw_events=[message(1, payload)]
        )
        profiles_df = accounts.upsert_account_profiles(
            spark, data_dir, str(tmp_path), loads=1
        )
    assert_rows(
        profiles_df,
        [("a", "1970-01-01 00:00:01.000", "1970-01-01 00:00:02.000", 3, None)],
    )


def test_upsert_writes_only_changed_profiles(spark, tmp_path):
    def upsert(rows: list[tuple]) -> int:
        schema = "account_id string, time string, level string, total_pay_money string"
        accounts.upsert_profiles(
            accounts.profile_table(spark, str(tmp_path)),
            spark.createDataFrame(rows, schema),
        )
        return count_written_rows(tmp_path)

    min_ts = "0001-01-01 00:00:00.000"
    max_ts = "9999-12-31 23:59:59.999"
    initial = [(str(number), min_ts, "0", None) for number in range(100)]
    updates = [("7", max_ts, None, "9" * 15)]
    assert [upsert(initial), upsert(updates), upsert(initial + updates)] == [
        100,
        101,
        101,
    ]
    profile_df = (
        accounts.profile_table(spark, str(tmp_path)).read().filter("account_id = '7'")
    )
    assert_rows(profile_df, [("7", min_ts, max_ts, (min_ts, 0), (max_ts, 10**15 - 1))])


def test_every_broken_rule_has_a_rollback_row(spark, tmp_path):
    messages = [
        message(index, event(name, x=1))
        for index, name in enumerate(["never", "once", "once", "sound"])
    ]
    rules = {"never": "{", "unused": "[]", "once": NUMBER, "sound": NUMBER}
    changes = [change(1, 2, ("once", "{"))]
    data_dir = write_tables(tmp_path, rules, raw_events=messages, rule_changes=changes)
    expected = [
        ("never", None, None, 1, 0),
        ("unused", None, None, 0, 0),
        ("once", 1, at(2), 1, 1),
    ]
    assert_rows(repairs.suggest_rule_rollbacks(spark, data_dir), expected)


def test_reconcile_compares_values_and_types_ignoring_json_formatting(spark):
    digits = "1234567890" * 5
    equal = [("1000", "1e3"), ("0.025", "25.0E-3"), ("0", "-0.0"), ("1.5", "1.50")]
    equal += [(digits, f"{digits}0e-1"), ("1e400", "10e399")]
    equal += [
        ('{"a":"é","🙂":[]}', '{"🙂" : [], "a":"\\u00e9"}'),
        ("[-12.5,1e0]", "[-125e-1,1]"),
    ]
    unequal = [
        ("1", '"1"'),
        ("1", "true"),
        ("[1,2]", "[2,1]"),
        ("{}", '{"a":null}'),
        (digits, f"{digits[:-1]}1"),
    ]
    rows_by_side = [
        [
            (index, f'{{"#account_id":{index},"n":{pair[side]}}}')
            for index, pair in enumerate(equal + unequal)
        ]
        for side in (0, 1)
    ]
    dfs = map(
        spark.createDataFrame,
        rows_by_side,
        ["message_id long, record string", "record_id long, payload string"],
    )
    altered_df = reconcile(*dfs).select("first_message_id", "altered")
    assert_rows(altered_df, [(len(equal) + index, 1) for index in range(len(unequal))])


def test_promotion_stores_valid_drafts_and_quarantines_invalid_ones(spark, tmp_path):
    drafts = [
        (1, "a", as_json(TEXT)),
        (2, "a", '{"n":["x"]}'),
        (3, "b", None),
        (4, "new", "{}"),
        (5, "never", ""),
    ]
    data_dir = write_tables(tmp_path, {"a": "{}", "b": "{}"}, staged_rules=drafts)
    rule_catalog.promote_staged_rules(spark, data_dir, data_dir)
    assert_rows(
        rule_catalog.live_rule_table(spark, data_dir).read(),
        [("a", "{}"), ("b", None), ("new", "{}")],
    )
    assert_rows(
        spark.read.parquet(f"{data_dir}/refused"),
        [("a", '{"n":["x"]}', "bad_entry"), ("never", "", "not_object")],
    )


def test_rule_snapshot_rejects_table_without_rule_columns(spark, tmp_path):
    with pytest.raises(
        ValueError, match="raw_events has no column event_name or ta_format"
    ):
        rule_catalog.load_rule_snapshot(
            spark, write_tables(tmp_path), ["mapping_rules", "raw_events"]
        )


def test_drafted_rules_convert_their_source_events(spark, tmp_path):
    fields = {
        "_time": 0,
        "count": 1e3,
        "on": True,
        'o"dd': [1],
        "#time": "mine",
        "#zone_offset": 1,
        "nothing": None,
    }
    data_dir = write_tables(tmp_path, raw_events=[message(1, event("new", **fields))])
    coverage.draft_missing_rules(spark, data_dir, data_dir)
    drafts_df = spark.read.parquet(f"{data_dir}/drafts")
    assert [rule_status(row.ta_format) for row in drafts_df.collect()] == ["usable"]
    [row] = Normalizer(drafts_df).records(Tables(spark, data_dir).messages()).collect()
    top_level = {
        "#event_name": "new",
        "#time": "1970-01-01 00:00:00.000",
        "#zone_offset": 8,
        "#type": "track",
    }
    assert json.loads(row.record) == {
        **top_level,
        "properties": {"count": 1000, "on": True, 'o"dd': "[1]"},
    }


def test_jobs_run_from_the_command_line(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"e": "{}"})
    jobs.main(
        [
            "rule_history",
            data_dir,
            "--output",
            data_dir,
            "--result",
            f"{data_dir}/result",
        ]
    )
    for output_name in ("rule_history", "result"):
        assert_rows(
            spark.read.parquet(f"{data_dir}/{output_name}"),
            [("e", 1, "{}", None, None)],
        )
    with pytest.raises(SystemExit):
        jobs.main(["latest_rules", data_dir, "--output", data_dir])
