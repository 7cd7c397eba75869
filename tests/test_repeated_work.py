"""Tests that jobs avoid redundant conversions, copies and sorts of their input."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from tests.builders import (
    assert_rows,
    at,
    change,
    event,
    message,
    write_rows,
    write_tables,
)
from trackloom import Normalizer, Tables
from trackloom.plans import backfill
from trackloom.sources.replay import replay_unordered
from trackloom.streaming.batches import start_foreach_batch

RULES = {"e": {"n": ["x", "Number"]}}
MESSAGES = [message(index, event("e", x=index)) for index in range(4)]
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def open_writers(spark, configure, monkeypatch) -> list[int]:
    """Record each write's limit on files a task can write without sorting, starting from Spark's default."""
    configure(WRITERS, "0")
    spark.conf.unset(WRITERS)
    limits = []

    def spy_on(write):
        def wrapper(*args, **kwargs) -> None:
            limits.append(int(spark.conf.get(WRITERS)))
            write(*args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    monkeypatch.setattr(
        StreamingQuery,
        "processAllAvailable",
        spy_on(StreamingQuery.processAllAvailable),
    )
    return limits


def test_records_and_quarantined_events_are_written_without_sorting(
    spark, tmp_path, open_writers
):
    backfill.redrive_dropped_events(
        spark, write_tables(tmp_path, RULES, raw_events=MESSAGES)
    )
    assert min(open_writers) > 2 and spark.conf.get(WRITERS, None) is None


def test_day_with_rule_change_is_restated_in_one_conversion(
    spark, tmp_path, monkeypatch
):
    rule_change = change(1, 10, ("e", {"n": ["x", "String"]}))
    data_dir = write_tables(
        tmp_path, RULES, raw_events=MESSAGES, rule_changes=[rule_change]
    )
    input_counts = []
    original_records = Normalizer.records

    def count_and_convert(normalizer, messages):
        input_counts.append(messages.count())
        return original_records(normalizer, messages)

    monkeypatch.setattr(Normalizer, "records", count_and_convert)
    assert_rows(
        backfill.restate_records(spark, data_dir).select("action"), [("updated",)] * 4
    )
    assert input_counts[0] == 4 and sum(input_counts[1:]) == 1 + 4


def test_single_file_batch_is_repartitioned_across_all_cores(spark, tmp_path):
    for index, row in enumerate(MESSAGES):
        write_rows(
            tmp_path / "raw_events.parquet" / f"{index}.parquet", "raw_events", [row]
        )
    partition_counts = []

    def start(messages):
        return start_foreach_batch(
            messages,
            lambda batch, _: partition_counts.append(batch.rdd.getNumPartitions()),
            f"{tmp_path}/state",
        )

    replay_unordered(Tables(spark, str(tmp_path)), str(tmp_path), start, segments=4)
    assert partition_counts == [spark.sparkContext.defaultParallelism] * 4
