"""Offset-based jobs: resuming from committed offsets, fail-fast normalization and consumer lag reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.functions.expressions import or_zero
from trackloom.operators.joins import Lookup
from trackloom.operators.normalizer import REJECTED, Normalizer
from trackloom.operators.stripes import count_in_quadrants
from trackloom.session import new_temp_path
from trackloom.sources.outputs import RoutedTable
from trackloom.sources.tables import (
    COMMIT_SCHEMA,
    Tables,
    split_count,
    repartition_if_needed,
)
from trackloom.sources.versioned import VersionedTable

CONVERTER_GROUP = "normalizer"
_HEAD_OFFSETS = 500


def get_committed_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Return the last ``next_offset`` committed by ``group`` for each partition, even if it was a rewind."""
    return (
        commits.filter(F.col("consumer_group") == group)
        .groupBy("topic_partition")
        .agg(
            F.max(F.struct("committed_at", "next_offset"))["next_offset"].alias(
                "next_offset"
            )
        )
    )


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Return each partition's ``first_offset`` and exclusive ``end_offset`` (last offset + 1)."""
    return messages.groupBy("topic_partition").agg(
        F.min("topic_offset").alias("first_offset"),
        (F.max("topic_offset") + 1).alias("end_offset"),
    )


def filter_by_offset_ranges(topic: DataFrame, ranges: Lookup) -> DataFrame:
    """Return the stored messages within their partition's ``[start_offset, stop_offset)`` range.

    A first pass over the metadata columns finds the arrival time bounds, so the scan can skip payloads outside them.
    """
    in_range = (F.col("topic_offset") >= F.col("start_offset")) & (
        F.col("topic_offset") < F.col("stop_offset")
    )
    arrival_us = F.when(in_range, F.unix_micros("arrived_at"))
    min_us, max_us, selected_count, total_count = (
        ranges.join(topic, ["topic_partition"], "left")
        .agg(F.min(arrival_us), F.max(arrival_us), F.count(arrival_us), F.count("*"))
        .first()
    )
    pruned = topic.filter(
        F.col("arrived_at").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in (min_us, max_us))
        )
    )
    selected = ranges.join(pruned, ["topic_partition"], "left_semi", condition=in_range)
    return repartition_if_needed(
        selected, parts=total_count // max(selected_count, 1), splits=split_count(topic)
    )


class OffsetReader:
    """A topic consumer that converts offset ranges and checkpoints its group's offsets in ``output``.

    Offsets are committed after the records are written. A run that fails in between is retried with the same batch ID
    and overwrites its own output, so no records are lost or duplicated.
    """

    def __init__(
        self, spark: SparkSession, output: str, group: str = CONVERTER_GROUP
    ) -> None:
        self.group = group
        self.progress = VersionedTable(spark, f"{output}/offsets", COMMIT_SCHEMA)
        self.sink = RoutedTable(spark, f"{output}/runs")

    def convert(
        self, topic: DataFrame, ranges: Lookup, normalizer: Normalizer
    ) -> DataFrame:
        """Convert the messages in ``ranges``, commit each range's stop offset and return the new records."""
        batch_id = self.progress.last_batch + 1
        self.sink.write(
            normalizer.convert(filter_by_offset_ranges(topic, ranges)), batch_id
        )
        commits = ranges.rows.select(
            F.lit(self.group).alias("consumer_group"),
            "topic_partition",
            F.col("stop_offset").alias("next_offset"),
            F.current_timestamp().alias("committed_at"),
        )
        self.progress.replace(commits, batch_id=batch_id)
        return self.sink.records().filter(F.col("batch_id") == batch_id)


def _unread_ranges(
    topic: DataFrame, committed_offsets: DataFrame, default_start: str
) -> Lookup:
    """Return each partition's range from its committed offset (or the ``default_start`` column if none) to its end."""
    return Lookup(
        partition_bounds(topic)
        .join(committed_offsets, "topic_partition", "full")
        .select(
            "topic_partition",
            F.coalesce("next_offset", default_start).alias("start_offset"),
            F.greatest("next_offset", "end_offset").alias("stop_offset"),
        )
    )


def resume_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = CONVERTER_GROUP,
) -> DataFrame:
    """Resume conversion from a stopped consumer's last committed offsets and return the new records.

    Partitions without a commit start at their end offset. Later runs with the same ``output`` resume from their own
    checkpoint and read newly discovered partitions from the earliest offset.
    """
    tables = Tables(spark, data_dir)
    reader = OffsetReader(spark, output or new_temp_path(spark, "resume"), group)
    if reader.progress.version == 0:
        commits = tables.read("offset_commits")
        default_start = "end_offset"
    else:
        commits = reader.progress.read()
        default_start = "first_offset"
    topic = tables.read("raw_events")
    ranges = _unread_ranges(topic, get_committed_offsets(commits, group), default_start)
    records = reader.convert(topic, ranges, Normalizer(tables.current_rules()))
    return records.select(
        "message_id",
        "topic_partition",
        "topic_offset",
        "rule_key",
        "property_count",
        "record",
    )


def _truncate_at_first_reject(
    topic: DataFrame, ranges: Lookup, normalizer: Normalizer
) -> Lookup:
    """Truncate each partition's range at its first rejected event, and add that event as ``halt``.

    The head of each range is checked first to avoid scanning the backlog of a partition that is still blocked.
    The remaining ranges are then validated in full.
    """

    def with_first_reject(search_ranges: DataFrame) -> DataFrame:
        rejected = normalizer.outcomes(
            filter_by_offset_ranges(topic, Lookup(search_ranges))
        ).filter(F.col("outcome").isin(*REJECTED))
        first_reject = F.min(F.struct("topic_offset", "message_id", "outcome")).alias(
            "halt"
        )
        return ranges.rows.join(
            rejected.groupBy("topic_partition").agg(first_reject),
            "topic_partition",
            "left",
        )

    def cap_stop_offset(df: DataFrame, offset: Column) -> DataFrame:
        return df.withColumn("stop_offset", F.least("stop_offset", offset))

    halt_offset = F.col("halt.topic_offset")
    probed_ranges = with_first_reject(
        cap_stop_offset(ranges.rows, F.col("start_offset") + _HEAD_OFFSETS)
    )
    return Lookup(
        cap_stop_offset(
            with_first_reject(cap_stop_offset(probed_ranges, halt_offset + 1)),
            halt_offset,
        )
    )


def normalize_fail_fast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Strict mode: convert each partition up to its first rejected event and report the blocking event.

    Events are validated in parallel rather than in offset order. Only those before each partition's lowest rejected
    offset are converted. That offset is committed, so a later run with the same ``output`` resumes from it.
    """
    tables = Tables(spark, data_dir)
    topic = tables.read("raw_events")
    reader = OffsetReader(spark, output or new_temp_path(spark, "strict"))
    normalizer = Normalizer(tables.current_rules())

    unread = _unread_ranges(
        topic,
        get_committed_offsets(reader.progress.read(), reader.group),
        "first_offset",
    )
    ranges = _truncate_at_first_reject(topic, unread, normalizer)
    written_counts = (
        reader.convert(topic, ranges, normalizer)
        .groupBy("topic_partition")
        .agg(F.count("*").alias("records"))
    )
    return (
        ranges.join(topic, ["topic_partition"])
        .groupBy("topic_partition", "halt")
        .agg(F.count_if(F.col("topic_offset") >= F.col("stop_offset")).alias("blocked"))
        .join(written_counts, "topic_partition", "left")
        .select(
            "topic_partition",
            or_zero("records"),
            F.col("halt.topic_offset").alias("halt_offset"),
            F.col("halt.message_id").alias("halt_message_id"),
            F.col("halt.outcome").alias("halt_reason"),
            "blocked",
        )
    )


def lag_at_commits(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the unread message count and the oldest unread message's arrival time as of each commit.

    Results are exact even if arrival times are out of offset order, and no partition has to fit in a single task.
    """
    unique_commits = (
        commits.groupBy("consumer_group", "topic_partition", "committed_at")
        .agg(F.max("next_offset").alias("next_offset"))
        .withColumns(
            {
                "key": F.col("topic_partition"),
                "x": F.col("next_offset"),
                "y": F.unix_micros("committed_at"),
            }
        )
    )
    points = messages.select(
        "topic_partition", "topic_offset", F.unix_micros("arrived_at")
    ).toDF("key", "x", "y")
    return unique_commits.join(
        count_in_quadrants(points, unique_commits.select("key", "x", "y")),
        ["key", "x", "y"],
    ).select(
        "consumer_group",
        "topic_partition",
        "committed_at",
        "next_offset",
        F.col("points").alias("backlog"),
        F.timestamp_micros("lowest_y").alias("oldest_waiting"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each consumer group's lag at every offset commit.

    ``backlog`` counts actual messages, so offset gaps do not inflate it.
    """
    tables = Tables(spark, data_dir)
    return lag_at_commits(tables.read("raw_events"), tables.read("offset_commits"))
