"""Validation and deduplication of deliveries from the archived output topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom import conventions
from trackloom.functions.expressions import or_empty
from trackloom.functions.times import filing_day, record_day
from trackloom.operators.events import with_document
from trackloom.operators.records import stored_member, stored_properties
from trackloom.session import new_temp_path
from trackloom.sources.outputs import read_output, store, write_partitioned
from trackloom.sources.tables import SCHEMAS, Tables
from trackloom.sources.versioned import VersionedTable


def _is_member_missing(member: str) -> Column:
    return or_empty(stored_member(member)) == ""


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each delivery: ``ok``, or the first analytics consumer requirement that it fails."""
    verdict = (
        F.when(F.isnull("document"), "not_object")
        .when(
            ~stored_member(conventions.TYPE_MEMBER).eqNullSafe(
                conventions.DEFAULTS.record_type
            ),
            "wrong_type",
        )
        .when(_is_member_missing(conventions.NAME_MEMBER), "no_event_name")
        .when(
            _is_member_missing(conventions.ACCOUNT_MEMBER)
            & _is_member_missing(conventions.DEVICE_MEMBER),
            "no_identity",
        )
        .when(F.isnull(record_day(stored_member(conventions.TIME_MEMBER))), "bad_time")
        .when(F.isnull(stored_properties()), "bad_properties")
        .otherwise("ok")
    )
    return with_document(deliveries).select(
        *deliveries.columns, verdict.alias("verdict")
    )


def validate_track_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Judge each delivered record. Failing ones keep their payload in ``<output>/verdicts/route=quarantine``."""
    path = f"{output or new_temp_path(spark, 'validation')}/verdicts"
    is_invalid = F.col("verdict") != "ok"
    validation_results = (
        validate_deliveries(Tables(spark, data_dir).deliveries())
        .withColumn("payload", F.when(is_invalid, F.col("payload")))
        .withColumn("route", F.when(is_invalid, "quarantine").otherwise("passed"))
        .distinct()
    )
    write_partitioned(validation_results, path, "route")
    return read_output(spark, path, validation_results.schema).select(
        "record_id", "verdict"
    )


class CompactArchive:
    """A table of track records, deduplicated by payload and partitioned by record day.

    A ledger of delivery ids makes loads idempotent. Identical payloads have the same day, so a load reads and rewrites
    only the affected partitions. Every step is a set union, so a partially failed load can be completed by rerunning
    it. Implausible dates caused by bad clocks share a partition at either end of the valid range.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        delivery_schema = "digest binary, record_id bigint, delivered_at timestamp"
        self.ledger = VersionedTable(
            spark,
            f"{output}/deliveries",
            f"{delivery_schema}, filing_day date",
            "filing_day",
        )
        self.records = VersionedTable(
            spark,
            f"{output}/records",
            f"{delivery_schema}, deliveries bigint, event_name string, payload string, record_day date, filing_day date",
            "filing_day",
        )
        self.unreadable = VersionedTable(
            spark, f"{output}/unreadable", SCHEMAS["track_archive"]
        )

    def load(self, deliveries: DataFrame) -> None:
        """Merge ``deliveries`` into the archive."""
        parsed = with_document(deliveries).select(
            *deliveries.columns,
            F.when(F.isnotnull("document"), F.unhex(F.sha2("payload", 256))).alias(
                "digest"
            ),
            stored_member(conventions.NAME_MEMBER).alias("event_name"),
            record_day(stored_member(conventions.TIME_MEMBER)).alias("record_day"),
        )
        parsed = parsed.withColumn("filing_day", filing_day(F.col("record_day")))
        parsed = store(parsed, new_temp_path(deliveries.sparkSession, "deliveries"))
        parseable = parsed.filter(F.isnotnull("digest"))
        affected_days = self.ledger.partitions_of(parseable)
        self.unreadable.merge(parsed.filter(F.isnull("digest")), _union_distinct)
        self.ledger.merge(parseable, _union_distinct, partitions=affected_days)
        self.records.merge(
            parseable,
            lambda stored, new: self._counted(stored, new, affected_days),
            partitions=affected_days,
        )

    def _counted(self, stored: DataFrame, new: DataFrame, days: list[str]) -> DataFrame:
        content_cols = ["digest", "event_name", "payload", "record_day", "filing_day"]
        delivery_stats = (
            self.ledger.read(days)
            .groupBy("digest")
            .agg(
                F.min(F.struct("delivered_at", "record_id")).alias("first"),
                F.count("*").alias("deliveries"),
            )
        )
        return (
            _union_distinct(stored.select(content_cols), new)
            .join(delivery_stats, "digest")
            .select(*content_cols, "first.*", "deliveries")
        )


def _union_distinct(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.union(new.select(stored.columns)).distinct()


def compact_track_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the at-least-once output topic into a :class:`CompactArchive` and return each record's first delivery."""
    archive = CompactArchive(spark, output or new_temp_path(spark, "archive"))
    archive.load(Tables(spark, data_dir).deliveries())
    return archive.records.read().select(
        "record_id", "delivered_at", "deliveries", "event_name", "record_day"
    )
