"""Backfill jobs that replay, redrive and restate historical output after rule changes."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.functions.times import utc_day
from trackloom.operators.joins import Lookup
from trackloom.operators.normalizer import INVALID, Normalizer, is_emitted
from trackloom.session import new_temp_path
from trackloom.sources.outputs import RECORDS, ROUTED_SCHEMA, to_routed_output, store
from trackloom.sources.tables import MESSAGE_SCHEMA, Tables
from trackloom.sources.versioned import PartitionDirs, VersionedTable, partition_name

_RECORD_SCHEMA = "rule_key string, rule_version int, property_count int, record string"
_HELD = "held"
_FIRST_PASS = "first_pass"
_REDRIVE = "redrive"


def replayed_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the :func:`replay_days` table in ``output``, partitioned by arrival day and route (records or rejects)."""
    return VersionedTable(
        spark,
        f"{output}/replayed",
        f"{ROUTED_SCHEMA}, arrival_day date",
        "arrival_day",
        "route",
    )


def _repartition_by_day(messages: DataFrame) -> DataFrame:
    """Add ``arrival_day`` and rebalance on it, so that each task handles few days and writes few files."""
    return messages.withColumn("arrival_day", utc_day("arrived_at")).hint(
        "rebalance", "arrival_day"
    )


def replay_days(
    messages: DataFrame,
    normalizer: Normalizer,
    table: VersionedTable,
    day: date | None = None,
) -> None:
    """Convert ``messages``, optionally for one arrival ``day``, and overwrite only the affected days in ``table``."""
    if day is not None:
        start = datetime.combine(day, time(), timezone.utc)
        messages = messages.filter(
            (F.col("arrived_at") >= start)
            & (F.col("arrived_at") < start + timedelta(days=1))
        )
    converted = to_routed_output(normalizer.convert(_repartition_by_day(messages)))
    staged = table.stage(converted.withColumn("arrival_day", utc_day("arrived_at")))
    table.adopt(staged, staged.keys())


def replay_with_rule_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Rebuild the output for all days, or one ``day``, using the rules in effect when each event arrived.

    Returns a summary of the resulting table by arrival day and rule key.
    """
    tables = Tables(spark, data_dir)
    table = replayed_table(spark, output or new_temp_path(spark, "backfill"))
    replay_days(
        tables.read("raw_events"), Normalizer(tables.rule_versions()), table, day
    )
    return (
        table.read()
        .filter(F.col("route") == RECORDS)
        .groupBy("arrival_day", "rule_key")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("rule_version").alias("versions_used"),
            F.max("rule_version").alias("last_version"),
            F.sum("property_count").alias("property_total"),
        )
    )


class RedriveTable:
    """A table of converted records and of dead-letter events, which produced no record and are held for retry.

    Both are partitions of one table, so a single commit removes a dead-letter event and adds its record.
    Existing records are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{MESSAGE_SCHEMA}, held_for string, {_RECORD_SCHEMA}, part string"
        self._table = VersionedTable(spark, path, schema, partition_by="part")

    @property
    def is_loaded(self) -> bool:
        return self._table.version > 0

    def load(self, messages: DataFrame, normalizer: Normalizer) -> None:
        """Run the initial load of ``messages``, dropping invalid payloads that no rule can repair."""
        converted = normalizer.convert(messages).filter(F.col("outcome") != INVALID)
        hold_reason = F.when(~is_emitted(), F.col("outcome"))
        self._table.replace(
            self._divided(converted.withColumn("held_for", hold_reason), _FIRST_PASS)
        )

    def redrive(self, normalizer: Normalizer) -> DataFrame:
        """Retry the dead-letter events and return the newly added records."""
        partition = f"{_REDRIVE}_{self._table.version}"
        dead_letters = self.held().drop("rule_key", "rule_version")
        self._table.replace(
            self._divided(normalizer.convert(dead_letters), partition), [_HELD]
        )
        return self._table.read([partition])

    def held(self) -> DataFrame:
        """Return the dead-letter messages; ``held_for`` is the reason recorded by the initial load."""
        return self._table.read([_HELD]).drop("property_count", "record", "part")

    def records(self) -> DataFrame:
        """Return all records; ``part`` identifies the load or redrive that added each one."""
        return self._table.read(set(self._table.partitions) - {_HELD}).drop("payload")

    @staticmethod
    def _divided(converted: DataFrame, partition: str) -> DataFrame:
        return converted.withColumns(
            {
                "part": F.when(is_emitted(), partition).otherwise(_HELD),
                "payload": F.when(~is_emitted(), F.col("payload")),
            }
        )


def redrive_dropped_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover events that were dropped under the rules at arrival time but that the current rules can convert.

    The first run on an ``output`` also performs the initial load. Returns the records recovered by this run.
    """
    tables = Tables(spark, data_dir)
    table = RedriveTable(spark, f"{output or new_temp_path(spark, 'redrive')}/redriven")
    if not table.is_loaded:
        table.load(tables.messages(), Normalizer(tables.rule_versions()))
    recovered = table.redrive(Normalizer(tables.current_rules()))
    return recovered.select(
        "message_id", "rule_key", "held_for", "rule_version", "property_count", "record"
    )


def record_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the record table in ``output`` that :func:`restate` maintains."""
    schema = f"message_id bigint, {_RECORD_SCHEMA}, digest binary, arrival_day date"
    return VersionedTable(
        spark, f"{output}/records", schema, partition_by="arrival_day"
    )


def build_record_rows(messages: DataFrame, normalizer: Normalizer) -> DataFrame:
    """Convert ``messages`` to rows matching the :func:`record_table` schema."""
    records = normalizer.records(messages).select(
        "message_id",
        "rule_key",
        "rule_version",
        "property_count",
        "record",
        utc_day("arrived_at").alias("arrival_day"),
    )
    return records.withColumn("digest", F.unhex(F.sha2("record", 256)))


def _diff_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare ``old`` and ``new`` rows by id and digest, labelling each as inserted, updated, deleted or unchanged."""

    def pack_as_struct(records: DataFrame, alias: str) -> DataFrame:
        return records.select(
            "message_id",
            F.struct("rule_key", "property_count", "digest", "arrival_day").alias(
                alias
            ),
        )

    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old.digest") != F.col("new.digest"), "updated")
        .otherwise("unchanged")
    )
    joined = pack_as_struct(old, "old").join(
        pack_as_struct(new, "new"), "message_id", "full"
    )
    return joined.select(
        "message_id",
        F.coalesce("new.rule_key", "old.rule_key").alias("rule_key"),
        action.alias("action"),
        F.col("old.property_count").alias("old_properties"),
        F.col("new.property_count").alias("new_properties"),
        F.coalesce("new.arrival_day", "old.arrival_day").alias("arrival_day"),
    )


def restate(
    table: VersionedTable, messages: DataFrame, normalizer: Normalizer
) -> DataFrame:
    """Merge converted ``messages`` into ``table`` (insert, update, delete) and return the action for each record.

    Records are compared by id and digest, and only changed day partitions are rewritten, so a no-op merge writes no
    records. A sample of one stored record per day and rule version is checked first. Days with a changed sample are
    converted once and diffed from their staged output; other days are converted again if the full diff finds changes.
    """
    stored = table.read()
    day = partition_name(utc_day("arrived_at"))

    def get_changed_days(actions: DataFrame) -> set[str]:
        return set(table.partitions_of(actions.filter(F.col("action") != "unchanged")))

    def stage_days(days: set[str]) -> PartitionDirs:
        return (
            table.stage(
                build_record_rows(
                    _repartition_by_day(messages.filter(day.isin(days))), normalizer
                )
            )
            if days
            else {}
        )

    sample_ids = stored.groupBy("arrival_day", "rule_key", "rule_version").agg(
        F.min("message_id").alias("message_id")
    )
    sample_lookup = Lookup(sample_ids.select("message_id"))
    known_changed_days = get_changed_days(
        _diff_records(
            sample_lookup.among(stored),
            build_record_rows(sample_lookup.among(messages), normalizer),
        )
    )
    staged = stage_days(known_changed_days)
    restated = table.read_staged(staged).unionByName(
        build_record_rows(messages.filter(~day.isin(known_changed_days)), normalizer)
    )
    actions = store(
        _diff_records(stored, restated), new_temp_path(table.spark, "actions")
    )
    if changed_days := get_changed_days(actions):
        table.adopt(
            staged | stage_days(changed_days - known_changed_days), changed_days
        )
    return actions.drop("arrival_day")


def restate_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate stored records using the current rules, and report each as inserted, updated, deleted or unchanged.

    The first run on an ``output`` populates the table using the rules in effect at arrival time, then merges.
    """
    tables = Tables(spark, data_dir)
    table = record_table(spark, output or new_temp_path(spark, "restated"))
    if table.version == 0:
        table.replace(
            build_record_rows(
                _repartition_by_day(tables.read("raw_events")),
                Normalizer(tables.rule_versions()),
            )
        )
    return restate(table, tables.messages(), Normalizer(tables.current_rules()))
