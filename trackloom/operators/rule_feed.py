"""Build each rule's version history from the rule table and its change data capture (CDC) feed.

The *rule log* has one row ``(event_name, ta_format, change_id, arrived_at)`` per rule upsert. Snapshot rows come
first and have a null id and timestamp; changes follow in feed order, by arrival time and then id. Only after images
are used, so deleting or renaming a row does not disable its rule. Setting ``ta_format`` to null does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloom.functions.json_values import json_type
from trackloom.operators.events import field, field_text, with_document

RULE_COLUMNS = ("event_name", "ta_format")
RULE_LOG_SCHEMA = (
    "event_name string, ta_format string, change_id bigint, arrived_at timestamp"
)
FEED_ORDER = ("arrived_at", "change_id")

# A multi-feed log also records each change's source table and feed index. The index breaks ties on arrival time.
MULTI_FEED_LOG_SCHEMA = f"{RULE_LOG_SCHEMA}, feed int, rule_table string"
MULTI_FEED_ORDER = ("arrived_at", "feed", "change_id")


@dataclass(frozen=True)
class FeedFilter:
    """Allowlist for CDC envelopes, whose source must be in both ``databases`` and ``tables`` (``database.table``).

    Names must match exactly. An empty list allows everything, including envelopes with no source.
    """

    databases: tuple[str, ...] = ()
    tables: tuple[str, ...] = ()

    def log(self, changes: DataFrame) -> DataFrame:
        """Convert allowed CDC messages to rule log rows. ``feed`` defaults to 0 if the column is missing."""
        database = field_text("source", "db")
        table = field_text("source", "table")
        envelopes = with_document(changes)
        if self.databases:
            envelopes = envelopes.filter(database.isin(*self.databases))
        if self.tables:
            envelopes = envelopes.filter(
                F.concat(database, F.lit("."), table).isin(*self.tables)
            )
        feed = F.col("feed") if "feed" in changes.columns else F.lit(0)
        row_images = envelopes.select(
            _row_image("after"),
            *FEED_ORDER,
            feed.alias("feed"),
            table.alias("rule_table"),
        )
        log_entries = row_images.select(
            "after.*", "change_id", "arrived_at", "feed", "rule_table"
        )
        return log_entries.filter(F.isnotnull("event_name"))


def union_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union several CDC feeds, tagging each message with its ``feed`` index."""
    return reduce(
        DataFrame.unionByName,
        (feed.withColumn("feed", F.lit(index)) for index, feed in enumerate(feeds)),
    )


def merge_rule_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Merge named rule tables into one rule per event name.

    Later tables take precedence; within a table, the row with the highest first column is kept. Returns
    ``event_name``, ``ta_format``, the selected row's ``source_table`` and the total ``rows_read`` for the name.
    """
    if not tables:
        raise ValueError("at least one rule table is needed")
    latest_dfs = []
    for position, (name, table) in enumerate(tables.items()):
        missing_columns = [
            column
            for column in RULE_COLUMNS
            if column not in map(str.lower, table.columns)
        ]
        if missing_columns:
            raise ValueError(
                f"rule table {name} has no column {' or '.join(missing_columns)}"
            )
        latest_dfs.append(
            get_latest_rules(table).withColumns(
                {"source_table": F.lit(name), "position": F.lit(position)}
            )
        )
    return (
        reduce(DataFrame.unionByName, latest_dfs)
        .groupBy("event_name")
        .agg(
            F.max_by("ta_format", "position").alias("ta_format"),
            F.max_by("source_table", "position").alias("source_table"),
            F.sum("rows_read").alias("rows_read"),
        )
    )


def get_latest_rules(table: DataFrame) -> DataFrame:
    """Deduplicate a rule table by event name, keeping the rule with the highest key (the first column)."""
    return (
        table.filter(F.isnotnull("event_name"))
        .groupBy("event_name")
        .agg(
            F.max_by("ta_format", table[0]).alias("ta_format"),
            F.count("*").alias("rows_read"),
        )
    )


@cache
def _row_image(side: str) -> Column:
    row = F.struct(*(field_text(side, name).alias(name) for name in RULE_COLUMNS))
    return F.when(json_type(field(side)) == "object", row).alias(side)


def decode_envelopes(changes: DataFrame) -> DataFrame:
    """Add ``readable``, ``op`` and the row images ``before`` and ``after`` to every message of a Debezium feed."""
    return with_document(changes).select(
        *changes.columns,
        F.isnotnull("document").alias("readable"),
        field_text("op").alias("op"),
        _row_image("before"),
        _row_image("after"),
    )


def after_images(changes: DataFrame) -> DataFrame:
    """Return the rule rows upserted by a CDC feed, skipping deletes, heartbeats and unparseable messages."""
    return (
        decode_envelopes(changes)
        .filter(F.isnotnull("after"))
        .select("change_id", "arrived_at", "op", "after.*")
    )


def snapshot_to_log(rules: DataFrame) -> DataFrame:
    """Convert a snapshot with one rule per event name to the initial rows of a rule log."""
    return rules.select(
        *RULE_COLUMNS,
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
    )


def changes_to_log(changes: DataFrame) -> DataFrame:
    """Convert CDC messages to rule log rows."""
    return (
        after_images(changes)
        .filter(F.isnotnull("event_name"))
        .select(*RULE_COLUMNS, "change_id", "arrived_at")
    )


def rule_log(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the rule log from a rule table snapshot and its subsequent changes."""
    return snapshot_to_log(get_latest_rules(snapshot)).unionByName(
        changes_to_log(changes)
    )


def rule_versions(
    log: DataFrame, *keep_cols: str, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Number each rule's versions from 1 and add validity periods ``[valid_from, valid_to)``; null means unbounded."""
    version_window = Window.partitionBy("event_name").orderBy(*order)
    return log.select(
        "event_name",
        F.row_number().over(version_window).alias("rule_version"),
        "ta_format",
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(version_window).alias("valid_to"),
        *keep_cols,
    )


def get_latest_log_entries(log: DataFrame) -> DataFrame:
    """Return the latest rule log row for each event name, with its version number as ``rule_version``."""
    latest_entry = F.max(F.struct(*FEED_ORDER, "ta_format")).alias("last")
    return (
        log.groupBy("event_name")
        .agg(latest_entry, F.count("*").cast("int").alias("rule_version"))
        .select(
            "event_name",
            "last.ta_format",
            "last.change_id",
            "last.arrived_at",
            "rule_version",
        )
    )


def current_rules(log: DataFrame) -> DataFrame:
    """Return the latest rule version for each event name. ``ta_format`` is null if the rule is disabled."""
    return get_latest_log_entries(log).select(*RULE_COLUMNS, "rule_version")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """For each event name, return the latest envelope that references it in ``before`` or ``after``.

    Includes the envelope's ``arrived_at`` and ``after``, and ``is_set``, which is false if the name's row was deleted
    or renamed.
    """
    affected_names = F.array(
        F.struct("before.event_name", F.lit(False).alias("is_set")),
        F.struct("after.event_name", F.lit(True).alias("is_set")),
    )
    return (
        decode_envelopes(changes)
        .select(*FEED_ORDER, "after", F.inline(affected_names))
        .filter(F.isnotnull("event_name"))
        .groupBy("event_name")
        .agg(F.max(F.struct(*FEED_ORDER, "is_set", "after")).alias("last"))
        .select("event_name", "last.arrived_at", "last.is_set", "last.after")
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to a rule table snapshot. Unlike in the rule log, deletes and renames remove the old name."""
    latest_changes = get_latest_changes(changes)
    unchanged_rules = (
        get_latest_rules(snapshot)
        .join(latest_changes, "event_name", "left_anti")
        .select(*RULE_COLUMNS)
    )
    return unchanged_rules.unionByName(
        latest_changes.filter("is_set").select("after.*")
    )
