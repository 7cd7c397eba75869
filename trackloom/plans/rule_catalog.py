"""Rule catalog jobs: loading, version history, validation and promotion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackloom.operators import rule_feed
from trackloom.operators.events import field_texts, with_document
from trackloom.operators.rule_documents import (
    is_broken,
    is_usable,
    mapping_catalog,
    parse_rule_documents,
)
from trackloom.session import new_temp_path, materialize
from trackloom.sources import rule_tables
from trackloom.sources.outputs import store
from trackloom.sources.tables import Tables
from trackloom.sources.versioned import VersionedTable


def load_rule_snapshot(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = ("mapping_rules", "staged_rules"),
) -> DataFrame:
    """Load the given rule tables, keeping the last row read per event name. Non-rule tables are rejected."""
    tables = Tables(spark, data_dir)
    return rule_tables.from_parquet(
        spark, {name: tables.path(name) for name in table_names}
    )


def cdc_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the CDC feed into one rule row per message that has an ``after`` image."""
    return rule_feed.after_images(Tables(spark, data_dir).read("rule_changes"))


def latest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rules with their version numbers, excluding disabled rules."""
    return Tables(spark, data_dir).current_rules().filter(F.isnotnull("ta_format"))


def rule_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every rule version with its validity interval to ``<output>/rule_history``."""
    return store(
        Tables(spark, data_dir).rule_versions(),
        f"{output or new_temp_path(spark, 'history')}/rule_history",
    )


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every rule version to catch errors that would otherwise surface only when a matching event arrives.

    ``status`` is usable, off, or the first error found: not_object, bad_entry, no_mode or bad_subrule.
    """
    return parse_rule_documents(Tables(spark, data_dir).rule_versions()).select(
        "event_name", "rule_version", "status", F.isnull("valid_to").alias("is_current")
    )


def expand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the usable current rules into one row per mapping and per child of a nested object."""
    return mapping_catalog(Tables(spark, data_dir).current_rules()).drop("kind")


def diff_versions(versions: DataFrame) -> DataFrame:
    """Return the targets that differ between each usable rule version and the previous usable version."""
    window = Window.partitionBy("event_name").orderBy("rule_version")
    usable_versions = with_document(
        parse_rule_documents(versions).filter(is_usable()), "ta_format"
    )
    entry_pairs = F.map_zip_with(
        "base_entries",
        "entries",
        lambda _, old, new: F.struct(old.alias("old_entry"), new.alias("new_entry")),
    )
    old = F.col("pair.old_entry")
    new = F.col("pair.new_entry")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        usable_versions.select(
            "event_name", "rule_version", field_texts().alias("entries")
        )
        .withColumns(
            {
                "base_version": F.lag("rule_version").over(window),
                "base_entries": F.lag("entries").over(window),
            }
        )
        .select(
            "event_name",
            "rule_version",
            "base_version",
            F.explode(entry_pairs).alias("target", "pair"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "event_name",
            "rule_version",
            "target",
            "base_version",
            change_type.alias("change"),
            "pair.*",
        )
    )


def rule_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog of the output schema: the targets that each rule edit added, removed or changed."""
    return diff_versions(Tables(spark, data_dir).rule_versions())


def audit_feed(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify each CDC message as tombstone, unreadable, no_row, redelivered, gap or ok.

    A gap is a message whose ``before`` image does not match the rule's state after applying all earlier messages to
    the snapshot.
    """
    envelopes = rule_feed.decode_envelopes(changes).withColumn(
        "digest", F.sha2("payload", 256)
    )
    first_deliveries = envelopes.groupBy("digest").agg(
        F.min(F.struct(*rule_feed.FEED_ORDER)).alias("first")
    )

    # Interleave before images with rule versions, sorting each just ahead of the version its own message creates.
    versions = rule_feed.rule_log(snapshot, changes).withColumn(
        "is_version", F.lit(True)
    )
    before_images = envelopes.filter(F.isnotnull("before.event_name")).select(
        "before.*", "change_id", "arrived_at", F.lit(False).alias("is_version")
    )
    window = Window.partitionBy("event_name").orderBy(
        *rule_feed.FEED_ORDER, "is_version"
    )
    expected_state = F.last(
        F.when(F.col("is_version"), F.struct("ta_format")), ignorenulls=True
    ).over(window)
    gap_flags = (
        versions.unionByName(before_images)
        .withColumn("is_gap", ~expected_state.eqNullSafe(F.struct("ta_format")))
        .filter(~F.col("is_version"))
        .select("change_id", "is_gap")
    )
    verdict = (
        F.when(F.isnull("digest"), "tombstone")
        .when(~F.col("readable"), "unreadable")
        .when(F.isnull("before") & F.isnull("after"), "no_row")
        .when(F.col("change_id") != F.col("first.change_id"), "redelivered")
        .when(F.col("is_gap"), "gap")
        .otherwise("ok")
    )
    return (
        envelopes.join(first_deliveries, "digest", "left")
        .join(gap_flags, "change_id", "left")
        .select("change_id", verdict.alias("verdict"))
    )


def rule_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the rule CDC feed for malformed, duplicate and missing changes."""
    tables = Tables(spark, data_dir)
    return audit_feed(tables.read("mapping_rules"), tables.read("rule_changes"))


def evaluate_drafts(rules: DataFrame, drafts: DataFrame) -> DataFrame:
    """Return the promotion ``action``, the resulting ``ta_format`` and the ``draft`` for each event name."""
    live_rules = rules.select("event_name", F.struct("ta_format").alias("live"))
    parsed_drafts = parse_rule_documents(drafts).select(
        "event_name",
        F.struct("ta_format", "status", is_broken().alias("is_broken")).alias("draft"),
    )
    action = (
        F.when(F.isnull("draft"), "kept")
        .when(F.col("draft.is_broken"), "refused")
        .when(F.isnull("live"), "inserted")
        .when(F.col("live.ta_format").eqNullSafe(F.col("draft.ta_format")), "unchanged")
        .otherwise("updated")
    )
    effective_format = F.when(
        ~F.col("draft.is_broken"), F.col("draft.ta_format")
    ).otherwise(F.col("live.ta_format"))
    return live_rules.join(parsed_drafts, "event_name", "full").select(
        "event_name",
        action.alias("action"),
        effective_format.alias("ta_format"),
        "draft",
    )


def live_rule_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the rule table in ``output`` that :func:`promote_staged_rules` maintains."""
    return VersionedTable(
        spark, f"{output}/rules", "event_name string, ta_format string"
    )


def promote_staged_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the latest draft for each event name and upsert the valid drafts into the live rule table.

    The table is initialized from the current rules. Invalid drafts are written to ``<output>/refused`` with the
    rejection reason.
    """
    output = output or new_temp_path(spark, "promotion")
    tables = Tables(spark, data_dir)
    live_table = live_rule_table(spark, output)
    if live_table.version == 0:
        live_table.replace(tables.current_rules())
    evaluated = materialize(evaluate_drafts(live_table.read(), tables.drafts()))
    rejected = evaluated.filter(F.col("action") == "refused")
    store(
        rejected.select(
            "event_name", "draft.ta_format", F.col("draft.status").alias("reason")
        ),
        f"{output}/refused",
    )
    upserts = evaluated.filter(F.col("action").isin("inserted", "updated"))
    live_table.upsert(upserts.select(*rule_feed.RULE_COLUMNS), ["event_name"])
    return evaluated.drop("draft")
