"""Source tables: Parquet copies of the topics and the rule database, stored under one directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.operators import rule_feed

MESSAGE_SCHEMA = (
    "message_id bigint, topic_partition bigint, topic_offset bigint, arrived_at timestamp, "
    "message_key string, payload string"
)
CHANGE_SCHEMA = "change_id bigint, arrived_at timestamp, payload string"
_BARE_MESSAGE_SCHEMA = "message_id bigint, arrived_at timestamp, payload string"
_DELIVERY_SCHEMA = "record_id bigint, delivered_at timestamp, payload string"
COMMIT_SCHEMA = "consumer_group string, topic_partition bigint, next_offset bigint, committed_at timestamp"

SCHEMAS = {
    "raw_events": MESSAGE_SCHEMA,
    "mapping_rules": "rule_id bigint, event_name string, ta_format string",
    "rule_changes": CHANGE_SCHEMA,
    "staged_rules": "draft_id bigint, event_name string, ta_format string",
    "offset_commits": COMMIT_SCHEMA,
    "track_archive": _DELIVERY_SCHEMA,
    "partner_events": _BARE_MESSAGE_SCHEMA,
    "other_changes": CHANGE_SCHEMA,
    "audit_input": _BARE_MESSAGE_SCHEMA,
    "audit_output": _DELIVERY_SCHEMA,
}

_SUFFICIENT_SPLITS_PER_CORE = 4


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def split_count(df: DataFrame) -> int:
    """Return the number of input splits of ``df`` without reading any data."""
    return df.rdd.getNumPartitions()


def repartition_if_needed(
    df: DataFrame, parts: int = 1, splits: int | None = None
) -> DataFrame:
    """Repartition ``df`` by its first column if it, or each of its ``parts``, would leave at least half the cores idle.

    Parsing costs far more than shuffling the text. Input with enough ``splits`` is returned unchanged.
    """
    splits = split_count(df) if splits is None else splits
    return (
        df.repartition(_default_parallelism(df), df[0])
        if 2 * splits <= _default_parallelism(df) * parts
        else df
    )


def _repartition_parquet_if_needed(df: DataFrame, parts: int = 1) -> DataFrame:
    """Apply :func:`repartition_if_needed` to a Parquet table whose large row groups may leave most splits empty.

    Counting non-empty splits reads only footers, and is done only when it could change the decision.
    """
    splits = split_count(df)
    if _default_parallelism(
        df
    ) * parts < 2 * splits and splits < _SUFFICIENT_SPLITS_PER_CORE * _default_parallelism(
        df
    ):
        splits = df.select(F.spark_partition_id()).distinct().count()
    return repartition_if_needed(df, parts, splits)


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``folder``, each a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without repartitioning."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def for_parsing(self, name: str, parts: int = 1) -> DataFrame:
        """Read a topic, repartitioned if needed for parsing as a whole or in several consecutive ``parts``."""
        return _repartition_parquet_if_needed(self.read(name), parts)

    def messages(self, parts: int = 1) -> DataFrame:
        """Read the input topic, repartitioned if needed for parsing."""
        return self.for_parsing("raw_events", parts)

    def deliveries(self) -> DataFrame:
        """Read the archived output topic, repartitioned if needed for parsing."""
        return self.for_parsing("track_archive")

    def rule_log(self) -> DataFrame:
        """Return every rule update from the snapshot and the change feed."""
        return rule_feed.rule_log(self.read("mapping_rules"), self.read("rule_changes"))

    def current_rules(self) -> DataFrame:
        """Return the latest rule version for each name, with null text if the rule is disabled."""
        return rule_feed.current_rules(self.rule_log())

    def rule_versions(self) -> DataFrame:
        """Return all rule versions for each name, with their validity intervals."""
        return rule_feed.rule_versions(self.rule_log())

    def snapshot_rules(self) -> DataFrame:
        """Return one rule per name from the snapshot taken before the change feed began."""
        return rule_feed.get_latest_rules(self.read("mapping_rules")).select(
            *rule_feed.RULE_COLUMNS
        )

    def drafts(self) -> DataFrame:
        """Return the latest draft rule for each name in the test environment."""
        return rule_feed.get_latest_rules(self.read("staged_rules")).select(
            *rule_feed.RULE_COLUMNS
        )
