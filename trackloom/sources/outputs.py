"""Sinks that route converted messages to a records output or, with a reason, to a rejects output."""

from __future__ import annotations

from functools import cache
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackloom.functions.json_values import exceeds_parser_limits
from trackloom.operators.normalizer import EMITTED, INVALID, REJECTED, is_emitted
from trackloom.session import CONCURRENT_WRITERS_CONF, default_options
from trackloom.sources.filesystem import FileSystem
from trackloom.sources.tables import MESSAGE_SCHEMA
from trackloom.sources.versioned import empty_dataframe

RECORDS = "records"
REJECTS = "rejects"

ROUTED_SCHEMA = (
    f"{MESSAGE_SCHEMA}, rule_key string, rule_version int, reason string, failed_targets array<string>, "
    "parser_limit boolean, account_id string, event_time string, property_count int, record string, route string"
)


def _output_route() -> Column:
    return F.when(is_emitted(), RECORDS).otherwise(REJECTS)


@cache
def _at_parser_limit() -> Column:
    """Flag messages that may be marked invalid only because they exceed Spark's JSON parser limits."""
    return (
        (F.col("outcome") == INVALID)
        & F.isnotnull("payload")
        & exceeds_parser_limits(F.col("payload"))
    )


def drop_emitted_payloads(converted_df: DataFrame) -> DataFrame:
    """Null out the payload of emitted rows in ``Normalizer.convert`` output, since no sink stores it."""
    return converted_df.withColumn("payload", F.when(~is_emitted(), F.col("payload")))


def to_routed_output(converted_df: DataFrame) -> DataFrame:
    """Project the output of ``Normalizer.convert`` to ``ROUTED_SCHEMA``.

    Only rejects keep their payload and get a ``reason``. ``parser_limit`` flags invalid rows that may be well-formed.
    """
    return converted_df.withColumns(
        {
            "parser_limit": _at_parser_limit(),
            "payload": F.when(~is_emitted(), F.col("payload")),
            "reason": F.when(~is_emitted(), F.col("outcome")),
            "route": _output_route(),
        }
    ).to(StructType.fromDDL(ROUTED_SCHEMA))


def read_output(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a job's Parquet output, returning an empty DataFrame if ``path`` does not exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not FileSystem(spark).exists(path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_path(path: str, batch_id: int | None) -> str:
    """Return the output directory for a micro-batch, or ``path`` if ``batch_id`` is None.

    A retried batch overwrites its own directory, which makes the write idempotent.
    """
    return path if batch_id is None else f"{path}/batch_id={batch_id}"


def write_partitioned(
    df: DataFrame, path: str, partition_column: str, file_format: str = "parquet"
) -> None:
    """Write ``df`` to ``path`` partitioned by ``partition_column``, overwriting all existing partitions."""
    with default_options(df.sparkSession, CONCURRENT_WRITERS_CONF):
        df.write.save(
            path,
            file_format,
            "overwrite",
            partition_column,
            partitionOverwriteMode="static",
        )


class Sink(Protocol):
    """A destination for the output of ``Normalizer.convert``."""

    def write(self, converted_df: DataFrame, batch_id: int | None = None) -> None:
        """Write a full dataset or one micro-batch. Retrying a write must not lose data."""


@runtime_checkable
class ReadableSink(Sink, Protocol):
    """A sink that stores every message, so the outcomes of a batch can be read back."""

    def written(self, batch_id: int | None) -> DataFrame:
        """Return the messages of a written batch with their topic position, arrival time and ``outcome``."""


class RoutedTable:
    """A Parquet directory with records under ``route=records`` and a dead-letter table under ``route=rejects``.

    A single partitioned write converts each message once without caching. Rows written in micro-batches are read
    back with their ``batch_id``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(self, converted_df: DataFrame, batch_id: int | None = None) -> None:
        write_partitioned(
            to_routed_output(converted_df), batch_path(self.path, batch_id), "route"
        )

    def written(self, batch_id: int | None) -> DataFrame:
        df = read_output(self.spark, batch_path(self.path, batch_id), ROUTED_SCHEMA)
        return df.withColumn("outcome", F.coalesce("reason", F.lit(EMITTED)))

    def records(self) -> DataFrame:
        """Return the records with the ID and topic position of their source messages."""
        return self._read(RECORDS).drop(
            "payload", "reason", "failed_targets", "parser_limit"
        )

    def rejects(self) -> DataFrame:
        """Return the original messages that produced no record, with their ``reason``."""
        return self._read(REJECTS).drop(
            "account_id", "event_time", "property_count", "record"
        )

    def _read(self, route: str) -> DataFrame:
        df = read_output(self.spark, self.path, f"{ROUTED_SCHEMA}, batch_id bigint")
        return df.filter(F.col("route") == route).drop("route")


class WriteOnceTable(RoutedTable):
    """A routed table for streams that always retry a batch with the same messages and rules.

    Completed batches are skipped. Partially written batches are overwritten.
    """

    def write(self, converted_df: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is None or not FileSystem(self.spark).exists(
            f"{batch_path(self.path, batch_id)}/_SUCCESS"
        ):
            super().write(converted_df, batch_id)


class RecordLines:
    """A UTF-8 text sink that writes one record per line, without metadata, under ``route=records``.

    Events that are rejected by their rule or exceed the parser limits go to ``route=rejects`` as JSON lines
    with the reason. All other messages are dropped.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(self, converted_df: DataFrame, batch_id: int | None = None) -> None:
        reason = (
            F.when(F.col("outcome") == INVALID, "parser_limit")
            .otherwise(F.col("outcome"))
            .alias("reason")
        )
        reject_json = F.to_json(
            F.struct(reason, "rule_key", "failed_targets", "payload")
        )
        lines_df = converted_df.filter(
            F.col("outcome").isin(EMITTED, *REJECTED) | _at_parser_limit()
        ).select(
            F.coalesce("record", reject_json).alias("value"),
            _output_route().alias("route"),
        )
        write_partitioned(lines_df, batch_path(self.path, batch_id), "route", "text")

    def records(self) -> DataFrame:
        """Return the written records in a ``value`` column."""
        return self._read(RECORDS)

    def rejects(self) -> DataFrame:
        """Return the written rejects in a ``value`` column."""
        return self._read(REJECTS)

    def _read(self, route: str) -> DataFrame:
        lines_df = self.spark.read.text(
            [self.path] if FileSystem(self.spark).exists(self.path) else []
        )
        has_lines = "route" in lines_df.columns
        return (
            lines_df.filter(F.col("route") == route).select("value")
            if has_lines
            else lines_df
        )
