"""Helpers for running Python functions on executors over size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackloom.llm.corpus import or_empty

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 4096


def _limit_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, as text processing needs many times the input's memory."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches that match ``schema``."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += sum(
            [len(value) for value in row if isinstance(value, (str, bytes))]
        )
        if estimated_bytes >= _BATCH_BYTES or len(batch) == _BATCH_ROWS:
            yield batch
            batch, estimated_bytes = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, producing tuples that match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in _batch_rows(func(input_rows)):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return map_batches(df, process_partition, schema)


def with_text_metric(
    df: DataFrame,
    name: str,
    data_type: str,
    metric_factory: Callable[[], Callable[[list[str]], pa.Array]],
) -> DataFrame:
    """Add or replace the column ``name`` with a metric computed from ``text``, treating null as an empty string.

    Each task calls ``metric_factory`` once and applies the returned function to every batch of texts.
    """

    def compute_metric(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        metric_func = metric_factory()
        for texts in batches:
            yield metric_func(texts.to_numpy(zero_copy_only=False).tolist())

    _limit_batch_size(df.sparkSession)
    return df.withColumn(name, F.arrow_udf(compute_metric, data_type)(or_empty("text")))
