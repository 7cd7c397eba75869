"""Typed warehouse tables: one per event type, with the schema that its rule declares."""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom import kinds
from trackloom.conventions import TYPE_MEMBER
from trackloom.operators.normalizer import Normalizer
from trackloom.session import new_temp_path
from trackloom.sources.filesystem import FileSystem
from trackloom.sources.tables import Tables
from trackloom.sources.task_files import create_file, open_file
from trackloom.sources.versioned import VersionedTable

# Pickle this module by value so that executors can run the file writer without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The column kind for each conversion, and its Arrow type. Timestamps are the records' local wall-clock times.
COLUMN_KINDS = {
    kinds.STRING: "text",
    kinds.ORIGINAL_NAME: "text",
    kinds.NUMBER: "integer",
    kinds.ZONE: "integer",
    kinds.BOOLEAN: "flag",
    kinds.DATE: "time",
    kinds.LIST: "list",
    kinds.WRAPPED_ARRAY: "json",
    kinds.NESTED_OBJECT: "json",
}
COLUMN_TYPES = {
    "text": pa.string(),
    "integer": pa.decimal128(38, 0),
    "flag": pa.bool_(),
    "time": pa.timestamp("us"),
    "list": pa.list_(pa.string()),
    "json": pa.string(),
}

# Delimiter and null marker for packing a record into one value for the shuffle. Neither byte occurs in UTF-8 text.
_SEPARATOR, _ABSENT = b"\xff", b"\xfe"

_ROW_GROUP_BYTES = 64 << 20
_FILE_SCHEMA = "table string, file string"
_CATALOG_COLUMNS = ("rule_key", "target", "kind", "table", "path", "column")


@dataclass(frozen=True)
class TypedColumn:
    """The output column for the mapping at index ``position`` in a rule."""

    target: str
    kind: str
    position: int

    @property
    def name(self) -> str:
        """A warehouse-safe column name that identifies the same target and type in every table.

        A target changed by sanitizing gets a hash suffix, so ``Level``, ``#level`` and ``level`` do not collide.
        """
        sanitized = re.sub(r"[^a-z0-9_]", "", self.target.lower())[:64]
        hash_suffix = (
            ""
            if sanitized == self.target
            else "_" + hashlib.sha256(self.target.encode()).hexdigest()[:12]
        )
        return f"{sanitized}_{self.kind}{hash_suffix}"

    def values_in(self, results: pa.ListArray) -> pa.Array:
        """Extract this column from each record's conversion results and cast it to its Arrow type."""
        raw_values = pc.list_element(results, self.position)
        strings = pc.if_else(pc.equal(raw_values, _ABSENT), None, raw_values).cast(
            pa.string()
        )
        if self.kind == "list":
            return pa.array(
                json.loads(f"[{','.join(strings.fill_null('null').to_pylist())}]"),
                COLUMN_TYPES["list"],
            )
        return strings.cast(COLUMN_TYPES[self.kind])


@dataclass(frozen=True)
class TypedTable:
    """The output table for one rule key. ``number`` identifies it within a single export."""

    number: int
    rule_key: str
    name: str
    path: str
    columns: tuple[TypedColumn, ...]

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            [
                ("message_id", pa.int64()),
                *((col.name, COLUMN_TYPES[col.kind]) for col in self.columns),
            ]
        )

    def row_groups(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Convert packed records to this table's schema and yield row groups of about ``_ROW_GROUP_BYTES``."""
        schema, buffer = self.schema, []
        for batch in batches:
            results = pc.split_pattern(batch["results"], _SEPARATOR)
            columns = [
                batch["message_id"],
                *(col.values_in(results) for col in self.columns),
            ]
            buffer.append(pa.record_batch(columns, schema=schema))
            if sum(typed_batch.nbytes for typed_batch in buffer) >= _ROW_GROUP_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)


def _with_table_name(rules: DataFrame) -> DataFrame:
    sanitized = F.left(
        F.regexp_replace(F.lower("event_name"), "[^a-z0-9_]", ""), F.lit(64)
    )
    table_name = F.concat_ws(
        "_", sanitized, F.left(F.sha2("event_name", 256), F.lit(12))
    )
    return rules.withColumns(
        {"table": table_name, "table_number": F.monotonically_increasing_id()}
    )


def _declared_tables(normalizer: Normalizer, export_dir: str) -> Iterable[TypedTable]:
    declarations = normalizer.rules.select(
        "rule_key", "table", "table_number", "targets", "kinds"
    )
    for rule in declarations.filter(F.isnotnull("targets")).toLocalIterator():
        columns = (
            TypedColumn(target, COLUMN_KINDS[kind], position)
            for position, (target, kind) in enumerate(
                zip(rule.targets, rule.kinds, strict=True)
            )
            if kind is not None and target != TYPE_MEMBER
        )
        path = f"{export_dir}/tables/t_{rule.table}"
        yield TypedTable(
            rule.table_number, rule.rule_key, rule.table, path, tuple(columns)
        )


def _split_batches_by_table(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["table_number"])
        run_ends = runs.run_ends.to_pylist()
        for table_number, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield table_number, batch[start:end]


def _write_files(
    tables: Mapping[int, TypedTable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one Parquet file per table in a partition and yield its path. Records must be sorted by table."""
    for table_number, table_batches in groupby(
        _split_batches_by_table(batches), itemgetter(0)
    ):
        table = tables[table_number]
        path = f"{table.path}/part-{TaskContext.get().partitionId():07d}.parquet"
        with create_file(path) as file, pq.ParquetWriter(file, table.schema) as writer:
            for row_group in table.row_groups(map(itemgetter(1), table_batches)):
                writer.write_table(row_group)
        yield pa.record_batch({"table": [table.name], "file": [path]})


def _pack_results() -> Column:
    sentinels = (F.lit(sentinel).cast("string") for sentinel in (_SEPARATOR, _ABSENT))
    return (
        F.call_function("array_join", F.col("results"), *sentinels)
        .cast("binary")
        .alias("results")
    )


def _write_tables(
    records: DataFrame, tables: Iterable[TypedTable], path: str
) -> DataFrame:
    """Write all tables under ``path``, overwriting any previous export there, and return the file manifest.

    Spark's writer supports one schema per job, and nearly every table has its own. Instead, a single job rebalances
    the records by table, splitting skewed tables across tasks, and each task casts and writes its columns with Arrow.
    """
    packed = records.select("table_number", "message_id", _pack_results()).hint(
        "rebalance", "table_number"
    )
    write_fn = partial(_write_files, {table.number: table for table in tables})
    packed.sortWithinPartitions("table_number").mapInArrow(
        write_fn, _FILE_SCHEMA
    ).write.parquet(path, mode="overwrite")
    return records.sparkSession.read.schema(_FILE_SCHEMA).parquet(f"{path}/*.parquet")


def column_catalog(spark: SparkSession, output: str) -> VersionedTable:
    """Return the catalog in ``output`` that maps each rule key and target to its current ``path`` and ``column``."""
    return VersionedTable(
        spark,
        f"{output}/catalog",
        ", ".join(f"{name} string" for name in _CATALOG_COLUMNS),
    )


def _build_catalog_df(spark: SparkSession, tables: list[TypedTable]) -> DataFrame:
    rows = [
        (table.rule_key, col.target, col.kind, table.name, table.path, col.name)
        for table in tables
        for col in table.columns
    ]
    columns = {
        name: pa.array([row[index] for row in rows], pa.string())
        for index, name in enumerate(_CATALOG_COLUMNS)
    }
    return spark.createDataFrame(pa.table(columns))


def _count_values(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (
        row for manifest_batch in files for row in manifest_batch.to_pylist()
    ):
        with open_file(entry["file"]) as file:
            for batch in pq.ParquetFile(file).iter_batches(use_threads=False):
                non_null_counts = [len(batch) - col.null_count for col in batch.columns]
                metadata = {
                    "table": [entry["table"]] * len(non_null_counts),
                    "rows": [len(batch)] * len(non_null_counts),
                }
                yield pa.record_batch(
                    {
                        **metadata,
                        "column": batch.column_names,
                        "filled": non_null_counts,
                    }
                )


def export_typed_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the current records to one typed table per rule key, then read back each column's non-null count.

    Readers locate the tables through :func:`column_catalog`, so a rerun replaces all of them atomically. Exports
    alternate between two directories: the previous export stays readable, and the one before it is overwritten.
    """
    source = Tables(spark, data_dir)
    output = output or new_temp_path(spark, "warehouse")
    catalog = column_catalog(spark, output)
    normalizer = Normalizer(_with_table_name(source.current_rules()))
    export_dir = FileSystem(spark).address_of(f"{output}/exports/{catalog.version % 2}")
    tables = list(_declared_tables(normalizer, export_dir))
    manifest = _write_tables(normalizer.emitted(source.messages()), tables, export_dir)
    catalog.replace(
        _build_catalog_df(spark, tables).join(manifest, "table", "left_semi")
    )

    counts = (
        manifest.mapInArrow(
            _count_values, "table string, rows long, column string, filled long"
        )
        .groupBy("table", "column")
        .agg(F.sum("rows").alias("row_count"), F.sum("filled").alias("filled"))
    )
    return (
        catalog.read()
        .join(counts, ["table", "column"])
        .select("rule_key", "target", "kind", "row_count", "filled")
    )
