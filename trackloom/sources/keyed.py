"""A merge-on-read table with one row per key, where updates write only the changed rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackloom.operators.joins import Lookup
from trackloom.sources.versioned import VersionedTable

# A partition that reaches this many layers is compacted into a single layer.
MAX_LAYERS = 64


class KeyedTable:
    """Appends upserts and tombstones to a :class:`VersionedTable` as layers. Reads use the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        self.layers = VersionedTable(
            spark, path, f"{schema}, layer bigint, retired boolean", partition_by
        )
        self._keys = [*keys, partition_by] if partition_by else list(keys)

    def read(
        self,
        partitions: Collection[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally restricted to ``partitions`` and to the keys in ``matching``.

        ``matching`` holds a subset of the key columns. Unmatched rows are filtered out before the layers are merged.
        """
        rows = self.layers.read(partitions)
        if matching is not None:
            rows = Lookup(matching).among(rows)
        dedup_window = Window.partitionBy(self._keys).orderBy(F.desc("layer"))
        is_current = (F.row_number().over(dedup_window) == 1) & ~F.col("retired")
        return (
            rows.withColumn("is_current", is_current)
            .filter("is_current")
            .drop("is_current", "layer", "retired")
        )

    def update(
        self, existing_rows: DataFrame, new_rows: DataFrame, batch_id: int = -1
    ) -> None:
        """Atomically replace ``existing_rows`` with ``new_rows``, writing only the differences."""
        row = F.struct(*existing_rows.columns)
        combined = existing_rows.select(*self._keys, row.alias("old")).unionByName(
            new_rows.select(*self._keys, row.alias("new")), allowMissingColumns=True
        )
        pairs = combined.groupBy(self._keys).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        changes = pairs.filter(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
            "row", F.coalesce("new", "old")
        )
        self.layers.append(
            self._as_layer(changes.select("row.*", F.isnull("new").alias("retired"))),
            batch_id,
        )
        if to_compact := self.layers.partitions_with_layers(MAX_LAYERS):
            self.layers.replace(
                self._as_layer(
                    self.read(to_compact).withColumn("retired", F.lit(False))
                ),
                to_compact,
            )

    def _as_layer(self, rows: DataFrame) -> DataFrame:
        layer = rows.withColumn("layer", F.lit(self.layers.version))
        return (
            layer.hint("rebalance", self.layers.partition_by)
            if self.layers.partition_by
            else layer
        )
