"""Distributed prefix sums that avoid shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloom.session import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, str]
) -> DataFrame:
    """For each ``name: column`` in ``sums``, add the exclusive prefix sum of the column, ordered by ``order_by``.

    Rows are range-partitioned into roughly equal partitions. Each partition is summed locally, then offset by the
    totals of the preceding partitions. Only those totals, one row per partition, are shuffled to a single task.
    ``df`` is scanned twice.
    """
    # Range boundaries are sampled, so materialize to give both sides of the join the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )

    def sum_preceding(column: str, window) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    range_totals = partitioned.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    range_offsets = range_totals.withColumns(
        {name: sum_preceding(name, Window.orderBy("_range")) for name in sums}
    )
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    return (
        partitioned.join(F.broadcast(range_offsets), "_range")
        .withColumns(
            {
                name: F.col(name) + sum_preceding(column, range_window)
                for name, column in sums.items()
            }
        )
        .drop("_range")
    )
