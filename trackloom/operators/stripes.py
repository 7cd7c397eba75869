"""Ordered aggregations over skewed keys, split into range partitions (stripes) to spread them across tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloom.session import materialize

# Pickle this module by value so executors can run the pandas function without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each stripe is processed in memory, at a few hundred bytes per row.
_POINTS_PER_STRIPE = 1_000_000
_MAX_SENTINEL = np.iinfo(np.int64).max


def with_stripe(
    df: DataFrame, output_col: str, *order_by: str | Column, stripes: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and add the partition id as ``output_col``.

    ``stripes`` is the number of partitions, by default one per task. They are balanced by row count, so a hot key can
    span many. Their boundaries are sampled: materialize the result if it is used more than once.
    """
    partitioned = (
        df.repartitionByRange(stripes, *order_by)
        if stripes
        else df.repartitionByRange(*order_by)
    )
    return partitioned.withColumn(output_col, F.spark_partition_id())


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[str], Column],
    column: str,
) -> DataFrame:
    """Compute a running ``agg_func``, such as a sum or minimum, of ``column`` per group, ordered by ``order_by``.

    Combine ``in_stripe`` and ``before_stripe`` to get a row's running value; ``in_group`` aggregates the whole group.
    Group-wide windows process only one row per stripe. ``keys`` must not be null, and ``df`` is read twice.
    """
    striped = materialize(with_stripe(df, "stripe", *keys, *order_by))
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("stripe").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stripe_totals = (
        striped.groupBy(*keys, "stripe")
        .agg(agg_func(column).alias("total"))
        .withColumns(
            {
                "before_stripe": agg_func("total").over(preceding_window),
                "in_group": agg_func("total").over(group_window),
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "stripe")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = striped.join(stripe_totals, [*keys, "stripe"])
    return joined.withColumn("in_stripe", agg_func(column).over(running_window)).drop(
        "stripe", "total"
    )


def _sum_weights_below(
    ranks: np.ndarray,
    weights: np.ndarray,
    prefix_lengths: np.ndarray,
    rank_limits: np.ndarray,
) -> np.ndarray:
    """For each query ``(length, limit)``, sum the weights of those first ``length`` items ranked below ``limit``.

    Each prefix is decomposed into aligned blocks, one per set bit of its length. Blocks are sorted and binary searched.
    """
    count = len(ranks)
    totals = np.zeros(len(prefix_lengths), dtype=np.int64)
    for bit in range(count.bit_length()):
        sort_keys = (np.arange(count) >> bit) * count + ranks
        order = np.argsort(sort_keys, kind="stable")
        cumulative_weights = np.concatenate([[0], np.cumsum(weights[order])])
        query_indices = np.flatnonzero((prefix_lengths >> bit) & 1)
        block = (prefix_lengths[query_indices] >> bit) - 1
        end = np.searchsorted(
            sort_keys[order], block * count + rank_limits[query_indices]
        )
        totals[query_indices] += (
            cumulative_weights[end] - cumulative_weights[block << bit]
        )
    return totals


def _count_within_stripe(stripe: pd.DataFrame) -> pd.DataFrame:
    """Compute each probe's weighted quadrant count within one stripe, comparing ``position`` instead of ``x``."""
    probes = stripe[stripe["weight"] == 0]
    points = stripe[stripe["weight"] > 0].sort_values("position", ascending=False)
    ys = points["y"].to_numpy()
    sorted_ys = np.sort(ys)
    prefix_lengths = np.searchsorted(
        -points["position"].to_numpy(), -probes["position"].to_numpy(), side="right"
    )
    rank_limits = np.searchsorted(sorted_ys, probes["y"].to_numpy(), side="right")
    counts = _sum_weights_below(
        np.searchsorted(sorted_ys, ys),
        points["weight"].to_numpy(),
        prefix_lengths,
        rank_limits,
    )
    min_ys = np.concatenate([[_MAX_SENTINEL], np.minimum.accumulate(ys)])[
        prefix_lengths
    ]
    return probes[["key", "x", "y"]].assign(points=counts, lowest_y=min_ys)


def _build_stripe_summaries(striped: DataFrame) -> DataFrame:
    """For each key, x stripe and y stripe, aggregate the points in lower y stripes into one weighted summary point."""
    y_window = Window.partitionBy("key", "x_stripe").orderBy("y_stripe")
    cells = striped.groupBy("key", "x_stripe", "y_stripe").agg(
        F.sum("weight").alias("weight"),
        F.min(F.when(F.col("weight") > 0, F.col("y"))).alias("y"),
    )
    max_y_stripes = cells.groupBy("key").agg(F.max("y_stripe").alias("top"))
    return (
        cells.where("weight > 0")
        .join(max_y_stripes, "key")
        .select(
            "key",
            "x_stripe",
            F.sum("weight").over(y_window).alias("weight"),
            F.min("y").over(y_window).alias("y"),
            (F.col("y_stripe") + 1).alias("first"),
            F.coalesce(F.lead("y_stripe").over(y_window), "top").alias("last"),
        )
        .where(F.col("first") <= F.col("last"))
        .withColumns(
            {
                "y_stripe": F.explode(F.sequence("first", "last")),
                "x": F.lit(0).cast("bigint"),
            }
        )
        .drop("first", "last")
    )


def count_in_quadrants(points: DataFrame, probes: DataFrame) -> DataFrame:
    """For each distinct probe, count the ``points`` with the same key, ``x >= probe.x`` and ``y <= probe.y``.

    Both inputs have the bigint columns ``key``, ``x`` and ``y``. The result adds the count as ``points`` and the
    minimum matching ``y`` as ``lowest_y``.

    To avoid joining probes to points, the plane is range-partitioned into stripes along both axes. Points in a probe's
    own x stripe are counted there. Points in higher x stripes are counted in the probe's y stripe, which receives one
    summary row per x stripe for the points in lower y stripes.
    """
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    stripes = max(parallelism, points.union(probes).count() // _POINTS_PER_STRIPE)
    points_and_probes = points.withColumn(
        "weight", F.lit(1).cast("bigint")
    ).unionByName(probes.distinct().withColumn("weight", F.lit(0).cast("bigint")))
    # Break ties by weight so that a point sharing a probe's x or y is still counted across a stripe boundary.
    x_striped = with_stripe(
        points_and_probes, "x_stripe", "key", "x", "weight", "y", stripes=stripes
    )
    striped = materialize(
        with_stripe(
            x_striped, "y_stripe", "key", "y", F.desc("weight"), "x", stripes=stripes
        )
    )

    def count_per_stripe(df: DataFrame, stripe: str, position: Column) -> DataFrame:
        return (
            df.select(
                "key",
                stripe,
                "x",
                "y",
                "weight",
                position.cast("bigint").alias("position"),
            )
            .groupBy("key", stripe)
            .applyInPandas(
                _count_within_stripe,
                "key bigint, x bigint, y bigint, points bigint, lowest_y bigint",
            )
        )

    exclusive_x_position = F.col("x_stripe") + (F.col("weight") == 0).cast("int")
    return (
        count_per_stripe(striped, "x_stripe", F.col("x"))
        .unionByName(
            count_per_stripe(
                striped.unionByName(_build_stripe_summaries(striped)),
                "y_stripe",
                exclusive_x_position,
            )
        )
        .groupBy("key", "x", "y")
        .agg(
            F.sum("points").alias("points"),
            F.min(F.when(F.col("points") > 0, F.col("lowest_y"))).alias("lowest_y"),
        )
    )
