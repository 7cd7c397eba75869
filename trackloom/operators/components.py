"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows
and long paths shrink geometrically. To handle skew, the edges of high-degree nodes are partially aggregated before
shuffles and salted in joins, so no single task processes a node's entire neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.joins import salted_join
from trackloom.session import materialize, materialize_with_metric


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(
        edges.select("high", "low"), min_neighbours, "low", salt_by="high", how="left"
    ).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other lower neighbours to that neighbour."""
    is_not_min = F.col("low") != F.col("least")
    return (
        salted_join(edges, _min_neighbours(edges), "high", salt_by="low")
        .groupBy(
            F.when(is_not_min, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.max(F.col("moved") | is_not_min).alias("moved"))
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` must have the columns ``high`` and ``low``, with ``high`` greater than ``low``.
    """
    edges, pending_count = materialize_with_metric(edges.distinct(), F.count("*"))
    while pending_count:
        large_star_edges = materialize(_large_star(edges))
        edges, pending_count = materialize_with_metric(
            _small_star(large_star_edges), F.count_if("moved")
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
