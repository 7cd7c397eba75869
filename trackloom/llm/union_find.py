"""Distributed union-find.

Each iteration runs an in-memory union-find on every partition, replacing its links with links to local roots, and
then repoints every link to its grandparent across partitions (pointer jumping). Tree depth halves with each
iteration, and the algorithm converges when every node has a single parent that is a root. Links are partitioned by
their larger endpoint, which avoids skew on the root of a large component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.llm.tasks import map_rows
from trackloom.operators.joins import salted_join
from trackloom.session import materialize, materialize_with_metric

LINK_SCHEMA = "node long, parent long"

_MAX_IN_MEMORY_NODES = 500_000


class DisjointSets:
    """A disjoint-set forest of integers, with each set rooted at its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        root = node
        while root in self.parents:
            root = self.parents[root]
        while node != root:
            self.parents[node], node = root, self.parents[node]
        return root

    def unite(self, left: int, right: int) -> None:
        low, high = sorted((self.find(left), self.find(right)))
        if low != high:
            self.parents[high] = low

    def links(self) -> list[tuple[int, int]]:
        """Return ``(node, root)`` for every non-root node."""
        return [(node, self.find(node)) for node in self.parents]


def _union_partition(links: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    sets = DisjointSets()
    for _, node_links in groupby(links, itemgetter(0)):
        for node, parent in node_links:
            sets.unite(node, parent)
        if len(sets.parents) >= _MAX_IN_MEMORY_NODES:
            yield from sets.links()
            sets = DisjointSets()
    yield from sets.links()


def _compress_paths(forest: DataFrame) -> DataFrame:
    links = forest.select(
        "node",
        F.explode("parents").alias("parent"),
        (F.size("parents") > 1).alias("forked"),
    )
    grandparents = forest.select(
        F.col("node").alias("parent"), F.array_min("parents").alias("grandparent")
    )
    return salted_join(
        links, grandparents, "parent", salt_by="node", how="left"
    ).select(
        "node",
        F.coalesce("grandparent", "parent").alias("parent"),
        (F.col("forked") | F.isnotnull("grandparent")).alias("unsettled"),
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Compute connected components and return ``(node, root)`` for every linked non-root node.

    The root is the smallest node in its component. ``links`` has ``node`` and ``parent`` columns, where ``parent`` is
    the smaller of the two.
    """
    while True:
        partitioned = (
            links.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        local_roots = map_rows(partitioned, _union_partition, LINK_SCHEMA)
        forest = materialize(
            local_roots.groupBy("node").agg(F.collect_set("parent").alias("parents"))
        )
        links, unconverged_count = materialize_with_metric(
            _compress_paths(forest), F.count_if("unsettled")
        )
        if not unconverged_count:
            return links.select("node", F.col("parent").alias("root"))


def merge_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Update the output of :func:`find_roots` with new ``links`` between roots or previously unlinked nodes."""
    links, link_count = materialize_with_metric(links, F.count("*"))
    if not link_count:
        return roots
    new_roots = find_roots(links)
    root_mapping = new_roots.select(
        F.col("node").alias("root"), F.col("root").alias("new_root")
    )
    joined = salted_join(roots, root_mapping, "root", salt_by="node", how="left")
    return materialize(
        joined.select("node", F.coalesce("new_root", "root").alias("root")).union(
            new_roots
        )
    )
