"""Verify candidate pairs by exact Jaccard similarity of their shingles and build connected components.

A candidate group consists of a leader and the items paired with it. Each group is verified in tiles of bounded size,
and a tile emits only a spanning forest of its verified links, so the full sets of candidate and matching pairs are
never materialized.

Almost every group fits in one tile. An oversized group is hash-partitioned into blocks with the leader replicated to
each, which is enough to connect a group of near-duplicates. The few members left outside its largest component (the
outer members) are then compared with every block in a second set of tiles. As a result, every candidate pair is
either compared or already connected.

Texts that only share a passage, or fall just below the similarity threshold, produce groups with many outer members,
and comparing their blocks pairwise would take quadratic time. These groups are first split by their members' rare
shingles, which does not lose any links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.banding import find_candidate_pairs
from trackloom.llm.storage import Materializer
from trackloom.llm.tasks import map_rows
from trackloom.llm.tiles import Jaccard, link_tile, find_shared_members
from trackloom.llm.union_find import LINK_SCHEMA, find_roots, merge_roots
from trackloom.operators.joins import Lookup
from trackloom.session import materialize_with_metric

BLOCK_SETTING = "spark.trackloom.shinglesPerBlock"
DEFAULT_BLOCK_SHINGLES = 200_000

# A tile's cost can be quadratic in its member count, so limit the members per block even when texts are short.
_MEMBERS_PER_BLOCK = 128
_ALL_BANDS = -1

# Pairwise comparison replicates a member once or twice per outer block; splitting replicates it about 10-25 times.
_MAX_DIRECT_OUTER_BLOCKS = 16
# A group that is still too large after this many splits is inherently dense, so its blocks are compared pairwise.
_MAX_SPLIT_ROUNDS = 3
_SAMPLE_BLOCK = 0
_KEYS_SCHEMA = "id long, rare array<long>, sought array<long>, offered long"


def _map_tiles(
    members: DataFrame,
    columns: Sequence[Column | str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile, passing one sequence per column. The leader's row comes first, if present."""

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, itemgetter(0, 1)):
            yield from func(*zip(*(row[2:] for row in tile)))

    leader_first = F.col("id") != F.col("leader")
    tiles = members.repartition("leader", "tile").sortWithinPartitions(
        "leader", "tile", leader_first
    )
    return map_rows(tiles.select("leader", "tile", *columns), process_partition, schema)


def _find_tile_links(tiles: DataFrame, jaccard: Jaccard) -> DataFrame:
    return _map_tiles(
        tiles, ["component", "bands", "text"], partial(link_tile, jaccard), LINK_SCHEMA
    )


def _build_candidate_groups(
    items: DataFrame, candidate_pairs: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return one row per item and group it belongs to, with the group's ``leader`` and the item's ``bands`` in it."""

    def build_membership(id_col: str, bands: Column) -> Column:
        return F.struct(
            F.col(id_col).alias("id"),
            F.struct("leader", bands.alias("bands")).alias("party"),
        )

    memberships = F.array(
        build_membership("id", F.col("bands")),
        build_membership("leader", F.lit(_ALL_BANDS).cast("long")),
    )
    groups_by_id = (
        candidate_pairs.select(F.inline(memberships))
        .groupBy("id")
        .agg(F.collect_set("party").alias("parties"))
    )
    return materializer(items.join(groups_by_id, "id")).select(
        *items.columns, F.inline("parties")
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id", "leader"), F.col(block_count_col))


def _build_block_tiles(members: DataFrame, is_replicated: Column) -> DataFrame:
    """Hash-partition each group into one tile per block, copying members that match ``is_replicated`` to every tile."""
    tiles = F.when(is_replicated, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array("block")
    )
    return members.withColumn("block", _assign_block("blocks")).withColumn(
        "tile", F.explode(tiles)
    )


def _find_multi_component_groups(members: DataFrame, block_shingles: int) -> Lookup:
    """Return groups with multiple components, with the ``largest`` one and the block counts inside and outside it."""
    components = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = components.groupBy("leader").agg(
        F.max_by("component", "weight").alias("largest"),
        F.ceil(F.max("weight") / block_shingles).alias("inner_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "outer_blocks"
        ),
    )
    outer_blocks = F.col("outer_blocks")
    return Lookup(
        groups.filter(outer_blocks > 0).withColumn(
            "blocks", outer_blocks + F.col("inner_blocks")
        )
    )


def _build_outer_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each outer block with every other block in its group."""
    is_inner = F.col("component") == F.col("largest")
    outer_blocks = F.col("outer_blocks")
    blocks = F.col("blocks")
    block_id = F.when(is_inner, outer_blocks + _assign_block("inner_blocks")).otherwise(
        _assign_block("outer_blocks")
    )
    partner_blocks = F.array_remove(
        F.sequence(F.lit(0), F.when(is_inner, outer_blocks).otherwise(blocks) - 1),
        block_id,
    )
    paired = members.withColumn("partner", F.explode(partner_blocks))
    return paired.withColumn(
        "tile", F.least(block_id, "partner") * blocks + F.greatest(block_id, "partner")
    )


def _compute_tile_filter_keys(
    jaccard: Jaccard, members: Sequence[dict], texts: Sequence[str]
) -> Iterator[tuple]:
    shingle_sets = list(map(jaccard.shingles, texts))
    common_shingles = find_shared_members(
        shingles
        for member, shingles in zip(members, shingle_sets)
        if member["block"] == _SAMPLE_BLOCK
    )
    for member, shingles in zip(members, shingle_sets):
        if member["block"] == member["tile"]:
            yield member["id"], *jaccard.filter_keys(
                shingles, common_shingles, salt=member["leader"]
            )


def _split_oversized_groups(
    members: DataFrame, jaccard: Jaccard, materializer: Materializer
) -> DataFrame:
    """Split oversized groups so that any two similar members of a group still share one of the new groups.

    Each group's sample block is replicated to all its tiles so that they agree on which shingles are common.
    """
    tiles = _build_block_tiles(members, F.col("block") == _SAMPLE_BLOCK)
    columns = [F.struct("id", "leader", "block", "tile").alias("member"), "text"]
    filter_keys = _map_tiles(
        tiles, columns, partial(_compute_tile_filter_keys, jaccard), _KEYS_SCHEMA
    )
    filter_keys, key_count = materialize_with_metric(
        filter_keys, F.sum(F.size("rare") + F.size("sought"))
    )
    index_keys = Lookup(
        filter_keys.select(F.col("offered").alias("key")).dropna().distinct()
    )
    size_keys = index_keys.join(
        filter_keys.select("id", F.explode("sought").alias("key")),
        ["key"],
        "left_semi",
        salt_by="id",
    )
    rare_keys = filter_keys.filter(F.size("rare") > 0).select(
        "id", F.col("rare").alias("keys")
    )
    blocking_keys = rare_keys.union(size_keys.select("id", F.array("key")))
    items = members.select("id", "text", "weight", "component").distinct()
    return _build_candidate_groups(
        items, find_candidate_pairs(blocking_keys, key_count), materializer
    )


def _merge_oversized_groups(memberships: DataFrame, block_shingles: int) -> DataFrame:
    """Merge oversized groups with the same largest component, since a near-duplicate cluster produces one per band."""
    members_with_stats = _find_multi_component_groups(memberships, block_shingles).join(
        memberships, ["leader"], salt_by="id"
    )
    members = members_with_stats.groupBy(
        "id", "text", "weight", "component", F.col("largest").alias("leader")
    )
    return members.agg(F.bit_or("bands").alias("bands"))


def _find_cross_component_links(
    members: DataFrame,
    jaccard: Jaccard,
    block_shingles: int,
    materializer: Materializer,
) -> DataFrame:
    """Find links between the current components within each oversized group."""
    groups = _find_multi_component_groups(members, block_shingles)
    needs_split = F.col("outer_blocks") > _MAX_DIRECT_OUTER_BLOCKS
    for _ in range(_MAX_SPLIT_ROUNDS):
        if groups.rows.filter(needs_split).isEmpty():
            break
        members_with_stats = groups.join(members, ["leader"], salt_by="id")
        regrouped = _split_oversized_groups(
            members_with_stats.filter(needs_split), jaccard, materializer
        )
        members = (
            members_with_stats.filter(~needs_split)
            .select(regrouped.columns)
            .union(regrouped)
        )
        groups = _find_multi_component_groups(members, block_shingles)
    return _find_tile_links(
        _build_outer_block_tiles(groups.join(members, ["leader"], salt_by="id")),
        jaccard,
    )


def find_verified_roots(
    items: DataFrame,
    candidate_pairs: DataFrame,
    jaccard: Jaccard,
    materializer: Materializer,
) -> DataFrame:
    """Return ``(node, root)`` for every non-root item, where ``root`` is the smallest id reachable by verified links.

    ``items`` has ``id``, ``text`` and ``size`` (the shingle count, which may be an estimate). ``candidate_pairs`` comes
    from :func:`~trackloom.llm.banding.find_candidate_pairs`. ``spark.trackloom.shinglesPerBlock`` limits how much data
    a task holds in memory; no candidates are dropped, regardless of its value.
    """
    block_shingles = int(
        items.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_SHINGLES))
    )
    min_weight = F.lit(block_shingles // _MEMBERS_PER_BLOCK)
    max_weight = F.lit(block_shingles // 2)
    weight = F.least(F.greatest("size", min_weight), max_weight).alias("weight")
    members = _build_candidate_groups(
        items.select("id", "text", weight, F.col("id").alias("component")),
        candidate_pairs,
        materializer,
    )
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    oversized_groups = Lookup(block_counts.filter(F.col("blocks") > 1))
    members_with_counts = oversized_groups.join(
        members, ["leader"], "left", salt_by="id"
    ).fillna({"blocks": 1})
    roots = find_roots(
        _find_tile_links(
            _build_block_tiles(members_with_counts, F.col("id") == F.col("leader")),
            jaccard,
        )
    )
    if oversized_groups.rows.isEmpty():
        return roots

    oversized_members = oversized_groups.join(members, ["leader"], salt_by="id").join(
        roots.withColumnRenamed("node", "id"), "id", "left"
    )
    merged_members = materializer(
        _merge_oversized_groups(
            oversized_members.withColumn("component", F.coalesce("root", "id")),
            block_shingles,
        )
    )
    return merge_roots(
        roots,
        _find_cross_component_links(
            merged_members, jaccard, block_shingles, materializer
        ),
    )
