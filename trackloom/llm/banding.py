"""Locality-sensitive hashing (LSH): find items that share a signature band without enumerating all pairs.

Items with the same band key form a bucket. One member is chosen as the bucket's leader (its representative), and
every other member is paired with it. Band keys far outnumber items and nearly all are unique, so they are shuffled
in packed arrays instead of one row per key.

Leaders of hot buckets are precomputed, so their members need not be co-located. Those members are partitioned by
item id instead of by key, which avoids skew and lets a near-duplicate's many bands be merged locally into one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.llm.arrays import mix64
from trackloom.llm.signatures import MAX_BANDS
from trackloom.llm.tasks import map_batches

_KEYS_PER_SHARD = 1_000_000
_KEYS_PER_CHUNK = 1_000_000

# A bucket is hot if at least _HOT_SAMPLE_HITS members appear in an item sample of about _HOT_SAMPLE_KEYS keys. This
# caps hot buckets at two million (32 MB), and no other bucket holds much more than a two-millionth of all keys.
_HOT_SAMPLE_HITS = 5
_HOT_SAMPLE_KEYS = 10_000_000
_HOT_SAMPLE_MIN_STEP = 64


@dataclass(frozen=True)
class Banding:
    """LSH signature layout of ``bands`` times ``rows`` values. Items are candidates if all rows of any band match."""

    bands: int
    rows: int

    def __post_init__(self) -> None:
        if not 0 < self.bands <= MAX_BANDS or self.rows < 1:
            raise ValueError(
                f"banding needs 1 to {MAX_BANDS} bands of at least one row"
            )

    @property
    def slots(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two items with the given Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class _HotBuckets(NamedTuple):
    """Sorted keys of buckets too large for one task, with their precomputed leaders shared by all tasks."""

    keys: np.ndarray
    leaders: np.ndarray

    def among(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot keys in ``keys``, and their leaders."""
        if not len(self.keys):
            return np.empty(0, np.int64), self.leaders
        insertion_points = np.searchsorted(self.keys[:-1], keys)
        hot_indices = np.flatnonzero(self.keys[insertion_points] == keys)
        return hot_indices, self.leaders[insertion_points[hot_indices]]


def _find_hot_buckets(signatures: DataFrame, key_count: int) -> _HotBuckets:
    """Detect hot buckets from a sample. Sampling affects only partitioning, not which items are compared."""
    step = max(_HOT_SAMPLE_MIN_STEP, math.ceil(key_count / _HOT_SAMPLE_KEYS))
    sample = signatures.filter(F.xxhash64("id") % step == 0).select(
        "id", F.explode_outer("keys").alias("key")
    )
    buckets = sample.groupBy("key").agg(
        F.min("id").alias("leader"), F.count("*").alias("hits")
    )
    hot = buckets.filter(F.col("hits") >= _HOT_SAMPLE_HITS).toArrow().sort_by("key")
    return _HotBuckets(hot["key"].to_numpy(), hot["leader"].to_numpy())


def _flatten_band_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of band keys and their item ids, combining several batches into each chunk."""
    keys, ids = [], []
    for batch in batches:
        keys.append(batch["keys"].flatten().to_numpy())
        ids.append(
            np.repeat(batch["id"].to_numpy(), batch["keys"].value_lengths().to_numpy())
        )
        if sum(map(len, keys)) >= _KEYS_PER_CHUNK:
            yield np.concatenate(keys), np.concatenate(ids)
            keys, ids = [], []
    if keys:
        yield np.concatenate(keys), np.concatenate(ids)


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(is_start)


def _pack_values(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _pack_by_shard(
    hot: _HotBuckets, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, ids in _flatten_band_keys(batches):
        shard_keys = keys.view(np.uint64) // MAX_BANDS
        hot_indices, _ = hot.among(keys)
        shard_keys[hot_indices] = mix64(ids[hot_indices].view(np.uint64))
        shards = (shard_keys % shard_count).astype(np.min_scalar_type(shard_count))
        order = np.argsort(shards, kind="stable")
        starts = _run_starts(shards[order])
        packed = {
            "keys": _pack_values(keys[order], starts),
            "ids": _pack_values(ids[order], starts),
        }
        yield pa.record_batch(
            {"shard": shards[order[starts]].astype(np.int32), **packed}
        )


def _merge_bands_by_pair(
    ids: np.ndarray, leaders: np.ndarray, band_masks: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort([leaders, ids])
    ids, leaders = ids[order], leaders[order]
    starts = _run_starts(ids, leaders)
    merged_masks = np.bitwise_or.reduceat(band_masks[order], starts)
    return pa.record_batch(
        {"id": ids[starts], "leader": leaders[starts], "bands": merged_masks}
    )


def _unpack_values(batches: list[pa.RecordBatch], column: str) -> np.ndarray:
    return np.frombuffer(
        b"".join(packed for batch in batches for packed in batch[column].to_pylist()),
        np.int64,
    )


def _find_candidate_pairs_in_shard(
    hot: _HotBuckets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = list(batches)
    keys = _unpack_values(shard, "keys")
    ids = _unpack_values(shard, "ids")
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    starts = _run_starts(keys)
    bucket_leaders = np.minimum.reduceat(ids, starts)
    hot_indices, hot_leaders = hot.among(keys[starts])
    bucket_leaders[hot_indices] = hot_leaders
    leaders = np.repeat(bucket_leaders, np.diff(starts, append=len(keys)))
    is_non_leader = ids != leaders
    yield _merge_bands_by_pair(
        ids[is_non_leader], leaders[is_non_leader], 1 << keys[is_non_leader] % MAX_BANDS
    )


def find_candidate_pairs(signatures: DataFrame, key_count: int) -> DataFrame:
    """Return ``(id, leader, bands)``: an item, one of its bucket leaders, and a bitmask of those buckets' bands.

    Each row of ``signatures`` has an ``id`` and one or more ``keys``, with ``key_count`` keys in total. Two items
    are candidates if one is the other's leader, or if they have the same leader in the same band. Each item produces
    at most one row per key, regardless of bucket size.
    """
    hot = _find_hot_buckets(signatures, key_count)
    shuffle_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shard_count = max(shuffle_partitions, math.ceil(key_count / _KEYS_PER_SHARD))
    pack = partial(_pack_by_shard, hot, shard_count)
    packed = map_batches(
        signatures.select("id", "keys"), pack, "shard int, keys binary, ids binary"
    )
    shards = packed.repartitionById(shard_count, "shard")
    pairs = map_batches(
        shards,
        partial(_find_candidate_pairs_in_shard, hot),
        "id long, leader long, bands long",
    )
    return pairs.groupBy("id", "leader").agg(F.bit_or("bands").alias("bands"))
