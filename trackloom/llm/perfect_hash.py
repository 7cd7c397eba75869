"""A file-backed minimal perfect hash table, built with hash-and-displace (Belazzougui et al., 2009).

A key's 128-bit hash determines its bucket and fingerprint. Each bucket stores one pilot, chosen so that the
displaced fingerprints map one-to-one onto the slots. Keys are not stored: each slot holds its key's fingerprint,
which is used to detect missing keys. A lookup reads one pilot and one slot.

File layout: the slot count (uint64), the pilots (int32) and the slots, all little-endian.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from trackloom.llm.arrays import GOLDEN_RATIO, lengths_to_offsets, mix64

_COUNT, _PILOT = np.dtype("<u8"), np.dtype("<i4")
_HASH = np.dtype([("route", "<u8"), ("fingerprint", "<u8")])
_KEYS_PER_BUCKET = 2


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), _HASH)


def _slot_type(value_type: np.dtype) -> np.dtype:
    return np.dtype([("fingerprint", "<u8"), ("value", value_type)])


def _bucket_count(slot_count: int) -> int:
    return slot_count // _KEYS_PER_BUCKET + 1


def _assign_buckets(hashes: np.ndarray, slot_count: int) -> np.ndarray:
    return (hashes["route"] % _bucket_count(slot_count)).view(np.int64)


def _compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, slot_count: int
) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot. A negative pilot directly encodes a singleton bucket's slot."""
    hashed = mix64(fingerprints + pilots.astype(np.uint64) * GOLDEN_RATIO) % slot_count
    return np.where(pilots < 0, ~pilots, hashed.view(np.int64))


def _find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find collision-free pilots in batches by bucket size, largest first. Singletons take the remaining slots."""
    slot_count = len(hashes)
    buckets = _assign_buckets(hashes, slot_count)
    bucket_sizes = np.bincount(buckets, minlength=_bucket_count(slot_count))
    fingerprints = hashes["fingerprint"][np.argsort(buckets)]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), _PILOT)
    is_free = np.ones(slot_count, bool)
    slot_owners = np.empty(slot_count, np.int64)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        bucket_fingerprints = np.sort(
            fingerprints[offsets[pending, None] + np.arange(size)]
        )
        if (bucket_fingerprints[:, 1:] == bucket_fingerprints[:, :-1]).any():
            raise ValueError("the keys of a perfect hash table must be distinct")
        while len(pending):
            slots = _compute_slots(
                bucket_fingerprints, pilots[pending, None], slot_count
            )
            key_indices = np.arange(slots.size).reshape(slots.shape)
            slot_owners[slots] = key_indices
            is_placed = (is_free[slots] & (slot_owners[slots] == key_indices)).all(
                axis=1
            )
            is_free[slots[is_placed]] = False
            pending = pending[~is_placed]
            bucket_fingerprints = bucket_fingerprints[~is_placed]
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots


class PerfectHashTable(NamedTuple):
    """An in-memory perfect hash table, used for construction and batch lookups."""

    pilots: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(cls, keys: Iterable[bytes], values: np.ndarray) -> PerfectHashTable:
        hashes = _hash_keys(keys)
        table = cls(
            _find_pilots(hashes), np.empty(len(hashes), _slot_type(values.dtype))
        )
        slot_indices = table._places(hashes)
        table.slots["fingerprint"][slot_indices], table.slots["value"][slot_indices] = (
            hashes["fingerprint"],
            values,
        )
        return table

    @classmethod
    def from_bytes(cls, data: bytes, value_type: np.dtype) -> PerfectHashTable:
        slot_count = int(np.frombuffer(data, _COUNT, 1)[0])
        pilots = np.frombuffer(data, _PILOT, _bucket_count(slot_count), _COUNT.itemsize)
        return cls(
            pilots,
            np.frombuffer(
                data,
                _slot_type(value_type),
                slot_count,
                _COUNT.itemsize + pilots.nbytes,
            ),
        )

    def to_bytes(self) -> bytes:
        return (
            np.array(len(self.slots), _COUNT).tobytes()
            + self.pilots.tobytes()
            + self.slots.tobytes()
        )

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return _compute_slots(
            hashes["fingerprint"],
            self.pilots[_assign_buckets(hashes, len(self.slots))],
            len(self.slots),
        )

    def find(self, keys: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the ``keys`` that are present, and the values of those keys."""
        hashes = _hash_keys(keys)
        if not len(self.slots):
            return np.zeros(len(hashes), bool), self.slots["value"]
        slots = self.slots[self._places(hashes)]
        is_present = slots["fingerprint"] == hashes["fingerprint"]
        return is_present, slots["value"][is_present]


def find_in_file(
    file: pa.NativeFile, key: bytes, value_type: np.dtype
) -> np.void | None:
    """Return the value for ``key``, or None if absent, using at most three small reads regardless of table size."""

    def read_item(dtype: np.dtype, offset: int) -> np.ndarray:
        return np.frombuffer(file.read_at(dtype.itemsize, int(offset)), dtype)

    count = int(read_item(_COUNT, 0)[0])
    hashes = _hash_keys([key])
    slot_type = _slot_type(value_type)
    if not count:
        return None
    pilot = read_item(
        _PILOT, _COUNT.itemsize + _PILOT.itemsize * _assign_buckets(hashes, count)[0]
    )
    slots_start = _COUNT.itemsize + _PILOT.itemsize * _bucket_count(count)
    (slot,) = read_item(
        slot_type,
        slots_start
        + slot_type.itemsize * _compute_slots(hashes["fingerprint"], pilot, count)[0],
    )
    return slot["value"] if slot["fingerprint"] == hashes["fingerprint"][0] else None
