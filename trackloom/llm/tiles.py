"""Exact Jaccard comparison within a tile (a size-limited group of candidates). Runs on executors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from trackloom.llm.union_find import DisjointSets

_SIZE_CLASS_RATIO = 1.02


class FilterKeys(NamedTuple):
    """Blocking keys for a set.

    Similar sets either share a ``rare`` key, or both have the smaller set's ``offered`` key in ``sought``.
    """

    rare: list[int]
    sought: list[int]
    offered: int | None


@dataclass(frozen=True)
class Jaccard:
    """Matches two texts if the Jaccard similarity of their ``shingles`` is at least ``threshold``."""

    shingles: Callable[[str], set]
    threshold: Fraction

    @classmethod
    def of(cls, shingles: Callable[[str], set], threshold: float) -> Jaccard:
        """Create a matcher with ``threshold`` as an exact fraction, so that a similarity equal to it matches."""
        if not 0 < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        return cls(shingles, Fraction(threshold).limit_denominator(1_000_000))

    def allows(
        self, overlap: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def links(self, left: set, right: set) -> bool:
        return self.allows(len(left & right), len(left) + len(right))

    def filter_keys(self, members: set, frequent_members: set, salt: int) -> FilterKeys:
        """Return blocking keys that pair a set with every similar set while producing few false positives.

        Uses prefix filtering (Chaudhuri et al., 2006): under any fixed ordering, the first member shared by two
        similar sets lies within a short prefix of both. Members are ordered by hash, with ``frequent_members`` last.
        Sets that share only frequent members can match only if the smaller set is small enough for that overlap to
        meet the threshold.
        """

        def hash_member(member: object) -> int:
            return xxh3_64_intdigest(ascii((salt, member)).encode()) >> 1

        def hash_size_class(size: int) -> int:
            return hash_member(("size", int(math.log(size, _SIZE_CLASS_RATIO))))

        size = len(members)
        rare_keys = sorted(map(hash_member, members - frequent_members))
        min_size = math.ceil(self.threshold * size)
        max_size = min(
            size, math.floor((size - len(rare_keys)) * (1 + 1 / self.threshold)) - size
        )
        probes = sorted(set(map(hash_size_class, range(min_size, max_size + 1))))
        return FilterKeys(
            rare_keys[: size - min_size + 1],
            probes,
            hash_size_class(size) if max_size == size else None,
        )


def find_shared_members(sets: Iterable[set]) -> set:
    """Return the members that appear in at least two sets."""
    seen, shared = set(), set()
    for members in sets:
        shared |= seen & members
        seen |= members
    return shared


def _encode_shared_bitsets(sets: Sequence[set]) -> np.ndarray:
    """Encode each set as a bitset over the shared members, since only those can appear in an intersection."""
    shared = find_shared_members(sets)
    bit_indices = {member: index for index, member in enumerate(shared)}
    bitsets = np.zeros((len(sets), len(bit_indices) // 64 + 1), np.uint64)
    for members, bitset in zip(sets, bitsets):
        is_member = np.zeros(64 * len(bitset), bool)
        is_member[[bit_indices[member] for member in members & shared]] = True
        bitset[:] = np.packbits(is_member).view(np.uint64)
    return bitsets


def link_tile(
    jaccard: Jaccard,
    components: Sequence[int],
    bands: Sequence[int],
    texts: Sequence[str],
) -> list[tuple]:
    """Return edges between ``components`` with the same connectivity as all matching candidate pairs in the tile.

    Every text is compared with the first, which resolves a cluster of near-duplicates in a single pass. Each
    remaining text is then compared with texts in other components that share at least one of its ``bands``.
    """
    sets = [jaccard.shingles(text) for text in texts]
    union_find = DisjointSets()
    for component, shingles in zip(components, sets):
        if union_find.find(component) != union_find.find(
            components[0]
        ) and jaccard.links(sets[0], shingles):
            union_find.unite(component, components[0])

    roots = np.array([union_find.find(component) for component in components])
    unmatched = np.flatnonzero(roots != roots[0])
    if len(unmatched) and len(sets) > 2:
        sizes = np.array([len(s) for s in sets])
        bitsets = _encode_shared_bitsets(sets)
        band_masks = np.array(bands)
        for index in unmatched:
            current_mask, band_masks[index] = band_masks[index], 0
            candidates = np.flatnonzero(
                (band_masks & current_mask != 0) & (roots != roots[index])
            )
            overlaps = np.bitwise_count(bitsets[candidates] & bitsets[index]).sum(
                axis=1, dtype=np.int64
            )
            for root in set(
                roots[
                    candidates[
                        jaccard.allows(overlaps, sizes[candidates] + sizes[index])
                    ]
                ].tolist()
            ):
                union_find.unite(root, components[index])
    return union_find.links()
