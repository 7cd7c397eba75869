"""Shingling, MinHash signatures and LSH band keys. Everything in this module runs on executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from trackloom.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    deterministic_random,
    mix64,
)

MAX_BANDS = 64

_EMPTY_SLOT = np.iinfo(np.uint64).max
# Each element draws 64 random bits per rank. This many low bits select a slot; the rest form the fractional part.
_PICK_BITS = 24


def word_shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles, or one shingle for a shorter text. Only ASCII is lowercased."""
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hashed_word_shingles(text: str, width: int) -> np.ndarray:
    """Return the 64-bit hashes of :func:`word_shingles` in ascending order."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64
    )
    width = max(1, min(width, len(word_hashes)))
    shingle_count = len(word_hashes) - width + 1
    hashes = word_hashes[:shingle_count]
    for shift in range(1, width):
        hashes = hashes * GOLDEN_RATIO + word_hashes[shift : shift + shingle_count]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def superminhash(sets: Sequence[np.ndarray], slots: int) -> np.ndarray:
    """Compute a signature of ``slots`` values for each set of 64-bit elements (Ertl, "SuperMinHash", 2017).

    Each element generates its own permutation of the slots and a candidate value between ``j`` and ``j + 1`` for the
    slot at rank ``j``; each slot keeps the minimum. An element can rank only one slot first, which gives lower
    variance than independent hashes. Ranks are processed one at a time, vectorized over all elements. A set stops
    early once all its slots are filled, since later ranks cannot produce smaller values.
    """
    signatures = np.full((len(sets), slots), _EMPTY_SLOT, np.uint64)
    sizes = np.array([len(members) for members in sets], np.int64)
    active_sets = np.flatnonzero(sizes)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    signature_offsets = np.repeat(active_sets * slots, sizes[active_sets])
    permutations = permutation_offsets = None
    for rank, seed in enumerate(deterministic_random(slots)):
        random_bits = mix64(elements + seed)
        swap_idx = rank + (
            ((random_bits & (1 << _PICK_BITS) - 1) * (slots - rank)) >> _PICK_BITS
        ).view(np.int64)
        candidate_values = (random_bits >> _PICK_BITS) + (rank << 64 - _PICK_BITS)
        target_slots = (
            permutations[permutation_offsets + swap_idx] if rank else swap_idx
        )
        np.minimum.at(
            signatures.ravel(), signature_offsets + target_slots, candidate_values
        )

        has_empty_slots = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slots.any():
            break
        is_active = np.repeat(has_empty_slots, sizes[active_sets])
        active_sets = active_sets[has_empty_slots]
        elements = elements[is_active]
        signature_offsets = signature_offsets[is_active]
        swap_idx = swap_idx[is_active]
        if rank:
            permutation_offsets = permutation_offsets[is_active]
        else:
            # Large sets finish at the first rank, so permutations are only allocated for elements of small sets.
            permutations = np.tile(
                np.arange(slots, dtype=np.min_scalar_type(slots)), len(elements)
            )
            permutation_offsets = np.arange(len(elements)) * slots
        permutations[permutation_offsets + swap_idx] = permutations[
            permutation_offsets + rank
        ]
    return signatures


def _normalize_line(line: str, width: int) -> str:
    return " ".join(line.lower().split()).ljust(width)


def character_shingles(line: str, width: int) -> set[str]:
    """Return the distinct ``width``-character shingles after normalizing case and whitespace.

    A shorter line is padded to a single shingle.
    """
    normalized = _normalize_line(line, width)
    return {
        normalized[start : start + width]
        for start in range(len(normalized) - width + 1)
    }


def _hashed_character_shingles(
    lines: Sequence[str], offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a 32-bit hash of the shingle starting at each character, or of the line's first shingle if none fits."""
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    multiplier = np.uint32(GOLDEN_RATIO >> 32)
    hashes = code_points * multiplier
    for shift in range(1, width):
        hashes[:-shift] += code_points[shift:]
        hashes *= multiplier
    hashes ^= hashes >> 16
    for from_end in range(1, width):
        hashes[offsets[1:] - from_end] = hashes[offsets[:-1]]
    return hashes


def character_minhash(lines: Sequence[str], width: int, slots: int) -> np.ndarray:
    """Compute a MinHash signature of ``slots`` values over the :func:`character_shingles` of each line."""
    multipliers = deterministic_random(slots).astype(np.uint32) | 1
    signatures = np.empty((slots, len(lines)), np.uint32)
    cache_block_size = 256
    for block_start in range(0, len(lines), cache_block_size):
        block = slice(block_start, block_start + cache_block_size)
        normalized = [_normalize_line(line, width) for line in lines[block]]
        offsets = lengths_to_offsets([len(line) for line in normalized])
        hashes = _hashed_character_shingles(normalized, offsets, width)
        permuted = np.empty_like(hashes)
        line_starts = offsets[:-1]
        for multiplier, min_hashes in zip(multipliers, signatures[:, block]):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted),
                line_starts,
                out=min_hashes,
            )
    return signatures.T


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Compute a 64-bit key per band for each signature. ``key % MAX_BANDS`` is the band index."""
    keys = np.zeros((len(signatures), bands), np.uint64)
    for start in range(0, signatures.shape[1], bands):
        keys += signatures[:, start : start + bands]
        keys *= GOLDEN_RATIO
    return (mix64(keys) * MAX_BANDS + np.arange(bands, dtype=np.uint64)).view(np.int64)
