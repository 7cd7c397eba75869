"""Texts as words and their character n-grams, the two inputs of the window classifier. This runs inside tasks.

A feature is the 64-bit hash of a word or an n-gram. A vocabulary is a sorted array of features, whose row 0 stands
for all others. Since features are matched exactly, a long text gains nothing from its many unknown words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackloom.llm.arrays import GOLDEN_RATIO, lengths_to_offsets, concat_ranges, mix64

UNKNOWN_ROW = 0

# What is trimmed from the ends of a word: ASCII punctuation, and the usual typographic marks.
_PUNCTUATION = string.punctuation + "¡¿«»‹›‘’‚“”„–—…·•"
_NGRAM_LENGTHS = range(3, 7)
_TEXT_BATCH_SIZE = 128


def batch_texts(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    """A few texts at a time, to bound the memory that encoding them takes."""
    return (
        texts[first : first + _TEXT_BATCH_SIZE]
        for first in range(0, len(texts), _TEXT_BATCH_SIZE)
    )


def _tokenize_texts(texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words after the padding, the texts as numbers of those, and where each text starts and ends."""
    tokens = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
    written = tokens.flatten().dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(written.dictionary), _PUNCTUATION)
    words = pa.concat_arrays([pa.array([""], plain.type), plain]).dictionary_encode()
    codes = words.indices.to_numpy()[1:][written.indices.to_numpy()]
    text_bounds = lengths_to_offsets(codes > 0)[tokens.offsets.to_numpy()]
    return (
        [" ", *words.dictionary[1:].to_numpy(zero_copy_only=False)],
        codes[codes > 0],
        text_bounds,
    )


def _extract_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature of each word, those of all their n-grams, and where each word's n-grams start and end."""
    characters = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, words), np.int64) + 2
    bounds = lengths_to_offsets(lengths)
    room = np.repeat(bounds[1:], lengths) - np.arange(len(characters))
    hashes = characters * GOLDEN_RATIO
    whole = np.add.reduceat(mix64(hashes + room.view(np.uint64)), bounds[:-1])
    grams = np.empty((len(characters), len(_NGRAM_LENGTHS)), np.uint64)
    for length in range(2, _NGRAM_LENGTHS.stop):
        hashes[: 1 - length] += characters[length - 1 :]
        hashes *= GOLDEN_RATIO
        if length in _NGRAM_LENGTHS:
            grams[:, _NGRAM_LENGTHS.index(length)] = hashes
    gram_counts = np.maximum(lengths[:, None] + 1 - _NGRAM_LENGTHS, 0).sum(axis=1)
    return (
        whole,
        grams[room[:, None] >= _NGRAM_LENGTHS],
        lengths_to_offsets(gram_counts),
    )


def _look_up_feature_rows(vocabulary: np.ndarray, features: np.ndarray) -> np.ndarray:
    coded = pa.array(features).dictionary_encode()
    distinct = coded.dictionary.to_numpy()
    rows = np.searchsorted(vocabulary, distinct, side="right") - 1
    return np.where(vocabulary[rows] == distinct, rows, UNKNOWN_ROW)[
        coded.indices.to_numpy()
    ]


def build_vocabulary(texts: Sequence[str], size: int) -> np.ndarray:
    """About the ``size`` commonest features of ``texts``. The rarest are let go after each group of texts."""
    features = np.empty(0, np.uint64)
    counts = np.empty(0)
    for group in batch_texts(texts):
        words, grams, _ = _extract_features(_tokenize_texts(group)[0])
        features, which = np.unique(
            np.concatenate([features, words, grams]), return_inverse=True
        )
        counts = np.bincount(
            which, np.concatenate([counts, np.ones(len(words) + len(grams))])
        )
        commonest = np.argsort(-counts, kind="stable")[:size]
        features = features[commonest]
        counts = counts[commonest]
    return np.sort(np.append(features, np.uint64(0)))


class EncodedTexts(NamedTuple):
    """Texts as numbers of their distinct words, and those as rows of a vocabulary. Word 0 is the padding."""

    codes: np.ndarray
    text_bounds: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], vocabulary: np.ndarray) -> EncodedTexts:
        distinct, codes, text_bounds = _tokenize_texts(texts)
        words, grams, gram_bounds = _extract_features(distinct)
        return cls(
            codes,
            text_bounds,
            _look_up_feature_rows(vocabulary, words),
            _look_up_feature_rows(vocabulary, grams),
            gram_bounds,
        )

    def grams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all n-grams of some words, and how many each word has."""
        counts = self.gram_bounds[words + 1] - self.gram_bounds[words]
        return self.gram_rows[concat_ranges(self.gram_bounds[words], counts)], counts

    def rows_by_text(self) -> Iterator[np.ndarray]:
        """For each text, the rows of its words and n-grams."""
        for start, end in pairwise(self.text_bounds):
            words = np.unique(self.codes[start:end])
            yield np.concatenate([self.word_rows[words], self.grams_of(words)[0]])

    def windows(self, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Padded windows over every word, as ``(position, window)``, and where each text's windows start and end."""
        lengths = np.diff(self.text_bounds)
        counts = 1 + -(-np.maximum(lengths - width, 0) // stride)
        starts = np.repeat(self.text_bounds[:-1], counts) + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        positions = starts + np.arange(width)[:, None]
        in_text = positions < np.repeat(self.text_bounds[1:], counts)
        return np.append(self.codes, 0)[
            np.where(in_text, positions, -1)
        ], lengths_to_offsets(counts)


def document_frequencies(
    texts: Sequence[str], weights: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    """For each row of the vocabulary, the weight of the texts that have its feature."""
    frequencies = np.zeros(len(vocabulary), np.float32)
    by_text = (
        rows
        for group in batch_texts(texts)
        for rows in EncodedTexts.of(group, vocabulary).rows_by_text()
    )
    for rows, weight in zip(by_text, weights.astype(np.float32)):
        frequencies[rows] += weight
    frequencies[UNKNOWN_ROW] = 0
    return frequencies
