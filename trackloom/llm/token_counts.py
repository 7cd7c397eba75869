"""Count tokens for a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds all vocabulary matches in a text. The Viterbi recurrence runs over those matches and
tracks only the best score and its token count at each position, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, partial
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from trackloom.llm.arrays import segment_texts
from trackloom.llm.tasks import with_text_metric

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 500_000
_SPACE = ord(" ")


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation, given a vocabulary of pieces and their ``scores``.

    Tie-breaking matches the SentencePiece and Hugging Face tokenizers: among equally scored paths to a position, the
    one with the longest last piece is chosen. A character with no single-character piece can be consumed as unknown.
    With ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise consecutive unknowns count as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece) - 1, score, False))
        self._automaton.make_automaton()
        self._unknown = (0, min(scores.values()) - _UNKNOWN_PENALTY, True)
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._byte_fallback = byte_fallback
        unknown_runs_span_words = not byte_fallback and " " not in self._characters
        self._tokens_span_words = unknown_runs_span_words or any(
            " " in piece.lstrip(" ") for piece in scores
        )
        self._count_segment = lru_cache(_WORD_CACHE_SIZE)(
            lambda segment: self.count(segment.decode())
        )

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float, bool]]]:
        """Return all piece matches in ``text``, ordered by end position and then longest first."""
        piece_matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return piece_matches
        unknown_matches = (
            (end, self._unknown)
            for end, char in enumerate(text)
            if char not in self._characters
        )
        return heapq.merge(piece_matches, unknown_matches, key=itemgetter(0))

    def count(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        token_counts = [0] * (len(text) + 1)
        unknown_run_end = None
        for end, (lookback, score, is_unknown) in self._matches(text):
            score += best_scores[end - lookback]
            if score > best_scores[end + 1]:
                increment = 1
                if is_unknown:
                    increment = (
                        len(text[end].encode())
                        if self._byte_fallback
                        else unknown_run_end != end
                    )
                    unknown_run_end = end + 1
                best_scores[end + 1], token_counts[end + 1] = (
                    score,
                    token_counts[end - lookback] + increment,
                )
        return token_counts[-1]

    def _starts_word(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        return (
            (previous != _SPACE) & (current == _SPACE) & (not self._tokens_span_words)
        )

    def count_all(self, texts: list[str]) -> np.ndarray:
        """Return :meth:`count` for each text. If tokens cannot span words, each distinct word is segmented once."""
        segments = segment_texts(texts, self._starts_word)
        return segments.totals(
            np.fromiter(map(self._count_segment, segments.distinct), np.int64)
        )


def _make_token_counter(model: bytes) -> Callable[[list[str]], pa.Array]:
    sp = SentencePieceProcessor(model_proto=model)
    piece_ids = list(range(len(sp)))
    is_byte = sp.is_byte(piece_ids)
    special_flags = map(
        any,
        zip(
            is_byte,
            sp.is_control(piece_ids),
            sp.is_unknown(piece_ids),
            sp.is_unused(piece_ids),
        ),
    )
    scores = {
        piece.replace(_SPACE_MARK, " "): score
        for piece, score, is_special in zip(
            sp.id_to_piece(piece_ids), sp.get_score(piece_ids), special_flags
        )
        if not is_special
    }
    counter = UnigramCounter(scores, byte_fallback=any(is_byte))
    return lambda texts: pa.array(
        counter.count_all([sp.normalize(t).replace(_SPACE_MARK, " ") for t in texts])
    )


def with_token_counts(
    docs: DataFrame, model_file: str, name: str = "n_tokens"
) -> DataFrame:
    """Add or replace the column ``name`` with the token count of each document's ``text``.

    ``model_file`` is a SentencePiece model that provides the normalization rules, pieces and scores. Texts always
    get the most likely unigram segmentation under those scores, regardless of the algorithm used to train the model.
    Special tokens are neither added nor recognized in the text.

    Each row is counted independently and in full, so null and duplicate ids have no effect. Null and empty texts
    have zero tokens, and empty input returns no rows.
    """
    return with_text_metric(
        docs, name, "long", partial(_make_token_counter, Path(model_file).read_bytes())
    )
