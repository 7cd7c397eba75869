"""Encode texts as token ids using the ``tokenizers`` library. This code runs on executors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from trackloom.llm.arrays import lengths_to_offsets, segment_texts

_WORD_CACHE_SIZE = 300_000
_WORDS_PER_CALL = 128
_WORD_STARTS = _SPACE, _LINE_FEED, _COMMA, _FULL_STOP = b" \n,."


def select_id_dtype(tokenizer: Tokenizer, eos_id: int) -> np.dtype:
    """Return uint16 if it can hold every token id, including ``eos_id``, and uint32 otherwise."""
    return np.dtype(
        "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE tokenizer, where no token spans two words and words encode independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            set(token.content.encode()[1:]) & set(_WORD_STARTS)
            for token in added_tokens
        )
    )


def _is_word_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer always splits, with no further lookahead."""
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_visible = before - np.uint8(ord("!")) <= ord("~") - ord("!")
    # Characters from U+00C0 to U+07FF are never whitespace. In UTF-8 they take two bytes, with lead byte 0xC3 to 0xDF.
    is_visible[1:] |= before[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
    is_whitespace = (after == _SPACE) | (after == _LINE_FEED)
    is_punctuation = (after == _COMMA) | (after == _FULL_STOP)
    return is_visible & is_whitespace | is_letter & is_punctuation


class TextEncoder:
    """Encode texts as token ids packed into bytes, matching ``tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled. For byte-level BPE, each distinct word is tokenized once and cached, which
    is several times faster. Texts that contain an added token bypass the cache and are tokenized in full.
    """

    def __init__(self, tokenizer: Tokenizer, id_dtype: np.dtype) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._id_type = id_dtype
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_words = _supports_wordwise_encoding(tokenizer)
        self._known: dict[bytes, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self._token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        wordwise_mask = [
            self._by_words and not self._has_added_token(text) for text in texts
        ]
        wordwise_ids = iter(self._encode_by_words(list(compress(texts, wordwise_mask))))
        return [
            next(wordwise_ids) if is_wordwise else self._ids([text]).tobytes()
            for text, is_wordwise in zip(texts, wordwise_mask)
        ]

    def _has_added_token(self, text: str) -> bool:
        return any(token in text for token in self._added_tokens)

    def _ids(self, texts: Sequence[str]) -> np.ndarray:
        ids_per_text = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        return np.fromiter(chain.from_iterable(ids_per_text), self._id_type)

    def _encode_by_words(self, texts: Sequence[str]) -> list[bytes]:
        segments = segment_texts(texts, _is_word_boundary)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        self._learn([word for word in segments.distinct if word not in self._known])
        ids = pa.array(
            list(map(self._known.__getitem__, segments.distinct)), pa.large_binary()
        ).take(segments.codes)
        _, offsets, data = ids.buffers()
        text_offsets = pa.py_buffer(np.frombuffer(offsets, np.int64)[segments.bounds])
        return pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, text_offsets, data]
        ).to_pylist()

    def _learn(self, words: Sequence[bytes]) -> None:
        """Encode and cache new words, batching them at safe pre-tokenizer boundaries and splitting ids by length."""
        words = sorted(words, key=lambda word: word[0] not in (_SPACE, _LINE_FEED))
        joined = b"".join(words)
        data = np.frombuffer(joined, np.uint8)
        word_offsets = lengths_to_offsets(list(map(len, words)))
        is_batch_boundary = np.ones(len(word_offsets), bool)
        is_batch_boundary[1:-1] = ~_is_word_boundary(data[:-1], data[1:])[
            word_offsets[1:-1] - 1
        ]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        batch_offsets = word_offsets[is_batch_boundary].tolist()
        ids = self._ids(
            [
                joined[start:end].decode()
                for start, end in zip(batch_offsets, batch_offsets[1:])
            ]
        )
        id_offsets = (
            np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), word_offsets)
            * ids.itemsize
        ).tolist()
        packed = ids.tobytes()
        self._known.update(
            zip(
                words,
                [packed[start:end] for start, end in zip(id_offsets, id_offsets[1:])],
            )
        )
