"""Tests for token store round trips and the perfect hash index."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import assert_rows
from tests.conftest import stored_folder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edge_case_documents
from trackloom.llm.corpus import tokenizer_file
from trackloom.llm.encoding import TextEncoder
from trackloom.llm.jobs import token_ids
from trackloom.llm.perfect_hash import PerfectHashTable, find_in_file
from trackloom.llm.token_store import (
    TokenStore,
    read_documents,
    read_stored_keys,
    write_token_store,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,'!7aZéß× \u0085 \x1c\0中🙂",
    "  ",
    "'s",
    "'ll",
    " the",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_cached_encoding_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer, np.dtype("<u2"))

    @settings(max_examples=700, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            max_size=6,
        )
    )
    def assert_encodings_match(texts):
        encoded = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts)]
        assert encoded == [encode_token_ids(tokenizer, text) for text in texts]

    assert_encodings_match()


@pytest.mark.parametrize("count", [*range(8), 100, 50_000])
def test_hash_is_minimal_and_perfect_and_rejects_unknown_keys(count):
    keys = [f"key {index}".encode() for index in range(2 * count + 1)]
    values = np.arange(count, dtype="<u4")
    serialized = PerfectHashTable.build(keys[:count], values).to_bytes()
    loaded = PerfectHashTable.from_bytes(serialized, values.dtype)
    is_present, found = loaded.find(keys)
    assert (
        len(loaded.slots) == is_present[:count].sum() == count
        and found.tolist() == values.tolist()
    )
    for index in (0, count // 2, count):
        assert find_in_file(pa.BufferReader(serialized), keys[index], values.dtype) == (
            index if index < count else None
        )


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHashTable.build([b"a", b"a"], np.zeros(2, "<u4"))


def test_stored_documents_round_trip_in_id_order(spark, tokenizer, tmp_path):
    folder = stored_folder("sf0.001")
    source_docs = (
        pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    payloads = [
        np.array([*encode_token_ids(tokenizer, text), 2], "<u4")
        for text in source_docs["text"]
    ]
    lengths = list(map(len, payloads))
    result_df = token_ids(spark, folder, str(tmp_path)).drop("copy", "file")
    assert_rows(
        result_df,
        zip(
            source_docs["doc_id"],
            accumulate(lengths, initial=0),
            lengths,
            map(zlib.crc32, payloads),
        ),
    )
    shard_bytes = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("shard-*.bin"))
    )
    assert shard_bytes == np.concatenate(payloads).astype("<u2").tobytes()


def test_edge_case_documents_round_trip(spark, tokenizer, tmp_path):
    folder = str(tmp_path / "a store")
    write_token_store(
        edge_case_documents(spark), folder, tokenizer_file(BYTE_LEVEL), end_id=70_000
    )
    store = TokenStore.open(folder)
    for doc_id in {row[0] for row in EDGE_CASE_ROWS} - {None}:
        texts = sorted(
            (text for row_doc_id, text, _ in EDGE_CASE_ROWS if row_doc_id == doc_id),
            reverse=True,
        )
        copies = [
            store.get(doc_id, copy_index).tolist() for copy_index in range(len(texts))
        ]
        assert copies == [
            [*encode_token_ids(tokenizer, text), 70_000] for text in texts
        ]
        assert store.get(doc_id, len(texts)) is None
    assert (
        store.id_bytes == 4
        and read_stored_keys(spark, store).count() == len(EDGE_CASE_ROWS) - 1
    )
    result_df = read_documents(store, documents(spark, [(1,), (1,), (99,), (None,)]))
    assert result_df.select("doc_id", "n_tokens", "ids").collect() == [
        (1, 1, (70_000).to_bytes(4, "little"))
    ]


def test_empty_store_has_no_documents_and_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(
        documents(spark, {}), str(tmp_path), tokenizer_file(BYTE_LEVEL), end_id=2
    )
    assert (
        store.get(1) is None
        and read_documents(store, documents(spark, {1: "a"})).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, {}), str(tmp_path), tokenizer_file(BYTE_LEVEL), end_id=2
        )
    assert Path(tmp_path, "store.json").exists()
