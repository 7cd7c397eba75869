"""Test count-only Viterbi against the SentencePiece and Hugging Face unigram tokenizers."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.builders import assert_rows
from tests.conftest import stored_folder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edge_case_documents
from trackloom.llm.corpus import tokenizer_file
from trackloom.llm.jobs import token_counts
from trackloom.llm.token_counts import UnigramCounter, with_token_counts

# Appending this protobuf message to a serialized model sets its trainer_spec.model_type to UNIGRAM.
AS_UNIGRAM = b"\x12\x02\x18\x01"


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def count_by_library(model_file):
    processor = SentencePieceProcessor(model_file)
    normal_piece_ids = [
        piece_id
        for piece_id in range(3, len(processor))
        if not processor.is_byte(piece_id)
    ]
    model = build_reference_model(
        {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_piece_ids
        },
        True,
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -4.0]),
        min_size=1,
    ),
    st.lists(st.text("aabb é🙂", max_size=24), max_size=4),
    st.booleans(),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    model = build_reference_model(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count_all(texts)
    assert counts.tolist() == [len(model.tokenize(text)) for text in texts]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert (
        UnigramCounter(scores, False).count("abcd")
        == len(build_reference_model(scores, False).tokenize("abcd"))
        == 3
    )


def test_counts_match_sentencepiece_in_unigram_mode(spark, model_file):
    processor = SentencePieceProcessor(
        model_proto=Path(model_file).read_bytes() + AS_UNIGRAM
    )
    texts = [
        "Tokenization isn't hard.",
        "größer\nals 漢字 🙂𓀀",
        "<s> <0x41> </s>",
        "a▁b",
        "\t",
        " x",
        "1234567",
    ]
    counts_df = with_token_counts(documents(spark, enumerate(texts)), model_file)
    assert_rows(
        counts_df.select("text", "n_tokens"),
        [(text, len(processor.encode(text))) for text in texts],
    )


def test_counts_match_reference_for_stored_documents(spark, count_by_library):
    data_dir = stored_folder("sf0.001")
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected_rows = [
        (
            row["doc_id"],
            count_by_library(row["text"]),
            len((row["text"] or "").encode()),
        )
        for row in rows
    ]
    assert_rows(token_counts(spark, data_dir), expected_rows)


def test_handles_edge_case_rows(spark, model_file, count_by_library):
    counts_df = with_token_counts(edge_case_documents(spark), model_file).select(
        "doc_id", "n_tokens"
    )
    assert_rows(
        counts_df,
        [(doc_id, count_by_library(text)) for doc_id, text, _ in EDGE_CASE_ROWS],
    )


def test_handles_empty_input(spark, model_file):
    assert with_token_counts(documents(spark, {}), model_file).collect() == []
