"""Test radix deduplication against an in-memory group-by on the full text."""

from __future__ import annotations

from tests.builders import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_checked_ids,
    edge_case_documents,
)
from tests.model.dataset import group_by
from trackloom.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    without_white_space,
)


def expected(texts: dict, normalize=lambda text: text):
    for group in group_by(
        texts, lambda doc_id: normalize(texts[doc_id] or "")
    ).values():
        keep_id = min(group, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        yield from (
            (doc_id, keep_id, len(group), doc_id == keep_id) for doc_id in group
        )


def test_handles_texts_ending_or_differing_at_radix_digit_boundaries(spark, many_tasks):
    lengths = [
        boundary + offset for boundary in (128, 128 + 1024) for offset in (-2, -1, 0, 1)
    ]
    variants = [
        "a" * length + suffix
        for length in lengths
        for suffix in ("", "b", "\0", "é", "è", " \n")
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *variants[::3],
                *(" ".join(text) for text in variants[::5]),
                *["hot copy"] * 300,
            ]
        )
    )
    result_df = exact_duplicates(documents(spark, texts), without_white_space)
    assert_rows(
        result_df, expected(texts, lambda text: b"".join(text.encode().split()))
    )


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    expected_rows = list(expected(EDGE_CASE_TEXTS))
    assert_rows(exact_duplicates(docs), expected_rows)
    short_docs = docs.filter("doc_id NOT IN (4, 5) OR doc_id IS NULL")
    assert collect_checked_ids(drop_exact_duplicates(short_docs), docs) == [
        -(2**63),
        1,
        3,
        6,
        8,
        2**63 - 1,
    ]


def test_handles_empty_input(spark):
    assert exact_duplicates(documents(spark, {})).isEmpty()
