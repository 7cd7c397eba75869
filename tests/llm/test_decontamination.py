"""Test the containment search against a brute-force comparison of every benchmark item and document."""

from __future__ import annotations

import re
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.builders import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    apply_random_edits,
    collect_checked_ids,
    edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)
from trackloom.llm.decontamination import drop_contaminated, find_contamination
from trackloom.operators.joins import BROADCAST_LIMIT_SETTING


def benchmark(spark, items):
    return with_clashing_columns(
        table(spark, items, number=pa.int64(), text=pa.string())
    ).selectExpr("* EXCEPT (item_id, number)", "number AS item_id")


def expected(texts: dict, items: list[tuple], threshold: Fraction = Fraction(4, 5)):
    padded = {
        doc_id: " ".join(["", *re.findall(r"\w+", (text or "").lower()), ""])
        for doc_id, text in texts.items()
    }
    for item_id, item in set(items):
        words = re.findall(r"\w+", (item or "").lower())
        shingles = {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for doc_id, text in padded.items():
            overlap = sum(f" {shingle} " in text for shingle in shingles)
            if shingles and overlap >= threshold * len(shingles):
                yield doc_id, item_id, len(shingles), overlap, overlap / len(shingles)


@pytest.mark.parametrize(
    ("threshold", "broadcast_limit"), [(Fraction(4, 5), 10**8), (Fraction(1, 2), 0)]
)
def test_find_contamination_matches_brute_force(
    spark, configure, threshold, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    items = list(
        enumerate(
            prose(size, size)
            for size in (2, 4, 5, 6, 9, 12, 13, 14, 20, 21, 24, 37, 54, 300)
        )
    )
    variants = [
        apply_random_edits(text, seed, seed % 4)
        for _, text in items
        for seed in range(12)
    ]
    variants += [
        " ".join(text.split()[:-num_dropped])
        for _, text in items
        for num_dropped in range(1, 12)
    ]
    variants += [text.upper().replace(" ", ",\n") for _, text in items] + [
        " | ".join(text for _, text in items)
    ]
    texts = {
        n: f"{prose(1000 + n, n * 7 % 300)} ({variant}) {prose(2000 + n, n % 50)}"
        for n, variant in enumerate(variants)
    }
    matches_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), threshold=float(threshold)
    )
    assert_rows(matches_df, expected(texts, items, threshold))
    assert not re.search(
        "Python|Arrow|Pandas",
        matches_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_edge_case_rows(spark):
    suffix = " ".join(VERY_LONG_TEXT.split()[-5:]) + " end"
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, suffix),
        (4, suffix),
        (4, "lesser text"),
        (None, prose(2, 20)),
    ]
    docs = edge_case_documents(spark)
    assert_rows(
        find_contamination(docs, benchmark(spark, items)),
        expected(EDGE_CASE_TEXTS, items),
    )
    assert collect_checked_ids(
        drop_contaminated(docs, benchmark(spark, items)), docs
    ) == sorted(EDGE_CASE_TEXTS.keys() - {5, 6, 7})


@pytest.mark.parametrize(("texts", "items"), [({}, [(1, "a")]), ({1: "a"}, [])])
def test_handles_empty_input(spark, texts, items):
    assert find_contamination(
        documents(spark, texts), benchmark(spark, items)
    ).isEmpty()
