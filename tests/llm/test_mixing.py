"""Test source mixing against a reference implementation of weighted budget allocation."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, cycle
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_checked_ids,
    edge_case_documents,
    prose,
)
from trackloom.llm.mixing import cyclic_weights, mix_sources, plan_mix
from trackloom.llm.prefix_sums import with_prefix_sums

SOURCES = ["", "B", "a", "hot", "～", "🙂", None]


def word_count(text: str | None) -> int:
    return len((text or "").encode().split())


def allocate_budget(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at three epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        allocations = {
            source: (budget - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if allocations[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return allocations | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    sources = rng.choices(SOURCES[1:], [1, 8, 100, 20, 2, 15], k=600)
    return [
        (-1, " ", ""),
        *((n, prose(n, rng.randrange(60)), source) for n, source in enumerate(sources)),
    ]


def test_prefix_sums_span_range_partitions(spark, many_tasks):
    values = Random(2).choices(range(9), k=500)
    df = spark.createDataFrame(list(enumerate(values))[::-1], "place int, value long")
    prefix_sums = (
        with_prefix_sums(df, ["place"], {"before": "value"}).orderBy("place").collect()
    )
    assert [row.before for row in prefix_sums] == [0, *accumulate(values)][:-1]


def test_each_source_gets_its_capped_allocation(spark, rows, many_tasks):
    docs = documents(spark, rows)
    weights = cyclic_weights(docs, (1, 2, 3))
    plan = sorted(plan_mix(docs, weights).collect())
    sizes = {
        source: sum(
            word_count(text) for _, text, doc_source in rows if doc_source == source
        )
        for source in SOURCES
    }
    targets = allocate_budget(
        sizes, dict(zip(SOURCES, cycle((1, 2, 3)))), sum(sizes.values())
    )
    assert 1 < sum(targets[source] == 3 * sizes[source] for source in SOURCES) < 6
    assert [row[:4] for row in plan] == [
        (n, word_count(t), sizes[s], pytest.approx(targets[s])) for n, t, s in rows
    ]
    for source in SOURCES[1:]:
        source_rows = [row for row in plan if row.source == source and row.size]
        epochs = [row.taken / row.size for row in source_rows]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], abs=0.5
        )
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(num_epochs % 1 > 0 for num_epochs in epochs) <= 1
        )
    assert sorted(plan_mix(docs.repartition(3), weights).collect()) == plan
    assert sorted(plan_mix(docs, weights, seed=1).collect()) != plan


def test_mix_meets_budget_with_at_most_one_truncated_copy_per_source(spark, rows):
    docs = documents(spark, rows).selectExpr(
        "*", "CAST(length(text) AS bigint) AS n_chars"
    )
    weight_rows = [("a", 1), ("a", 3), (None, 1), ("B", 0), ("unseen", 9)]
    weights = spark.createDataFrame(weight_rows, "source string, weight int")
    mixed_rows = mix_sources(docs, weights, budget=2000).collect()
    words_by_source = Counter()
    texts = {doc_id: text for doc_id, text, _ in rows}
    for row in mixed_rows:
        words_by_source[row.source] += word_count(row.text)
        assert f"{texts[row.doc_id]} ".startswith(
            f"{row.text} "
        ) and row.n_chars == len(row.text)
    assert words_by_source == {"a": 1500, None: 500}
    assert sum(row.text != texts[row.doc_id] for row in mixed_rows) <= 2


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    weights = cyclic_weights(docs, (1,))
    plan = plan_mix(docs, weights, budget=10**9, max_epochs=2).collect()
    sizes = {doc_id: word_count(text) for doc_id, text in EDGE_CASE_TEXTS.items()}
    expected_rows = [(n, sizes[n], 2 * sizes[n]) for n in sorted(sizes)]
    assert sorted((row.doc_id, row.size, row.taken) for row in plan) == expected_rows
    mixed_df = mix_sources(docs, weights, budget=10**9, max_epochs=2)
    assert collect_checked_ids(mixed_df, docs) == sorted(
        2 * [doc_id for doc_id in sizes if sizes[doc_id]]
    )


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_corpus_without_words_gets_zero_allocation(spark, texts):
    docs = documents(spark, texts)
    assert plan_mix(docs, cyclic_weights(docs, (1, 2))).collect() == [
        (doc_id, 0, 0, 0.0, 0, None) for doc_id in texts
    ]
