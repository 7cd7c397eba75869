"""Tests for the GRU toxicity classifier: gradients, sliding windows and held-out accuracy."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import stored_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_checked_ids,
    edge_case_documents,
    table,
)
from trackloom.llm import toxicity
from trackloom.llm.gru import Network
from trackloom.llm.jobs import train_toxicity_model, toxicity_scores
from trackloom.llm.toxicity import drop_toxic, train_toxicity, with_toxicity
from trackloom.llm.window_classifier import TrainingConfig

# Both vocabularies are synthetic.
HARMLESS_WORDS = [
    prefix + suffix
    for prefix in "ba de fi go hu ka le mi".split()
    for suffix in "nol pra ser tev vom".split()
]
INSULTS = [f"zorgl{suffix}" for suffix in ("e", "ing", "ish", "er", "y", "ax")]


def generate_text(seed: int, word_count: int, *extra_words: str) -> str:
    rng = Random(seed)
    words = rng.choices(HARMLESS_WORDS, k=word_count)
    for word in extra_words:
        words.insert(rng.randrange(word_count), word)
    return " ".join(words)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int64())


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        n: generate_text(n, 20 + n % 90, *[INSULTS[n // 4 % 6]] * (n % 4 == 0))
        for n in range(400)
    }
    label_rows = [
        *((n, int(n % 4 == 0)) for n in texts),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (400, 0),
    ]
    config = TrainingConfig(window_words=32, stride_words=24)
    return train_toxicity(
        documents(spark, texts | {400: None}),
        labels(spark, label_rows),
        training=config,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.6, weights.shape) for weights in Network.random(3, 2, rng))
    )
    inputs = rng.normal(size=(5, 3, 4))
    targets = np.array([1.0, 0, 0, 1])
    sequence_mask = np.arange(5)[:, None] < [5, 1, 3, 4]

    def compute_loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * targets) * network.logits(inputs, sequence_mask)
        ).mean()

    weight_grads, input_grads = network.gradients(inputs, sequence_mask, targets)
    for values, gradient in zip([*network, inputs], [*weight_grads, input_grads]):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_detects_single_toxic_word_anywhere_in_long_text(model):
    words = generate_text(1, 20_000).split()
    positions = [0, 23, 24, 31, 32, 10_000, 19_999, 20_000]
    scores = model.scores(
        [
            " ".join(words),
            *(" ".join([*words[:pos], "zorgle", *words[pos:]]) for pos in positions),
        ]
    )
    assert scores[0] < 0.3 and scores[1:].min() > 0.7


def test_character_features_generalize_to_unseen_spellings(model):
    assert (
        model.scores(
            [
                generate_text(2, 50, word)
                for word in ("zorgloid", "“ZORGLES!”", "megazorgling")
            ]
        ).min()
        > 0.7
    )


def test_batch_scores_match_individual_scores(model):
    texts = ["", generate_text(3, 70, "zorgly"), "?!", generate_text(4, 5)]
    assert model.scores(texts) == pytest.approx(
        [model.scores([text])[0] for text in texts], abs=1e-5
    )


def test_scores_and_filters_edge_case_documents(spark, model):
    docs_df = edge_case_documents(spark)
    scores = with_toxicity(docs_df, model).select("doc_id", "score").collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == pytest.approx(dict(scores)[2]) == dict(scores)[3]
    with_insults_df = docs_df.replace("one", "you zorgler").replace(
        EDGE_CASE_ROWS[0][1], "zorgle"
    )
    assert collect_checked_ids(drop_toxic(with_insults_df, model), docs_df) == [
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        8,
        8,
        2**63 - 1,
    ]


@pytest.mark.parametrize("texts", [{}, {1: "a"}])
def test_scores_default_to_half_when_a_class_is_missing(spark, texts):
    docs_df = documents(spark, texts)
    untrained_model = train_toxicity(docs_df, labels(spark, [(1, 1)]))
    assert with_toxicity(docs_df, untrained_model).select("score").collect() == [
        (0.5,)
    ] * len(texts)


def test_training_sample_is_bounded_and_excludes_held_out_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda toxic, clean, _: (toxic, clean))
    docs_df = documents(spark, {n: f"{n:04d}" for n in range(300)})
    labels_df = labels(spark, [(n, n % 2) for n in range(300)])
    assert list(map(len, train_toxicity(docs_df, labels_df, max_examples=40))) == [
        10,
        30,
    ]
    assert list(
        map(
            len, train_toxicity(docs_df, labels_df, max_examples=40, max_characters=160)
        )
    ) == [10, 20]
    training_ids = sorted(
        int(text)
        for texts in train_toxicity_model(docs_df, labels_df)
        for text in texts
    )
    assert training_ids == [
        n for n in range(300) if zlib.crc32(str(n).encode()) % 3 != 1
    ]


def test_recall_and_precision_on_held_out_documents(spark):
    folder = stored_folder("sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }
    held_out = [
        row
        for row in toxicity_scores(spark, folder).collect()
        if row.held_out and row.doc_id in labels_by_id
    ]
    true_positives = sum(row.predicted and labels_by_id[row.doc_id] for row in held_out)
    assert true_positives >= 0.85 * sum(labels_by_id[row.doc_id] for row in held_out)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out)
