"""A text classifier that runs a recurrent network over overlapping windows of words.

Each word is represented both as a whole word and as character n-grams, which cover out-of-vocabulary and misspelled
words. Each representation contributes a learned embedding and an evidence score, which measures how confidently the
word, or its most predictive n-gram, indicates the positive class in the training data. The evidence scores make it
possible to train on only a few hundred labels.

A text's score is the maximum over its windows, so a single passage is detected regardless of text length. Labels are
per text, and training backpropagates through the same highest-scoring window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from trackloom.llm.gru import Adam, Network, sigmoid
from trackloom.llm.signatures import hashed_word_shingles, superminhash
from trackloom.llm.word_features import (
    UNKNOWN_ROW,
    EncodedTexts,
    batch_texts,
    document_frequencies,
    build_vocabulary,
)

_WINDOW_BATCH_SIZE = 256
# Evidence is the lower bound of a Wilson confidence interval with this z-score, scaled to at most _EVIDENCE_SCALE.
_WILSON_Z_SCORE = 2.0
_EVIDENCE_SCALE = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters."""

    window_words: int = 128
    stride_words: int = 96
    vocabulary_size: int = 1 << 18
    embedding_size: int = 4
    hidden_size: int = 8
    steps: int = 400
    positives_per_step: int = 8
    negatives_per_step: int = 24
    learning_rate: float = 0.03
    embedding_rate: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words < self.window_words:
            raise ValueError(
                "windows must overlap: the stride must be positive and shorter than a window"
            )


def _build_network_input(
    vectors: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mask = windows > 0
    mask[0] = True
    return vectors.take(windows, axis=0).mT, mask


@dataclass(frozen=True)
class WindowClassifier:
    """A trained classifier. It is picklable and takes under 10 MB regardless of the training data."""

    training: TrainingConfig
    network: Network
    vocabulary: np.ndarray
    embeddings: np.ndarray
    evidence: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the maximum positive-class probability over the windows of each text."""
        encoded = EncodedTexts.of(texts, self.vocabulary)
        windows, bounds = encoded.windows(
            self.training.window_words, self.training.stride_words
        )
        logits = self._logits(self._word_vectors(encoded), windows)
        return sigmoid(np.maximum.reduceat(logits, bounds[:-1]).astype(np.float64))

    def _word_vectors(self, encoded: EncodedTexts) -> np.ndarray:
        word_rows = encoded.word_rows
        gram_rows = encoded.gram_rows
        gram_starts = encoded.gram_bounds[:-1]
        features = [
            self.embeddings.take(word_rows, axis=0),
            np.add.reduceat(self.embeddings.take(gram_rows, axis=0), gram_starts)
            / np.diff(encoded.gram_bounds)[:, None],
            self.evidence[word_rows],
            np.maximum.reduceat(self.evidence[gram_rows], gram_starts),
        ]
        return np.column_stack(features).astype(np.float32)

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows,
            range(_WINDOW_BATCH_SIZE, windows.shape[1], _WINDOW_BATCH_SIZE),
            axis=1,
        )
        return np.concatenate(
            [
                self.network.logits(*_build_network_input(vectors, batch))
                for batch in batches
            ]
        )

    def highest_windows(
        self, encoded: EncodedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word ids, input vectors and mask of each text's highest-scoring window."""
        vectors = self._word_vectors(encoded)
        windows, bounds = encoded.windows(
            self.training.window_words, self.training.stride_words
        )
        logits = self._logits(vectors, windows)
        top_windows = windows[
            :, [start + logits[start:end].argmax() for start, end in pairwise(bounds)]
        ]
        return top_windows, *_build_network_input(vectors, top_windows)

    def move_embeddings(
        self,
        encoded: EncodedTexts,
        windows: np.ndarray,
        input_grads: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Take a gradient step on the embeddings of the words in ``windows`` and of their n-grams."""
        dim = self.training.embedding_size
        word_ids, inverse = np.unique(windows, return_inverse=True)
        word_grads = np.column_stack(
            [
                np.bincount(inverse.ravel(), input_grads[:, feature].ravel())
                for feature in range(2 * dim)
            ]
        )
        gram_rows, gram_counts = encoded.grams_of(word_ids)
        rows = np.concatenate([encoded.word_rows[word_ids], gram_rows])
        gram_grads = np.repeat(
            word_grads[:, dim:] / gram_counts[:, None], gram_counts, axis=0
        )
        for column, gradient in zip(
            self.embeddings.T, np.vstack([word_grads[:, :dim], gram_grads]).T
        ):
            np.subtract.at(column, rows, (learning_rate * gradient).astype(np.float32))
        self.embeddings[UNKNOWN_ROW] = 0


def _inverse_duplication_weights(texts: Sequence[str]) -> np.ndarray:
    """Compute sample weights so that each cluster of near-duplicate texts has a total weight of about 1."""
    slot_weights = []
    shingle_batches = (
        [hashed_word_shingles(text, 3) for text in batch]
        for batch in batch_texts(texts)
    )
    for slot_values in np.concatenate(
        [superminhash(shingle_sets, slots=8) for shingle_sets in shingle_batches]
    ).T:
        _, inverse, counts = np.unique(
            slot_values, return_inverse=True, return_counts=True
        )
        slot_weights.append(1 / counts[inverse])
    return np.median(slot_weights, axis=0)


def _compute_feature_evidence(
    pos_counts: np.ndarray, neg_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each feature by how far the Wilson lower bound of its positive rate exceeds the base rate."""
    pos_counts = np.maximum(pos_counts, 0)
    neg_counts = np.maximum(neg_counts, 0)
    total = pos_counts + neg_counts
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * np.sqrt(
        pos_counts * neg_counts / np.maximum(total, 1) + z_squared / 4
    )
    lower_bound = (pos_counts + z_squared / 2 - margin) / (total + z_squared)
    return np.maximum(lower_bound - base_rate, 0) * (_EVIDENCE_SCALE / (1 - base_rate))


def _init_classifier(
    vocabulary: np.ndarray, training: TrainingConfig, rng: np.random.Generator
) -> WindowClassifier:
    embeddings = np.zeros((len(vocabulary), training.embedding_size), np.float32)
    network = Network.random(2 * training.embedding_size + 2, training.hidden_size, rng)
    return WindowClassifier(
        training, network, vocabulary, embeddings, np.zeros(len(vocabulary), np.float32)
    )


def fit(
    positives: Sequence[str],
    negatives: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> WindowClassifier:
    """Train a classifier. If either class has no examples, training is skipped and every text scores 0.5."""
    rng = np.random.default_rng(training.seed)
    vocabulary = build_vocabulary(positives, training.vocabulary_size)
    model = _init_classifier(vocabulary, training, rng)
    if not positives or not negatives:
        model.network.output_weights[:] = 0
        return model

    classes = (positives, negatives)
    batch_sizes = (training.positives_per_step, training.negatives_per_step)
    weights = [_inverse_duplication_weights(texts) for texts in classes]
    pos_counts, neg_counts = (
        document_frequencies(texts, text_weights, vocabulary)
        for texts, text_weights in zip(classes, weights)
    )
    base_rate = float(weights[0].sum() / (weights[0].sum() + weights[1].sum()))
    # Use leave-one-out evidence to avoid target leakage, so training texts are scored like unseen texts.
    leave_one_out_models = [
        replace(
            model,
            evidence=_compute_feature_evidence(pos_counts - 1, neg_counts, base_rate),
        ),
        replace(
            model,
            evidence=_compute_feature_evidence(pos_counts, neg_counts - 1, base_rate),
        ),
    ]

    def sample_batch(
        texts: Sequence[str], batch_size: int, text_weights: np.ndarray
    ) -> EncodedTexts:
        indices = rng.choice(
            len(texts), batch_size, p=text_weights / text_weights.sum()
        )
        return EncodedTexts.of([texts[i] for i in indices], vocabulary)

    labels = np.repeat(np.float32([1, 0]), batch_sizes)
    optimizer = Adam(model.network)
    for lr_scale in np.linspace(1, 0, training.steps, endpoint=False).tolist():
        batches = list(map(sample_batch, classes, batch_sizes, weights))
        windows, inputs, masks = zip(
            *map(WindowClassifier.highest_windows, leave_one_out_models, batches)
        )
        param_grads, input_grads = model.network.gradients(
            np.dstack(inputs), np.hstack(masks), labels
        )
        optimizer.update(param_grads, lr_scale * training.learning_rate)
        for class_batch in zip(
            batches, windows, np.dsplit(input_grads, batch_sizes[:1])
        ):
            model.move_embeddings(*class_batch, lr_scale * training.embedding_rate)
    return replace(
        model, evidence=_compute_feature_evidence(pos_counts, neg_counts, base_rate)
    )
