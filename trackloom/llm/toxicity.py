"""Toxicity scoring and filtering with a supervised recurrent classifier.

The classifier is trained on a bounded sample of the labelled documents, drawn with Spark. The full text of every
document is then scored in a single pass without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.llm.corpus import deduplicate_by_id, or_empty, unique_column_name
from trackloom.llm.tasks import with_text_metric
from trackloom.llm.window_classifier import TrainingConfig, WindowClassifier, fit
from trackloom.session import materialize

TOXICITY_THRESHOLD = 0.7

_TOXIC_SHARE_OF_SAMPLE = 4


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a stratified sample as ``(draw, toxic, text)``, taking the lowest ``doc_id`` hashes in each class."""
    texts = deduplicate_by_id(docs).select("doc_id", or_empty("text").alias("text"))
    labelled = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(texts, "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    max_toxic = max_examples // _TOXIC_SHARE_OF_SAMPLE
    toxic = labelled.filter("toxic").orderBy("draw").limit(max_toxic)
    non_toxic = (
        labelled.filter(~F.col("toxic")).orderBy("draw").limit(max_examples - max_toxic)
    )
    return materialize(
        texts.join(F.broadcast(toxic.union(non_toxic)), "doc_id").select(
            "draw", "toxic", "text"
        )
    )


def _collect_texts_within_budget(examples: DataFrame, max_characters: int) -> list[str]:
    """Collect texts in ``draw`` order, up to a total of ``max_characters``.

    Lengths are collected first, so only texts within the budget reach the driver.
    """
    eligible = examples.filter(F.length("text") <= max_characters)
    lengths = sorted(
        eligible.select("draw", F.length("text").alias("length")).collect()
    )
    count = bisect_right(
        list(accumulate(row.length for row in lengths)), max_characters
    )
    if not count:
        return []
    return (
        eligible.filter(F.col("draw") <= lengths[count - 1].draw)
        .toArrow()
        .sort_by("draw")["text"]
        .to_pylist()
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8_000,
    max_characters: int = 48_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> WindowClassifier:
    """Train a toxicity classifier on ``docs`` using ``labels`` (``doc_id``, ``toxic``).

    Training uses a sample of whole documents, limited to ``max_examples`` (up to a quarter of that for toxic ones)
    and to ``max_characters`` (half per class). The result is deterministic for the same inputs.

    Null labels and labels with no matching document are ignored. A document with multiple labels is toxic if any of
    them is true. Null text is treated as empty. If either class has no examples, every text scores 0.5.
    """
    examples = _sample_examples(docs, labels, max_examples)
    is_toxic = F.col("toxic")
    toxic, non_toxic = (
        _collect_texts_within_budget(examples.filter(class_filter), max_characters // 2)
        for class_filter in (is_toxic, ~is_toxic)
    )
    return fit(toxic, non_toxic, training)


def with_toxicity(
    docs: DataFrame, model: WindowClassifier, name: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as the column ``name``, replacing any existing column of that name.

    Each row is scored independently on its full ``text``, so null and duplicate ids have no effect. Null text is
    scored as an empty string, and empty input returns no rows.
    """
    return with_text_metric(
        docs, name, "double", lambda: lambda texts: pa.array(model.scores(texts))
    )


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    score_col = unique_column_name(docs, "score")
    return (
        with_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
