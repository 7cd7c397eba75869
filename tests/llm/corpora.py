"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = [
    *"id size score kept keep_id root keys words lines count row rank copy start weight target host".split(),
    *(
        "cut_after",
        "_salt",
        "_range",
        "Taken",
        "n_tokens",
        "component_id",
        "item_id",
        "odd.name",
    ),
]


def prose(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(3)}"
    return " ".join(words)


VERY_LONG_TEXT = prose(0, 150_000)

# Covers nulls in every column, empty and very long texts, a tie, a duplicate row and an id with conflicting texts.
EDGE_CASE_ROWS = [
    (None, prose(1, 30), "a"),
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "b"),
    (4, VERY_LONG_TEXT, "b"),
    (5, VERY_LONG_TEXT + " end", None),
    (6, prose(2, 30), "a"),
    (6, prose(2, 30), "a"),
    (7, prose(2, 30), "a"),
    (8, "a lesser text", "a"),
    (8, "b Ünï🙂 \0 text here", "b"),
    (-(2**63), "one", ""),
    (2**63 - 1, "ONE", ""),
]

# Expected text for each non-null id after deduplicating EDGE_CASE_ROWS by id.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a documents DataFrame from an id-to-text mapping or ``(doc_id, text[, source])`` tuples."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(*(F.lit("extra").alias(name) for name in CLASHING_COLUMNS), "*")


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


def collect_checked_ids(result_df: DataFrame, input_df: DataFrame) -> list[int | None]:
    """Assert that a filter preserved the input schema and extra column values, then return its sorted ids."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CLASHING_COLUMNS
        if name in result_df.columns
    )
    return sorted(
        (row.doc_id for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )


def connected_components(sets: Mapping, threshold: Fraction = Fraction(4, 5)) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    components = {key: {key} for key in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if (
            overlap
            and components[left] is not components[right]
            and overlap >= threshold * len(sets[left] | sets[right])
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {key: min(component) for key, component in components.items()}
