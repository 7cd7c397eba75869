"""Exact set similarity join that uses prefix filtering to avoid an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.operators.joins import salted_join
from trackloom.session import materialize


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _meets_threshold(
    numerator_col: str, denominator_col: str, threshold: Fraction
) -> Column:
    return (
        F.col(numerator_col) * threshold.denominator
        >= F.col(denominator_col) * threshold.numerator
    )


def _prefix_elements(distinct_sets: DataFrame, min_overlap: Fraction) -> DataFrame:
    """Explode each set's shortest prefix that must intersect any set containing a ``min_overlap`` fraction of it."""
    size = F.array_size("elements")
    max_missing = F.floor(
        size
        * (min_overlap.denominator - min_overlap.numerator)
        / min_overlap.denominator
    ).cast("int")
    return distinct_sets.select(
        "shape",
        size.alias("size"),
        F.explode(F.slice("elements", 1, max_missing + 1)).alias("element"),
    )


def _find_candidate_pairs(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs of sets that pass the prefix and size filters, including self-pairs."""
    larger = _suffix_columns(_prefix_elements(distinct_sets, threshold), "a")
    smaller = _suffix_columns(
        _prefix_elements(distinct_sets, 2 * threshold / (1 + threshold)), "b"
    )
    is_ordered = F.struct("size_b", "shape_b") <= F.struct("size_a", "shape_a")
    return (
        salted_join(
            larger,
            smaller.withColumnRenamed("element_b", "element_a"),
            "element_a",
            salt_by="shape_a",
        )
        .filter(is_ordered & _meets_threshold("size_b", "size_a", threshold))
        .select("shape_a", "shape_b")
        .distinct()
    )


def find_similar_sets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``elements`` has one row per ``name`` and ``element``. The result has one row per pair, with ``name_a < name_b``,
    the number of ``shared`` elements and the ``similarity``.

    Identical sets are deduplicated by content hash (``shape``) and compared only once. Elements are sorted by
    ascending frequency, and two sets can only be similar if their prefixes overlap (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008), so frequent elements outside the prefixes generate no
    candidates. Joins are salted to spread frequent elements and sets across all tasks.
    """
    elements = materialize(elements)
    frequencies = elements.groupBy("element").agg(F.count("*").alias("frequency"))
    hashed_sets = materialize(
        salted_join(elements, frequencies, "element", salt_by="name")
        .groupBy("name")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "element")))[
                "element"
            ].alias("elements")
        )
        .withColumn("shape", F.sha2(F.to_json("elements"), 256))
    )
    distinct_sets = hashed_sets.select("shape", "elements").distinct()
    set_names = hashed_sets.select("name", "shape")
    similar_pairs = (
        _find_candidate_pairs(distinct_sets, threshold)
        .join(_suffix_columns(distinct_sets, "a"), "shape_a")
        .join(_suffix_columns(distinct_sets, "b"), "shape_b")
        .select(
            "shape_a",
            "shape_b",
            F.array_size(F.array_intersect("elements_a", "elements_b")).alias("shared"),
            F.array_size(F.array_union("elements_a", "elements_b")).alias("either"),
        )
        .filter(_meets_threshold("shared", "either", threshold))
    )
    pairs_with_name_a = materialize(
        salted_join(
            _suffix_columns(set_names, "a"), similar_pairs, "shape_a", salt_by="name_a"
        )
    )
    return (
        salted_join(
            pairs_with_name_a,
            _suffix_columns(set_names, "b"),
            "shape_b",
            salt_by="name_a",
        )
        .filter(
            (F.col("shape_a") != F.col("shape_b")) | (F.col("name_a") < F.col("name_b"))
        )
        .select(
            F.least("name_a", "name_b").alias("name_a"),
            F.greatest("name_a", "name_b").alias("name_b"),
            "shared",
            (F.col("shared") / F.col("either")).alias("similarity"),
        )
    )
