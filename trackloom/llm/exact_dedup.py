"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each pass splits every group by its next chunk of bytes (the radix digit). A
document in a singleton group is unique and is not read again; a group whose texts are exhausted contains exact
duplicates. Raw bytes are compared directly, so hash collisions cannot cause false matches.

The digit width grows 8x per pass: the first digit is short because it is shuffled for every document, yet 1 MB
duplicates still need only six passes. Groups are counted with partial aggregation and joined with salting, so no
single task receives an entire group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.corpus import (
    WHITE_SPACE,
    deduplicate_by_id,
    or_empty,
    exclude_documents,
)
from trackloom.llm.storage import Materializer, scratch_tables
from trackloom.operators.joins import salted_join
from trackloom.session import materialize, materialize_with_metric

_FIRST_DIGIT_BYTES = 128
_DIGIT_GROWTH = 8
_LARGEST_DIGIT_BYTES = 4 << 20


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace, so texts that differ only in whitespace compare equal."""
    return F.regexp_replace(text, f"{WHITE_SPACE}+", "")


def _identity(text: Column) -> Column:
    return text


def _refine_groups_by_digit(
    unresolved: DataFrame, content: Column, offset: int, width: int
) -> DataFrame:
    """Split groups by the ``width`` bytes at ``offset`` and return the members of non-singleton groups.

    Each group is identified by ``keep_id``, the document to retain. ``ended`` is true when the digit is shorter
    than ``width``, meaning the content is exhausted.
    """
    group_key = F.struct(
        "keep_id", F.substring(content, offset + 1, width).alias("digit")
    )
    digits = materialize(
        unresolved.select(
            "doc_id", F.length("text").alias("length"), group_key.alias("branch")
        )
    )
    groups = digits.groupBy("branch").agg(
        F.min(F.struct(-F.col("length"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    return salted_join(
        digits, groups.filter(F.col("group_size") > 1), "branch", salt_by="doc_id"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.length("branch.digit") < width).alias("ended"),
    )


def _iter_resolved_groups(
    texts: DataFrame, content: Column, materializer: Materializer
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass with the members of groups confirmed to have identical ``content``."""
    unresolved = texts.withColumn("keep_id", F.lit(0))
    offset, width = 0, _FIRST_DIGIT_BYTES
    while True:
        refined = _refine_groups_by_digit(unresolved, content, offset, width)
        grouped, unresolved_count = materialize_with_metric(
            refined, F.count_if(~F.col("ended"))
        )
        yield grouped.filter("ended")
        if not unresolved_count:
            return
        members = grouped.filter(~F.col("ended")).select("doc_id", "keep_id")
        unresolved = materializer(unresolved.drop("keep_id").join(members, "doc_id"))
        offset = offset + width
        width = min(width * _DIGIT_GROWTH, _LARGEST_DIGIT_BYTES)


def exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = _identity
) -> DataFrame:
    """Group documents by normalized text and return ``(doc_id, keep_id, group_size, kept)`` for each document.

    Each group retains the document whose original text has the most code points, breaking ties by lowest id. Null
    text is treated as empty, and empty texts are duplicates of each other. Null and duplicate ids are handled by
    :func:`~trackloom.llm.corpus.deduplicate_by_id`. Other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(docs).select("doc_id", or_empty("text").alias("text"))
    with scratch_tables(docs.sparkSession, "exact-dedup") as materializer:
        duplicates = reduce(
            DataFrame.union,
            _iter_resolved_groups(
                texts, normalize(F.col("text")).cast("binary"), materializer
            ),
        )
    keep_id = F.coalesce("keep_id", "doc_id")
    return texts.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = _identity
) -> DataFrame:
    """Return the documents retained by :func:`exact_duplicates`, with all their columns."""
    return exclude_documents(
        docs, exact_duplicates(docs, normalize).filter(~F.col("kept"))
    )
