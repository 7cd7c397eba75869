"""Remove exact and near-duplicate lines across a corpus.

Identical lines are deduplicated first, using partial aggregation before the shuffle. The distinct lines get MinHash
signatures over character shingles. LSH banding produces candidate pairs, which are verified by exact Jaccard
similarity and clustered with union-find. Each connected component retains its earliest line in the corpus.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.arrays import matrix_to_list_array
from trackloom.llm.banding import Banding, find_candidate_pairs
from trackloom.llm.corpus import NOT_WHITE_SPACE, deduplicate_by_id
from trackloom.llm.signatures import band_keys, character_minhash, character_shingles
from trackloom.llm.storage import scratch_tables
from trackloom.llm.tasks import with_text_metric
from trackloom.llm.tiles import Jaccard
from trackloom.llm.verification import find_verified_roots
from trackloom.session import materialize

# False negative rate: 2 in 10,000 pairs at a similarity of 0.8, and 7 in 1,000,000 at 0.85.
LINE_BANDING = Banding(bands=16, rows=4)


def _split_lines() -> Column:
    return F.split("text", "\n")


def _has_content(line: Column) -> Column:
    return line.rlike(NOT_WHITE_SPACE)


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with a generated ``id`` and the position of its ``first`` occurrence."""
    lines = docs.select(
        "doc_id", F.posexplode(_split_lines()).alias("line_number", "text")
    )
    grouped = lines.filter(_has_content(F.col("text"))).groupBy("text")
    return grouped.agg(
        F.min(F.struct("doc_id", "line_number")).alias("first")
    ).withColumns(
        {"id": F.monotonically_increasing_id(), "size": F.octet_length("text")}
    )


def _compute_line_band_keys(
    shingle_chars: int, banding: Banding, lines: list[str]
) -> pa.Array:
    return matrix_to_list_array(
        band_keys(character_minhash(lines, shingle_chars, banding.slots), banding.bands)
    )


def _select_retained_lines(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Select the earliest line of each connected component and collect the line numbers per document."""
    with_roots = lines.select("id", "first").join(
        roots.withColumnRenamed("node", "id"), "id", "left"
    )
    first_occurrences = with_roots.groupBy(F.coalesce("root", "id")).agg(
        F.min("first").alias("first")
    )
    return first_occurrences.groupBy("first.doc_id").agg(
        F.collect_list("first.line_number").alias("surviving")
    )


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    lines = F.col("lines")
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(~_has_content(line), index))
    )
    retained_indices = F.sort_array(
        F.concat(blank_indices, F.coalesce("surviving", F.array()))
    )
    return (
        docs.join(retained_lines, "doc_id", "left")
        .select("doc_id", _split_lines().alias("lines"), "surviving")
        .select("doc_id", "lines", retained_indices.alias("staying"))
        .select(
            "doc_id",
            F.array_join(
                F.transform("staying", lambda index: lines[index]), "\n"
            ).alias("text"),
            F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(F.array_size(lines) - F.array_size("staying"), F.lit(0)).alias(
                "n_removed"
            ),
        )
    )


def dedup_lines(
    docs: DataFrame,
    *,
    shingle_chars: int = 8,
    threshold: float = 0.8,
    banding: Banding = LINE_BANDING,
) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_removed)`` for every document, with duplicates of earlier lines removed.

    Text is split on line feeds. Each line is represented by its set of ``shingle_chars``-character shingles, after
    normalizing case and whitespace; a shorter line is a single shingle. Two lines match, even within one document,
    if their Jaccard similarity is at least ``threshold``. In each connected component of matches, the line with the
    lowest ``doc_id`` and line number is retained unchanged.

    Blank lines are always retained. Null text remains null and has zero lines, and a document with all its lines
    removed is returned with empty text. Null and duplicate ids are handled by
    :func:`~trackloom.llm.corpus.deduplicate_by_id`. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_chars < 1:
        raise ValueError("a shingle needs at least one character")
    jaccard = Jaccard.of(partial(character_shingles, width=shingle_chars), threshold)
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    with scratch_tables(docs.sparkSession, "line-dedup") as materializer:
        lines = materializer(_distinct_lines(docs))
        banded = with_text_metric(
            lines,
            "keys",
            "array<long>",
            lambda: partial(_compute_line_band_keys, shingle_chars, banding),
        )
        candidate_pairs = materialize(
            find_candidate_pairs(banded, lines.count() * banding.bands)
        )
        roots = find_verified_roots(
            lines.select("id", "text", "size"), candidate_pairs, jaccard, materializer
        )
        return _rebuild_documents(
            docs, materialize(_select_retained_lines(lines, roots))
        )
