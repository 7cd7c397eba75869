"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so the search uses containment: the fraction
of the item's shingles that occur in the document. An item's signature consists of its smallest shingle hashes, and
the fraction of them found in a document estimates containment regardless of document length.

Items are partitioned by size, in powers of two. Each partition's signature length slightly exceeds the number of
missing shingles allowed for its largest item. A document that contains an item therefore always matches its
signature, and the index holds only a fraction of the benchmark. Candidates are then verified on the exact shingles.

Only built-in Spark functions are used. As long as the index and the candidate ids are small enough to broadcast,
only candidate documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.corpus import deduplicate_by_id, or_empty, exclude_documents
from trackloom.operators.joins import Lookup
from trackloom.session import materialize, materialize_with_metric

# Signature matches guaranteed for even the weakest true match, so one common phrase does not produce a candidate.
_MIN_SIGNATURE_MATCHES = 2


def _tokenize_words(text: Column) -> Column:
    """Extract lowercase alphanumeric words, so that matching ignores case, punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0).alias(
        "words"
    )


def _shingles(width: int, at_least: int = 0) -> Column:
    """Build ``width``-word shingles from ``words``, adding shorter trailing ones if needed to return ``at_least``."""
    words = F.col("words")
    count = F.greatest(F.size(words) - width + 1, F.lit(at_least))

    def build_shingle(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(width))
        )

    return F.when(
        count > 0, F.transform(F.sequence(F.lit(0), count - 1), build_shingle)
    ).otherwise(F.array())


def _document_shingles(widths: Sequence[int]) -> Column:
    return F.concat(*(_shingles(width) for width in widths))


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    """Return how many of an item's ``size`` shingles can be missing while still meeting the containment threshold."""
    tolerance = 1 - threshold
    return F.floor(size.cast("long") * tolerance.numerator / tolerance.denominator)


def _shingle_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return distinct items that have words, with a surrogate key ``item`` and their ``width``-word ``shingles``."""
    items = (
        benchmark.select("item_id", _tokenize_words(or_empty("text")))
        .distinct()
        .filter(F.size("words") > 0)
    )
    return items.select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        F.least(F.size("words"), F.lit(shingle_words)).alias("width"),
        F.array_distinct(_shingles(shingle_words, at_least=1)).alias("shingles"),
    )


def _build_signature_index(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index ``(hash, item, needed)``, where a candidate must match ``needed`` signature hashes."""
    size = F.size("shingles")
    size_upper_bound = F.pow(F.lit(2), F.ceil(F.log2(size)))
    length = F.least(
        size,
        _max_missing_shingles(size_upper_bound, threshold) + _MIN_SIGNATURE_MATCHES,
    ).cast("int")
    hashes = F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    min_matches = length - _max_missing_shingles(size, threshold)
    return items.select(
        "item",
        min_matches.alias("needed"),
        F.slice(hashes, 1, length).alias("signature"),
    ).select(F.explode("signature").alias("hash"), "item", "needed")


def _find_candidates(
    texts: DataFrame, index: Lookup, widths: Sequence[int]
) -> DataFrame:
    """Return ``(doc_id, item)`` pairs where the document matches the required number of the item's signature hashes."""
    shingles = texts.select("doc_id", _tokenize_words(F.col("text"))).select(
        "doc_id", F.explode(_document_shingles(widths)).alias("shingle")
    )
    hashes = shingles.select("doc_id", F.xxhash64("shingle").alias("hash"))
    matches = index.join(hashes, ["hash"], salt_by="doc_id", read_once=True)
    match_counts = matches.groupBy("doc_id", "item", "needed").agg(
        F.count_distinct("hash").alias("matched")
    )
    return match_counts.filter(F.col("matched") >= F.col("needed")).select(
        "doc_id", "item"
    )


def _count_shared_shingles(
    texts: DataFrame, items: Lookup, candidates: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count the shingles shared by each candidate pair. Each document is shingled once for all its candidate items."""
    item_shingles = items.join(candidates, ["item"], salt_by="doc_id").select(
        "doc_id",
        "item",
        "item_id",
        F.size("shingles").alias("item_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    candidate_docs = Lookup(candidates.select("doc_id").distinct()).among(texts)
    candidate_docs = candidate_docs.join(
        item_shingles.groupBy("doc_id").agg(F.collect_set("shingle").alias("sought")),
        "doc_id",
    )
    matches = candidate_docs.select(
        "doc_id", "sought", _tokenize_words(F.col("text"))
    ).select(
        "doc_id",
        F.explode(F.array_intersect(_document_shingles(widths), "sought")).alias(
            "shingle"
        ),
    )
    per_candidate = item_shingles.join(matches, ["doc_id", "shingle"]).groupBy(
        "doc_id", "item", "item_id", "item_shingles"
    )
    return per_candidate.agg(F.count("*").alias("shared_shingles"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``(doc_id, item_id, item_shingles, shared_shingles, containment)`` for every item found in a document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are alphanumeric sequences, compared in lowercase.
    A document contains an item if at least a ``threshold`` fraction of the item's distinct ``shingle_words``-word
    shingles occur anywhere in it. An item with fewer words must occur in full. There are no false negatives.

    Null texts and texts without words never match. Items are deduplicated by id and words; otherwise ``item_id`` is
    only a label, and may be null. Null and duplicate document ids are handled by
    :func:`~trackloom.llm.corpus.deduplicate_by_id`. Other columns are ignored, and empty input produces no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    min_containment = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_id(docs).select("doc_id", or_empty("text").alias("text"))
    items, item_widths = materialize_with_metric(
        _shingle_benchmark_items(benchmark, shingle_words), F.collect_set("width")
    )
    widths = sorted(item_widths or [shingle_words])
    candidates = materialize(
        _find_candidates(
            texts, Lookup(_build_signature_index(items, min_containment)), widths
        )
    )
    size = F.col("item_shingles").cast("long")
    shared_count = F.col("shared_shingles")
    return (
        _count_shared_shingles(texts, Lookup(items), candidates, widths)
        .filter(size - shared_count <= _max_missing_shingles(size, min_containment))
        .select(
            "doc_id",
            "item_id",
            size.alias("item_shingles"),
            shared_count,
            (shared_count / size).alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(
        docs,
        find_contamination(
            docs, benchmark, shingle_words=shingle_words, threshold=threshold
        ),
    )
