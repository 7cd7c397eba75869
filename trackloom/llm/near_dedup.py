"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

Documents with identical shingle sets are first collapsed to one representative, so exact duplicates add no
comparisons. Only representatives that share a band with another are read a second time for verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from trackloom.llm.arrays import matrix_to_list_array
from trackloom.llm.banding import Banding, find_candidate_pairs
from trackloom.llm.corpus import deduplicate_by_id, or_empty, exclude_documents
from trackloom.llm.signatures import (
    band_keys,
    hashed_word_shingles,
    superminhash,
    word_shingles,
)
from trackloom.llm.storage import scratch_tables
from trackloom.llm.tasks import map_batches
from trackloom.llm.tiles import Jaccard
from trackloom.llm.verification import find_verified_roots
from trackloom.operators.joins import salted_join
from trackloom.session import materialize

# Misses about three pairs per million at similarity 0.8; about 1% of pairs become candidates at 0.2.
DOCUMENT_BANDING = Banding(bands=32, rows=5)

_SKETCH_SCHEMA = "id long, size long, set_digest binary, keys array<long>"


def _compute_sketches(
    shingle_words: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingle_sets = [
            hashed_word_shingles(text, shingle_words)
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "set_digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "keys": matrix_to_list_array(
                    band_keys(superminhash(shingle_sets, banding.slots), banding.bands)
                ),
            }
        )


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return ``(id, original)``, mapping each duplicate to the lowest id with the same shingle set."""
    digests = sketches.select("id", "set_digest")
    representatives = digests.groupBy("set_digest").agg(
        F.min("id").alias("original"), F.count("*").alias("holders")
    )
    duplicate_groups = salted_join(
        digests,
        representatives.filter(F.col("holders") > 1),
        "set_digest",
        salt_by="id",
    )
    return duplicate_groups.filter(F.col("id") != F.col("original")).select(
        "id", "original"
    )


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = DOCUMENT_BANDING,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every document.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased; a
    shorter document has a single shingle. Two documents are linked if their exact Jaccard similarity is at least
    ``threshold``. ``component_id`` is the lowest id in the connected component, and that document is marked ``kept``.
    For a threshold below 0.8, choose a ``banding`` based on its :meth:`~trackloom.llm.banding.Banding.recall`.

    Documents with null, empty or blank text have no shingles, match nothing and are kept. Null and duplicate ids are
    handled by :func:`~trackloom.llm.corpus.deduplicate_by_id`. Other columns are ignored, and empty input returns
    no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    jaccard = Jaccard.of(partial(word_shingles, width=shingle_words), threshold)
    texts = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long").alias("id"), or_empty("text").alias("text")
    )
    with scratch_tables(docs.sparkSession, "near-dedup") as store:
        sketches = store(
            map_batches(
                texts,
                partial(_compute_sketches, shingle_words, banding),
                _SKETCH_SCHEMA,
            )
        )
        sizes = sketches.select("id", "size")
        nonempty_sketches = sketches.filter(F.col("size") > 0)
        exact_duplicates = materialize(_find_identical_sets(nonempty_sketches))
        representatives = nonempty_sketches.join(exact_duplicates, "id", "left_anti")
        candidate_pairs = materialize(
            find_candidate_pairs(
                representatives, representatives.count() * banding.bands
            )
        )
        roots = find_verified_roots(
            texts.join(sizes, "id"), candidate_pairs, jaccard, store
        )

        representative_roots = roots.withColumnRenamed("node", "original")
        duplicate_roots = salted_join(
            exact_duplicates, representative_roots, "original", salt_by="id", how="left"
        )
        all_roots = duplicate_roots.select(
            "id", F.coalesce("root", "original").alias("root")
        ).union(roots)
        return materialize(
            sizes.join(all_roots, "id", "left").select(
                F.col("id").alias("doc_id"),
                F.col("size").alias("n_shingles"),
                F.coalesce("root", "id").alias("component_id"),
                F.isnull("root").alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = DOCUMENT_BANDING,
) -> DataFrame:
    """Keep one document per component found by :func:`near_duplicates`, preserving all columns."""
    components = near_duplicates(
        docs, shingle_words=shingle_words, threshold=threshold, banding=banding
    )
    return exclude_documents(docs, components.filter(~F.col("kept")))
