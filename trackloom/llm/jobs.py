"""Jobs that run each operator on a full table in a data directory, using the project's standard settings.

Run a job with ``python -m trackloom.llm.jobs NAME DATA_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.jobs import discover_jobs, main
from trackloom.llm.corpus import deduplicate_by_id, or_empty, read_table, tokenizer_file
from trackloom.llm.decontamination import find_contamination
from trackloom.llm.exact_dedup import exact_duplicates, without_white_space
from trackloom.llm.html_extraction import extract_main_text
from trackloom.llm.line_dedup import dedup_lines
from trackloom.llm.mixing import cyclic_weights, plan_mix
from trackloom.llm.near_dedup import near_duplicates
from trackloom.llm.token_counts import with_token_counts
from trackloom.llm.token_store import (
    read_documents,
    read_stored_keys,
    write_token_store,
)
from trackloom.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity, with_toxicity
from trackloom.llm.window_classifier import WindowClassifier
from trackloom.session import new_temp_path

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
END_ID = 2


def _is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for evaluating the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> WindowClassifier:
    """Train the toxicity classifier, excluding the holdout set."""
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def store_and_verify(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as byte-level BPE token ids, then read each back through the index and compute its checksum."""
    spark = docs.sparkSession
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    store = write_token_store(
        docs, output or new_temp_path(spark, "tokens"), tokenizer_path, end_id=END_ID
    )
    stored_docs = read_documents(store, read_stored_keys(spark, store), F.col("copy"))
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy", "file"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a corpus-sized mix, cycling source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 4-word shingles and a similarity threshold of 0.8."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's unigram token count under the SentencePiece vocabulary, and its size in bytes."""
    tokenizer_path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    with_counts = with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return with_counts.select(
        "doc_id",
        "n_tokens",
        F.octet_length(or_empty("text")).cast("long").alias("n_bytes"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the SHA-256 of its normalized text."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.sha2(without_white_space(or_empty("text")), 256).alias("text_sha256")
    return exact_duplicates(docs, without_white_space).join(
        deduplicate_by_id(docs).select("doc_id", digest), "doc_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with the fraction of each item that is matched."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token ids, then read it back and return each document's location, length and checksum."""
    return store_and_verify(
        read_table(spark, data_dir, "documents"), output, tokenizer_dir
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing its site's template."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


if __name__ == "__main__":
    main(jobs=discover_jobs([sys.modules[__name__]]))
