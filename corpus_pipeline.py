"""Convert raw documents to training tokens: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage reads the previous stage's full output from Parquet, so losing an executor recomputes at most part of
one stage. Every stage except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackloom.llm.corpus import read_table
from trackloom.llm.decontamination import drop_contaminated
from trackloom.llm.jobs import (
    MAX_EPOCHS,
    SOURCE_WEIGHTS,
    store_and_verify,
    train_toxicity_model,
)
from trackloom.llm.mixing import cyclic_weights, mix_sources
from trackloom.llm.near_dedup import drop_near_duplicates
from trackloom.llm.toxicity import drop_toxic
from trackloom.session import build_session, new_temp_path
from trackloom.sources.filesystem import FileSystem


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``.

    Each row is scored on its own text regardless of id, with null treated as empty. Without labels, all rows are kept.
    """
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (similarity >= 0.8 on five-word shingles).

    Documents with no words are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least 80% of the five-word shingles of any benchmark item in ``sf_dir``.

    Documents with no words are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3 for up to three epochs, using the input word count as the budget.

    A document appears once per epoch that samples it, and each source's last copy is truncated to fit the budget.
    Null is treated as its own source. Documents with no words or a null id are dropped, and rows with the same id
    count as one document.
    """
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row as token ids, then read back and return ``(doc_id, start, n_tokens, ids_crc32, copy, file)``.

    Rows with the same id are stored as copies, null text is stored as just the EOS token, and null ids are skipped.
    """
    return store_and_verify(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's result.

    Each stage is checkpointed under its name in ``output``, alongside the token store. ``output`` defaults to a new
    directory in ``spark.checkpoint.dir``. Pass the ``output`` of an interrupted run to skip its completed stages.
    """
    output = output or new_temp_path(spark, "corpus")
    fs = FileSystem(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not fs.exists(path):
            attempt = len(fs.names_in(output))
            if stage is write_tokens:
                stage = partial(write_tokens, output=f"{output}/tokens-{attempt}")
            stage(spark, docs, sf_dir).write.parquet(f"{path}-unfinished-{attempt}")
            fs.publish(f"{path}-unfinished-{attempt}", path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="the folder for the result of each stage and for the token store"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir, options.output).show(
        truncate=False
    )
