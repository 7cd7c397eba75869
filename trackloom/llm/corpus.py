"""Corpus table access, and the document and word conventions shared by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.operators.joins import Lookup

WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def or_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"{NOT_WHITE_SPACE}+")).cast("long")


def first_words(text: Column, max_words: Column) -> Column:
    """Truncate the text after its first ``max_words`` words."""
    words_with_leading_space = F.split(text, f"(?<={NOT_WHITE_SPACE})(?={WHITE_SPACE})")
    return F.array_join(F.slice(words_with_leading_space, 1, max_words.cast("int")), "")


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column, and update ``n_chars`` if present."""
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            text.eqNullSafe(F.col("text")), F.col("n_chars")
        ).otherwise(length)
    return docs.withColumns(updates)


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df``, backtick-quoted to allow special characters in their names."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output references documents by id.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept, and the other columns
    break ties. Only the ids are read and shuffled unless duplicates exist.
    """
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs_with_id
    row = F.struct("*")
    ranked = docs_with_id.select(
        "doc_id", row.alias("row"), F.struct("text", F.to_json(row)).alias("rank")
    )
    return (
        ranked.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and anti-join ``excluded_docs``. The join shuffles only if many ids are excluded."""
    excluded_ids = Lookup(excluded_docs.select("doc_id").distinct())
    return (
        deduplicate_by_id(docs)
        .join(excluded_ids.side, "doc_id", "left_anti")
        .select(*quoted_columns(docs))
    )
