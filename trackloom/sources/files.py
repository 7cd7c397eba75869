"""File-based streaming sources that read directories as topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.sources.filesystem import FileSystem


def file_stream(
    spark: SparkSession, path: str, file_format: str, schema: str, **options: str
) -> DataFrame:
    """Stream existing and new files under the directory ``path``, or the single file at ``path``."""
    if FileSystem(spark).is_file(path):
        # The file source rejects a plain file path, but accepts a glob that matches only that file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return spark.readStream.load(
        path, file_format, schema, recursiveFileLookup="true", **options
    )


def line_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream text files as one message per line. Messages have no ID; ``arrived_at`` is the file modification time."""
    return file_stream(spark, path, "text", "value string", **options).select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
