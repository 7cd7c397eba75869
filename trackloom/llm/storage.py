"""Operator output folders and temporary tables scoped to a single operator run."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from trackloom.session import default_options, scratch_folder
from trackloom.sources.filesystem import FileSystem

# Results written to shared storage are never recomputed, so their shuffle files can be deleted to free disk space.
_EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage as Parquet and reads it back.

    Unlike a checkpoint, Parquet supports column pruning, so later steps can skip large text columns. Tables are
    written to a temporary folder that is deleted when the context exits.
    """
    with scratch_folder(spark, purpose) as folder, default_options(
        spark, _EAGER_SHUFFLE_CLEANUP
    ):
        paths = (f"{folder}/{index}" for index in count())

        def store(df: DataFrame) -> DataFrame:
            path = next(paths)
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    fs = FileSystem(spark)
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    return fs.address_of(folder)
