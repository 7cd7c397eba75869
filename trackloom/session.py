"""Spark session configuration and shared storage for checkpoints and intermediate output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trackloom.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Lets a task hold sketches for a few thousand groups. By default it falls back to sort-based aggregation at 128.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"
}

# Lets a task write records and rejects concurrently. By default it sorts all rows first, which may spill to disk.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def build_session(
    app_name: str = "trackloom", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. The master and resources come from ``spark-submit`` or ``options``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        **CONCURRENT_WRITERS_CONF,
        # Recording a Python call site for every Column costs more than analysing the conversion expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(options or {})})
        .getOrCreate()
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark treats such a document as malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``options`` that the user has not already set.

    The changes are visible to other threads sharing the session, so use this only for performance settings.
    """
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, may go without the setting.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="trackloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path under the shared directory."""
    return f"{get_shared_dir(spark)}/trackloom/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    fs = FileSystem(spark)
    temp_dir = new_temp_path(spark, purpose)
    fs.make_folder(temp_dir)
    try:
        yield temp_dir
    finally:
        fs.remove_own(temp_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return the aggregate ``metric``, computed in the same pass."""
    observation = Observation()
    checkpointed = materialize(rows.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Blocks may be nested."""
    if rows.is_cached:
        yield rows
        return
    # Let AQE coalesce the cached plan. Otherwise a small result keeps all shuffle partitions, writing a file for each.
    with default_options(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
