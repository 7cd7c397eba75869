"""Atomic merges into plain Parquet, for clusters without a transactional table format."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackloom.session import CONCURRENT_WRITERS_CONF, cached, default_options
from trackloom.sources.filesystem import FileSystem

KEEP_VERSIONS_SETTING = "spark.trackloom.keepVersions"

# Maps each partition value, as a string, to its data directories.
PartitionDirs = dict[str, list[str]]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _commit_prefix(version: int) -> str:
    return f"commit=v{version:010d}-"


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _select_partitions(
    partition_dirs: PartitionDirs, partitions: Collection[str]
) -> PartitionDirs:
    return {name: partition_dirs[name] for name in partitions if name in partition_dirs}


def _flatten_dirs(partition_dirs: PartitionDirs) -> set[str]:
    return {directory for dirs in partition_dirs.values() for directory in dirs}


def partition_name(value: Column) -> Column:
    """Return the partition name for a partition column ``value``, using Hive's default partition for nulls."""
    return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


class VersionedTable:
    """A Parquet table with atomic commits.

    A commit writes the affected partitions to a new directory, then a small manifest listing the directories of every
    partition. Other partitions are neither read nor rewritten, and a failed job leaves the last version intact.
    Concurrent writers are not supported.

    By default nothing is deleted: see :meth:`superseded_paths`. If ``spark.trackloom.keepVersions`` is set, a writer
    deletes the directories and manifests it created once they have been unreferenced for that many versions.

    Attributes:
        version: the number of commits so far.
        last_batch: the highest committed ``batch_id``, used to detect retried batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        subpartition_by: str | None = None,
    ) -> None:
        """``subpartition_by`` adds a second partition level. Each top-level partition is still replaced as a whole."""
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._layout = [column for column in (partition_by, subpartition_by) if column]
        self._files = FileSystem(spark)
        self.version = 0
        self.last_batch = -1
        self._folders: PartitionDirs = {}
        # Maps each path created by this writer to the last version that referenced it.
        self._own: dict[str, int] = {}
        if manifests := self._files.names_in(f"{path}/versions"):
            manifest = json.loads(
                self._files.read_text(f"{path}/versions/{manifests[-1]}")
            )
            self.version, self.last_batch, self._folders = (
                manifest[key] for key in ("version", "batch", "folders")
            )

    @property
    def partitions(self) -> list[str]:
        """The table's partition values, as sorted strings."""
        return sorted(self._folders)

    def partitions_with_layers(self, min_dirs: int) -> list[str]:
        """Return the partitions with at least ``min_dirs`` data directories."""
        return [name for name, dirs in self._folders.items() if len(dirs) >= min_dirs]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return df.agg(F.collect_set(partition_name(F.col(self.partition_by)))).first()[
            0
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later commits do not affect the result."""
        return self.read_staged(
            self._folders
            if partitions is None
            else _select_partitions(self._folders, partitions)
        )

    def stage(self, df: DataFrame) -> PartitionDirs:
        """Write ``df`` without committing it, and return the staged directory for each partition."""
        commit_name = _commit_prefix(self.version + 1) + uuid.uuid4().hex
        commit_path = f"{self.path}/data/{commit_name}"
        with default_options(df.sparkSession, CONCURRENT_WRITERS_CONF):
            df.to(self.schema).write.parquet(commit_path, partitionBy=self._layout)
        staged_dirs = {"": [commit_name]}
        if self.partition_by:
            staged_dirs = {
                name.partition("=")[2]: [f"{commit_name}/{name}"]
                for name in self._files.names_in(commit_path)
            }
        self._own |= {
            f"data/{directory}": self.version
            for directory in (commit_name, *_flatten_dirs(staged_dirs))
        }
        return staged_dirs

    def read_staged(self, partition_dirs: PartitionDirs) -> DataFrame:
        """Read the rows that :meth:`stage` wrote to ``partition_dirs``."""
        if not partition_dirs:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(
            *(
                f"{self.path}/data/{directory}"
                for directory in _flatten_dirs(partition_dirs)
            )
        ).select(self.schema.names)

    def adopt(self, staged_dirs: PartitionDirs, partitions: Collection[str]) -> None:
        """Commit the given partitions from ``staged_dirs``, dropping any of them that were not staged."""
        self._commit(
            _select_partitions(self._folders, self._folders.keys() - set(partitions))
            | _select_partitions(staged_dirs, partitions)
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int = -1,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``. New partitions may also be added."""
        retained_dirs = (
            {}
            if partitions is None
            else _select_partitions(
                self._folders, self._folders.keys() - set(partitions)
            )
        )
        staged_dirs = self.stage(df)
        if conflicts := retained_dirs.keys() & staged_dirs.keys():
            raise ValueError(
                f"rows fall into partitions that are not being replaced: {sorted(conflicts)}"
            )
        self._commit(retained_dirs | staged_dirs, batch_id)

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        """Append ``df`` as a new directory for each affected partition, without reading or rewriting existing data."""
        updated_dirs = {
            name: [*self._folders.get(name, []), *dirs]
            for name, dirs in self.stage(df).items()
        }
        self._commit(self._folders | updated_dirs, batch_id)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int = -1,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite partitions with ``merge_fn(existing rows, updates_df)``, at most once per ``batch_id``.

        ``partitions`` defaults to the partitions present in ``updates_df``.
        """
        if self.has_batch(batch_id):
            return
        if not self.partition_by:
            self.replace(merge_fn(self.read(), updates_df), batch_id=batch_id)
        elif partitions is None:
            with cached(updates_df):
                self.merge(
                    updates_df, merge_fn, batch_id, self.partitions_of(updates_df)
                )
        elif partitions:
            merged_df = merge_fn(self.read(partitions), updates_df)
            self.replace(
                merged_df.hint("rebalance", self.partition_by), partitions, batch_id
            )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df``, matching rows on non-null ``keys``. A key must not move between partitions."""
        self.merge(
            updates_df,
            lambda target_df, source_df: target_df.join(
                source_df, list(keys), "left_anti"
            ).unionByName(source_df),
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch ``batch_id`` has already been committed."""
        return 0 <= batch_id <= self.last_batch

    def mark_batch(self, batch_id: int) -> None:
        """Mark the micro-batch ``batch_id`` as committed without changing any data."""
        self._commit(self._folders, batch_id)

    def superseded_paths(self) -> list[str]:
        """List the directories and manifests not referenced by the current version, for a retention job to delete."""
        data_dir = f"{self.path}/data"
        versions_dir = f"{self.path}/versions"
        active_commits = {
            directory.partition("/")[0] for directory in _flatten_dirs(self._folders)
        }
        # Exclude directories for the next version, which may still be being written.
        finished_commits = [
            commit
            for commit in self._files.names_in(data_dir)
            if commit < _commit_prefix(self.version + 1)
        ]
        unused_dirs = set(finished_commits) - active_commits
        if self.partition_by:
            existing_dirs = {
                f"{commit}/{name}"
                for commit in active_commits
                for name in self._files.names_in(f"{data_dir}/{commit}")
            }
            unused_dirs |= existing_dirs - _flatten_dirs(self._folders)
        manifests = [
            name
            for name in self._files.names_in(versions_dir)
            if name < _manifest_name(self.version)
        ]
        return [
            *(f"{data_dir}/{directory}" for directory in sorted(unused_dirs)),
            *(f"{versions_dir}/{name}" for name in manifests),
        ]

    def _commit(self, partition_dirs: PartitionDirs, batch_id: int = -1) -> None:
        version = self.version + 1
        last_batch = max(self.last_batch, batch_id)
        manifest = json.dumps(
            {"version": version, "batch": last_batch, "folders": partition_dirs}
        )
        self._files.create_text(
            f"{self.path}/versions/{_manifest_name(version)}", manifest
        )
        self.version, self.last_batch, self._folders = (
            version,
            last_batch,
            partition_dirs,
        )
        self._own[f"versions/{_manifest_name(version)}"] = version
        self._expire_own()

    def _expire_own(self) -> None:
        if not (
            versions_to_keep := int(self.spark.conf.get(KEEP_VERSIONS_SETTING, "0"))
        ):
            self._own.clear()
            return
        active_paths = {
            f"data/{path}"
            for directory in _flatten_dirs(self._folders)
            for path in (directory, directory.partition("/")[0])
        }
        self._own |= dict.fromkeys(active_paths & self._own.keys(), self.version)
        for expired_path in [
            path
            for path, last_used in self._own.items()
            if last_used <= self.version - max(versions_to_keep, 1)
        ]:
            self._files.remove_own(f"{self.path}/{expired_path}")
            del self._own[expired_path]
