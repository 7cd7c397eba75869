"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop FileSystem API for small control files and directory listings."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def address_of(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in ``directory``, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        names = (
            [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def remove_own(self, path: str) -> None:
        """Recursively delete ``path``. Callers must only pass new paths that they created during this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def publish(self, staging_path: str, path: str) -> None:
        """Atomically rename a staged file or directory to ``path``. An existing destination is never overwritten."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._path(staging_path), hadoop_path
        ):
            raise FileExistsError(f"cannot publish {staging_path} as {path}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so that readers never see a partial write."""
        staging_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(staging_path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode("utf-8"))
        self.publish(staging_path, path)
