"""Executor-side file I/O for any file system that PyArrow supports."""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    # Hadoop uses the s3a:// scheme for S3, while PyArrow expects s3://.
    return fs.FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompression."""
    filesystem, resolved_path = _locate(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so failed or retried tasks never expose partial output."""
    filesystem, resolved_path = _locate(path)
    parent_dir = resolved_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)
