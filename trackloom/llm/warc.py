"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record is a row with a ``header`` (the raw version line and named fields) and a binary ``block``. Each file is
streamed one record at a time by a single task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.llm.storage import create_output_folder
from trackloom.llm.tasks import map_rows
from trackloom.sources.task_files import create_file, open_file

_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH = re.compile(
    r"^Content-Length:[ \t]*([0-9]{1,10})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 31
_READ_BYTES = 1 << 20


def digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_header_fields(header: str) -> list[tuple[str, str]]:
    """Parse the fields after the first line of a WARC or HTTP header, preserving order and duplicates."""
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", header).split("\n")[1:]
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def make_header(fields: Mapping[str, str | None], block: bytes) -> str:
    """Build a record header from the non-null ``fields`` and the ``Content-Length`` of ``block``."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in fields.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])


def header_field(name: str, header: Column | str = "header") -> Column:
    """Extract the value of the first field called ``name`` (case-insensitive), or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(header, rf"\n(?i)\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that an invalid length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _iter_records(
    stream: BinaryIO,
) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    is_resyncing = False
    while line := stream.readline(_READ_BYTES):
        if not _VERSION_LINE.fullmatch(line):
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield None, None, "bytes outside any record"
            continue
        lines = [line]
        while (line := stream.readline(_READ_BYTES)).strip():
            lines.append(line)
        header = b"".join(lines).decode(errors="replace").rstrip("\r\n")
        length_match = _CONTENT_LENGTH.search(header)
        if is_resyncing := length_match is None:
            yield header, None, "no content length"
        else:
            block = _read_block(stream, int(length_match[1]))
            yield header, block, (
                None if len(block) == int(length_match[1]) else "block cut off"
            )


def _read_files(paths: Iterator[tuple[str]]) -> Iterator[tuple]:
    for (path,) in paths:
        with io.BufferedReader(open_file(path), _READ_BYTES) as file:
            stream = (
                gzip.GzipFile(fileobj=file, mode="rb")
                if file.peek(2)[:2] == _GZIP_MAGIC
                else file
            )
            try:
                for record in _iter_records(stream):
                    yield path, *record
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield path, None, None, "damaged compression"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a WARC file, folder or glob, optionally gzipped, into one ``(file, header, block, problem)`` row per record.

    Corrupt input does not fail the job. It produces a row with the error in ``problem``, and reading resumes at the
    next record, or at the next file after a decompression error. Empty files and folders produce no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    return map_rows(
        files, _read_files, "file string, header string, block binary, problem string"
    )


def write_warc(
    records: DataFrame, folder: str, *, suffix: Column | None = None, level: int = 1
) -> DataFrame:
    """Write each row's ``header`` and ``block`` to WARC files in a new ``folder`` and return the record index.

    Each partition writes one file per value of ``suffix`` (``warc`` by default). Each record is compressed at ``level``
    as a separate gzip member, so it can be read independently. The index, ``(file, offset, length, header)``, holds
    the location of each record and is stored under ``_index``. Null blocks are treated as empty, and rows with a null
    header are skipped.
    """
    folder = create_output_folder(records.sparkSession, folder)

    def write_partition(
        rows: Iterator[tuple[str, str, bytes | None]],
    ) -> Iterator[tuple]:
        with ExitStack() as open_files:
            stem = f"{folder}/part-{TaskContext.get().partitionId():07d}"
            files = {}
            for file_suffix, header, block in rows:
                path = f"{stem}.{file_suffix}.gz"
                if path not in files:
                    files[path] = open_files.enter_context(create_file(path))
                record = b"\r\n\r\n".join([header.encode(), block or b"", b""])
                offset = files[path].tell()
                yield path, offset, files[path].write(
                    zlib.compress(record, level, _GZIP_WINDOW_BITS)
                ), header

    suffix_col = F.lit("warc") if suffix is None else suffix
    valid_records = records.filter(F.isnotnull("header")).select(
        suffix_col.alias("ending"), "header", "block"
    )
    schema = "file string, offset long, length long, header string"
    map_rows(valid_records, write_partition, schema).write.parquet(f"{folder}/_index")
    return records.sparkSession.read.schema(schema).parquet(
        f"{folder}/_index/*.parquet"
    )
