"""On-disk storage for a tokenized corpus, with constant-time lookup by document.

A store is a folder containing:

``shard-N.bin``
    Raw little-endian unsigned token ids. Read in order of ``N``, the shards contain all documents sorted by ascending
    ``doc_id``, each followed by the end-of-document token.
``index-N.mph``
    One partition of a minimal perfect hash index that maps document keys to shard, offset and length.
``catalog``
    Document keys and locations in Parquet, used to list the contents of the store.
``store.json``
    Metadata: the token id width, the number of index partitions and the length of each shard. Written last.

Each shard and index partition is written by a single task. Only counts and shard lengths are collected to the driver.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackloom.llm.arrays import lengths_to_offsets
from trackloom.llm.corpus import or_empty
from trackloom.llm.encoding import TextEncoder, select_id_dtype
from trackloom.llm.perfect_hash import PerfectHashTable, find_in_file
from trackloom.llm.storage import create_output_folder
from trackloom.llm.tasks import map_batches, map_rows
from trackloom.sources.task_files import create_file, open_file

# Location of a document. The offset is measured in tokens from the start of its shard.
_LOCATION_DTYPE = np.dtype([("shard", "<u4"), ("n_tokens", "<u4"), ("offset", "<u8")])
_CATALOG_SCHEMA = "doc_id long, copy int, shard long, n_tokens long, offset long"
_KEYS_PER_INDEX_PART = 250_000
_IDS_PER_READ_GROUP = 1 << 16


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


def _index_path(folder: str, part: int) -> str:
    return f"{folder}/index-{part:07d}.mph"


def _with_index_part(df: DataFrame, index_parts: int) -> DataFrame:
    key = F.concat_ws("#", "doc_id", "copy").cast("binary")
    return df.withColumns({"key": key, "part": F.crc32(key) % index_parts})


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. :meth:`get` reads individual documents without a Spark session."""

    folder: str
    id_bytes: int
    end_id: int
    index_parts: int
    shard_tokens: list[int]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        with open_file(f"{folder}/store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including ``end_id``, or None if it is not in the store."""
        key = f"{doc_id}#{copy}".encode()
        with open_file(
            _index_path(self.folder, zlib.crc32(key) % self.index_parts)
        ) as index_file:
            location = find_in_file(index_file, key, _LOCATION_DTYPE)
        if location is None:
            return None
        with open_file(_shard_path(self.folder, int(location["shard"]))) as shard_file:
            return _read_ids(
                shard_file,
                self.id_bytes,
                int(location["offset"]),
                int(location["n_tokens"]),
            )


def _read_ids(
    shard_file: pa.NativeFile, id_bytes: int, offset: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        shard_file.read_at(count * id_bytes, offset * id_bytes), f"<u{id_bytes}", count
    )


def _write_shard(
    folder: str,
    tokenizer_json: str,
    id_type: np.dtype,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = TextEncoder(Tokenizer.from_str(tokenizer_json), id_type)
    end_bytes = np.array(end_id, id_type).tobytes()
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with create_file(_shard_path(folder, shard)) as file:
        for batch in chain([first_batch], batches):
            payloads = [
                ids + end_bytes for ids in encoder.encode(batch["text"].to_pylist())
            ]
            file.write(b"".join(payloads))
            offsets = tokens_written + lengths_to_offsets(
                [len(payload) // id_type.itemsize for payload in payloads]
            )
            tokens_written = offsets[-1]
            locations = {
                "shard": np.full(len(payloads), shard),
                "n_tokens": np.diff(offsets),
                "offset": offsets[:-1],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "copy": batch["copy"], **locations}
            )


def _partition_into_shards(texts: DataFrame, shard_text_bytes: int) -> DataFrame:
    """Range-partition and sort texts by ``doc_id``, numbering rows that share an id in ``copy``.

    Each partition becomes one shard, and the partition count is rounded up to a multiple of the core count.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    text_bytes = texts.select(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    partitioned = texts.repartitionByRange(
        cores * math.ceil(text_bytes / shard_text_bytes / cores), "doc_id"
    )
    copy_index = (
        F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))) - 1
    )
    return partitioned.withColumn("copy", copy_index).sortWithinPartitions(
        "doc_id", F.desc("text")
    )


def _write_index(catalog: DataFrame, folder: str, index_parts: int) -> None:
    def write_part(part: pa.Table, entries: pa.Table) -> pa.Table:
        locations = np.rec.fromarrays(
            [entries[name].to_numpy() for name in _LOCATION_DTYPE.names],
            _LOCATION_DTYPE,
        )
        with create_file(_index_path(folder, part["part"][0].as_py())) as file:
            file.write(
                PerfectHashTable.build(
                    entries["key"].to_pylist(), np.asarray(locations)
                ).to_bytes()
            )
        return part

    parts = catalog.sparkSession.range(index_parts).toDF("part").groupBy("part")
    entries = _with_index_part(catalog, index_parts).groupBy("part")
    parts.cogroup(entries).applyInArrow(write_part, "part long").write.format(
        "noop"
    ).mode("append").save()


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_text_bytes: int = 128 << 20,
) -> TokenStore:
    """Tokenize each ``text`` with a ``tokenizers`` file and write the token ids and their index to a new ``folder``.

    ``end_id`` is appended to each document; no other special tokens are added. Each shard covers about
    ``shard_text_bytes`` of input text. Token ids are stored in two bytes if they all fit, and in four otherwise.

    Null text is treated as empty and stored as just ``end_id``. Rows with a duplicate ``doc_id``, such as repeated
    epochs in a data mix, are all stored, with ``copy`` numbered from 0 in descending text order. Rows with a null
    ``doc_id`` cannot be indexed and are dropped. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    id_type = select_id_dtype(Tokenizer.from_str(tokenizer_json), end_id)
    folder = create_output_folder(spark, folder)
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), or_empty("text").alias("text")
    )
    write_shard = partial(_write_shard, folder, tokenizer_json, id_type, end_id)
    map_batches(
        _partition_into_shards(texts, shard_text_bytes), write_shard, _CATALOG_SCHEMA
    ).write.parquet(f"{folder}/catalog")

    catalog = _read_catalog(spark, folder)
    shard_stats = (
        catalog.groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("keys"))
        .collect()
    )
    tokens_by_shard = {row.shard: row.tokens for row in shard_stats}
    index_parts = max(
        1,
        len(shard_stats),
        math.ceil(sum(row["keys"] for row in shard_stats) / _KEYS_PER_INDEX_PART),
    )
    _write_index(catalog, folder, index_parts)

    shard_tokens = [
        tokens_by_shard.get(shard, 0)
        for shard in range(max(tokens_by_shard, default=-1) + 1)
    ]
    store = TokenStore(folder, id_type.itemsize, end_id, index_parts, shard_tokens)
    with create_file(f"{folder}/store.json") as file:
        file.write(
            json.dumps(
                {
                    name: value
                    for name, value in asdict(store).items()
                    if name != "folder"
                }
            ).encode()
        )
    return store


def _read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CATALOG_SCHEMA).parquet(f"{folder}/catalog")


def read_stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Return the ``(doc_id, copy)`` key of every document in the store."""
    return _read_catalog(spark, store.folder).select("doc_id", "copy")


def _look_up_locations(store: TokenStore, keys: DataFrame) -> DataFrame:
    shard_starts = lengths_to_offsets(store.shard_tokens)

    def look_up_in_part(part_keys: pa.Table) -> pa.Table:
        with open_file(
            _index_path(store.folder, part_keys["part"][0].as_py())
        ) as index_file:
            is_present, matches = PerfectHashTable.from_bytes(
                index_file.read(), _LOCATION_DTYPE
            ).find(part_keys["key"].to_pylist())
        locations = {
            name: matches[name].astype(np.int64) for name in _LOCATION_DTYPE.names
        }
        matched_keys = {
            name: part_keys[name].filter(is_present) for name in ("doc_id", "copy")
        }
        return pa.table(
            {
                **matched_keys,
                **locations,
                "start": shard_starts[locations["shard"]] + locations["offset"],
            }
        )

    keys_by_part = _with_index_part(keys, store.index_parts).groupBy("part")
    return keys_by_part.applyInArrow(look_up_in_part, f"{_CATALOG_SCHEMA}, start long")


def read_documents(
    store: TokenStore, keys: DataFrame, copy: Column | None = None
) -> DataFrame:
    """Return ``(doc_id, copy, start, n_tokens, ids, file)`` for each distinct key in ``keys`` found in the store.

    ``keys`` must have a ``doc_id`` column, and ``copy`` selects which copy to read (the first by default). ``start``
    is the document's global token offset in the store, and ``ids`` holds its token ids as little-endian 32-bit
    integers. Keys are shuffled by index partition for the lookup, then by shard and offset range for the read.
    """

    def read_partition(locations: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_locations in groupby(locations, itemgetter(2)):
            path = _shard_path(store.folder, shard)
            with open_file(path) as file:
                for doc_id, copy_index, _, n_tokens, offset, start in shard_locations:
                    ids = _read_ids(file, store.id_bytes, offset, n_tokens)
                    yield doc_id, copy_index, start, n_tokens, ids.astype(
                        "<u4"
                    ).tobytes(), path

    copy = F.lit(0) if copy is None else copy.cast("int")
    lookup_keys = (
        keys.select(F.col("doc_id").cast("long"), copy.alias("copy"))
        .dropna()
        .distinct()
    )
    locations = _look_up_locations(store, lookup_keys).repartition(
        "shard", F.floor(F.col("offset") / _IDS_PER_READ_GROUP)
    )
    schema = "doc_id long, copy int, start long, n_tokens long, ids binary, file string"
    return map_rows(
        locations.sortWithinPartitions("shard", "offset"), read_partition, schema
    )
