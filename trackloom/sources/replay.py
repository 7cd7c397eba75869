"""Replay stored tables as streams to run streaming jobs on historical data."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackloom.functions.times import epoch_ms
from trackloom.sources.files import file_stream
from trackloom.sources.filesystem import FileSystem
from trackloom.sources.outputs import write_partitioned
from trackloom.sources.tables import (
    MESSAGE_SCHEMA,
    Tables,
    split_count,
    repartition_if_needed,
)

SEGMENT_SETTING = "spark.trackloom.segmentBytes"
DEFAULT_SEGMENT_BYTES = 128 << 30
MIN_SEGMENTS = 3


def segment_count(tables: Tables) -> int:
    """Return the number of input topic segments needed to keep each within ``spark.trackloom.segmentBytes``."""
    max_bytes = int(tables.spark.conf.get(SEGMENT_SETTING, str(DEFAULT_SEGMENT_BYTES)))
    return max(
        MIN_SEGMENTS,
        math.ceil(
            FileSystem(tables.spark).size_of(tables.path("raw_events")) / max_bytes
        ),
    )


def _segment_index(
    timestamp_ms: Column, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` at or before ``timestamp_ms``."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    upper_index = _segment_index(timestamp_ms, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(timestamp_ms >= boundaries[mid], upper_index).otherwise(
        _segment_index(timestamp_ms, boundaries[:mid], offset)
    )


def compute_segment_boundaries(messages: DataFrame, segments: int) -> list[int]:
    """Return arrival times, in epoch milliseconds, that split ``messages`` into roughly equal ``segments``."""
    if segments < 2:
        return []
    quantiles = [index / segments for index in range(1, segments)]
    return (
        messages.agg(
            F.percentile_approx(F.unix_millis("arrived_at"), quantiles, 30 * segments)
        ).first()[0]
        or []
    )


class Replay:
    """Replays stored topics in arrival order, one segment at a time.

    All tables share the same segment boundaries, so their streams advance together and rows with the same arrival
    time stay in one segment. Each table is copied once into ``<output>/replay``; a later replay with the same
    ``output`` reuses that copy and resumes where this one stopped. A segment is released by renaming its directory,
    so the file system must support atomic renames, as it must for streaming checkpoints.
    """

    def __init__(
        self,
        topics: Mapping[str, DataFrame],
        boundaries: Iterable[int],
        output: str,
        arrival_column: str = "arrived_at",
    ) -> None:
        """``topics`` must have ``arrival_column`` and are released in order; ``boundaries`` are epoch milliseconds."""
        self.topics = dict(topics)
        self._arrival = arrival_column
        self._spark = next(iter(self.topics.values())).sparkSession
        self._files = FileSystem(self._spark)
        self._folder = f"{output}/replay"
        boundaries_path = f"{self._folder}/cuts.json"
        if not self._files.exists(boundaries_path):
            boundaries = sorted(set(boundaries))
            self._copy(boundaries)
            self._files.create_text(boundaries_path, json.dumps(boundaries))
        self._cuts = json.loads(self._files.read_text(boundaries_path))

    @classmethod
    def of(
        cls,
        tables: Tables,
        output: str,
        segments: int | None = None,
        *,
        feeds: Sequence[str] = (),
        at: Sequence[datetime] = (),
    ) -> Replay:
        """Create a replay of the input topic and ``feeds`` in even ``segments``, with extra boundaries from ``at``."""
        boundaries = [
            *compute_segment_boundaries(
                tables.read("raw_events"), segments or segment_count(tables)
            ),
            *map(epoch_ms, at),
        ]
        topics = {name: tables.read(name) for name in feeds}
        return cls(
            {**topics, "raw_events": tables.messages(parts=len(boundaries) + 1)},
            boundaries,
            output,
        )

    def _copy(self, boundaries: list[int]) -> None:
        segment = _segment_index(F.unix_millis(self._arrival), boundaries)
        for name, df in self.topics.items():
            write_partitioned(
                df.withColumn("segment", segment),
                f"{self._folder}/waiting/{name}",
                "segment",
            )
            self._files.make_folder(self.path(name))

    def path(self, name: str) -> str:
        """Return the directory that holds a topic's released segments."""
        return f"{self._folder}/released/{name}"

    def stream(self, name: str = "raw_events") -> DataFrame:
        """Return a topic as a streaming DataFrame with its source table's schema."""
        return file_stream(
            self._spark, self.path(name), "parquet", self.topics[name].schema.toDDL()
        )

    def _places(self, name: str, segment: int) -> tuple[str, str]:
        return (
            f"{self._folder}/waiting/{name}/segment={segment}",
            f"{self.path(name)}/{segment:06d}",
        )

    def rewind(self) -> None:
        """Reset all released segments to pending so another job can replay them. No query may be reading them."""
        for segment in range(len(self._cuts) + 1):
            for name in self.topics:
                pending_path, released_path = self._places(name, segment)
                if self._files.exists(released_path):
                    self._files.publish(released_path, pending_path)

    def release(
        self, until: datetime | None = None, query: StreamingQuery | None = None
    ) -> None:
        """Release the segments before the boundary ``until`` (default: all), waiting for ``query`` to process each."""
        end = (
            len(self._cuts) + 1
            if until is None
            else self._cuts.index(epoch_ms(until)) + 1
        )
        for segment in range(end):
            for name in self.topics:
                pending_path, released_path = self._places(name, segment)
                if self._files.exists(pending_path):
                    self._files.publish(pending_path, released_path)
            if query is not None:
                query.processAllAvailable()

    def play(self, query: StreamingQuery, until: datetime | None = None) -> None:
        """Replay through the running ``query`` up to the boundary ``until``, or to the end, then stop the query."""
        try:
            self.release(until, query)
            query.processAllAvailable()
        finally:
            query.stop()


def replay_unordered(
    tables: Tables,
    output: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    segments: int | None = None,
) -> None:
    """Run an order-independent streaming job over the stored input topic, then stop it.

    A topic with at least one file per segment is streamed in place. Otherwise it is copied and split into segments.
    Batches with too few files to keep the cores busy are repartitioned.
    """
    topic_df = tables.read("raw_events")
    segments = segments or segment_count(tables)
    num_files = len(topic_df.inputFiles())
    if num_files < segments:
        replay = Replay.of(tables, output, segments)
        replay.play(start_query(replay.stream()))
        return
    options = {"maxFilesPerTrigger": str(num_files // segments)}
    messages = file_stream(
        tables.spark, tables.path("raw_events"), "parquet", MESSAGE_SCHEMA, **options
    )
    query = start_query(
        repartition_if_needed(messages, segments, max(num_files, split_count(topic_df)))
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
