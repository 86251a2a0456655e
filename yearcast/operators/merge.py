"""Merge of versioned records into a current-state table keyed by song.

The target is a folder of numbered segments.  A merge writes the incoming rows
as the next segment instead of rewriting the table, and reading keeps the
greatest ``updated_at`` per key over all segments in use with a grouped
``max_by`` (map-side first, so a hot key is reduced per task before the
shuffle).

A merge also takes in the newest segments wherever an older one is no larger
than all newer ones together.  The remaining segments thus about double in
size from one to the next: a table has few of them, each row is rewritten a
logarithmic number of times, and a small batch never rewrites a large table.
``_v00007`` holds merge 7 alone, ``_v00007_from00004`` merges 4 to 7.  Segments
that a larger one covers are no longer read; ``superseded`` lists them.

Because the newest version always wins and copies are identical, merging the
same rows again, in another order or split into other batches leaves the same
state, and an older version never replaces a newer one.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from yearcast.operators.curate import latest_versions
from yearcast.sources.schemas import SONG_POINTS

_SEGMENT = re.compile(r"^_v(\d+)(?:_from(\d+))?$")


@dataclass(frozen=True)
class Segment:
    """A completely written folder with the merges ``first`` to ``last``."""

    first: int
    last: int
    path: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _size(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def written_segments(spark: SparkSession, target: str) -> list[Segment]:
    """All completely written segments under ``target``, newest and widest first."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _SEGMENT.match(name)
        if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(Segment(int(m.group(2) or m.group(1)), int(m.group(1)), os.path.join(target, name)))
    return sorted(out, key=lambda s: (-s.last, s.first))


def live_segments(spark: SparkSession, target: str, until: int | None = None) -> list[Segment]:
    """The segments that make up the state after merge ``until`` (the last one), newest first."""
    live: list[Segment] = []
    for segment in written_segments(spark, target):
        if (until is None or segment.last <= until) and (not live or segment.last < live[-1].first):
            live.append(segment)
    return live


def superseded(spark: SparkSession, target: str) -> list[str]:
    """Folders under ``target`` that no reader needs once running jobs have ended."""
    live = live_segments(spark, target)
    return [segment.path for segment in written_segments(spark, target) if segment not in live]


def segment_rows(spark: SparkSession, segments: list[Segment], schema=SONG_POINTS) -> DataFrame:
    """All rows of the segments; a key may have one in each."""
    if not segments:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(segment.path for segment in segments))


def current_state(
    spark: SparkSession, target: str, schema=SONG_POINTS, key: str = "song_id", order: str = "updated_at", until: int | None = None
) -> DataFrame:
    """The newest version of every key after merge ``until`` (the last one), or an empty table."""
    live = live_segments(spark, target, until)
    rows = segment_rows(spark, live, schema)
    return latest_versions(rows, key, order).select(*rows.columns) if len(live) > 1 else rows


def write_segment(
    spark: SparkSession, incoming: DataFrame, target: str, number: int, key: str = "song_id", order: str = "updated_at"
) -> None:
    """Write merge ``number`` from the incoming rows and the newest segments that it is due to take in.

    Which segments those are depends on earlier merges alone, so a merge that
    is tried again replaces what its first attempt left.
    """
    newer, taken = 0, 0
    live = live_segments(spark, target, number - 1)
    for i, segment in enumerate(live):
        size = _size(spark, segment.path)
        if i and size <= newer:
            taken = i + 1
        newer += size
    rows = incoming
    name = f"_v{number:05d}"
    if taken:
        rows = segment_rows(spark, live[:taken], incoming.schema).unionByName(incoming)
        name += f"_from{live[taken - 1].first:05d}"
    latest_versions(rows, key, order).select(*incoming.columns).write.mode("overwrite").parquet(os.path.join(target, name))


def merge_latest(
    spark: SparkSession,
    incoming: DataFrame,
    target: str,
    key: str = "song_id",
    order: str = "updated_at",
) -> DataFrame:
    """Merge ``incoming`` into the target and return the new current state."""
    written = written_segments(spark, target)
    write_segment(spark, incoming, target, written[0].last + 1 if written else 1, key, order)
    return current_state(spark, target, incoming.schema, key, order)
