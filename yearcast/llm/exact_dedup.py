"""Exact deduplication by a tree merge of sorted digest runs.

Every document becomes a 32-byte digest of its normalised text.  Digests are
first sorted where they are, giving one run per source partition.  Runs then
meet in binomial rounds: in each round a node of the tree takes over the runs
of ``fan_in`` nodes below it and splits their digest range ``fan_in`` ways
among its tasks, so that every level has as many tasks as the one before and
none ever holds more than its share.  Each merge brings its runs into one order
and streams through it: entries of one text are then neighbours and become one,
with the smallest identifier and the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """Text with every run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " ")


def deduplicate_exact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, fan_in: int = 8, levels: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after ``normalised``.  ``keep_id``
    is the smallest id of the equal texts, ``group_size`` their number of rows
    and ``kept`` whether this row's id is ``keep_id``.  Null texts count as
    empty.  Rows with a null id never win over others and are kept only if
    all equal texts lack an id; repeated ids share their outcome.  An empty
    table gives an empty result.  Other columns of ``docs`` are not read.

    An entry is merged only with entries equal in digest, length and a second
    64-bit hash, so a merge is verified at every level.
    """
    text = normalised(F.col(text_col))
    digests = (
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
        .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text", F.length("text")).alias("proof"))
        .checkpoint()
    )
    sources = fan_in**levels
    entries = digests.select(
        F.pmod(F.spark_partition_id(), F.lit(sources)).alias("run"), "digest", "proof", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    runs = _one_per_text(entries)
    for level in range(1, levels + 1):
        runs = _merge_runs(runs, fan_in, level)
    merged = runs.select("digest", "proof", "keep_id", "group_size")
    return digests.join(merged, ["digest", "proof"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _merge_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for neighbours of one run and text: the first, with the number of rows of all."""
    open_entry = None
    for batch in batches:
        if open_entry is not None:
            batch = pa.concat_batches([open_entry, batch])
        if not batch.num_rows:
            continue
        same = np.ones(batch.num_rows - 1, dtype=bool)
        for name in ("run", "digest", "proof"):
            column = batch.column(name)
            same &= pc.equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.append(True, ~same))
        merged = batch.take(pa.array(first))
        place = merged.schema.get_field_index("group_size")
        merged = merged.set_column(place, merged.schema.field(place), pa.array(np.add.reduceat(batch.column("group_size").to_numpy(), first)))
        # The next batch may go on with the last text.
        open_entry = merged.slice(merged.num_rows - 1)
        yield merged.slice(0, merged.num_rows - 1)
    if open_entry is not None:
        yield open_entry


def _one_per_text(entries: DataFrame) -> DataFrame:
    """Every partition in order of digests, with one entry per run and text."""
    ordered = entries.sortWithinPartitions("run", "digest", "proof", F.asc_nulls_last("keep_id"))
    return ordered.mapInArrow(_merge_neighbours, entries.schema)


def _merge_runs(runs: DataFrame, fan_in: int, level: int) -> DataFrame:
    """One binomial round: ``fan_in`` neighbouring runs become one, cut by digest range."""
    parts = fan_in**level
    # The leading two digest bytes choose the range that a task of the node merges.
    leading = F.conv(F.hex(F.substring("digest", 1, 2)), 16, 10).cast("int")
    above = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
    return _one_per_text(above.repartition("run", F.floor(leading * parts / 65536)))
