"""Packing documents into training sequences by best-fit decreasing.

A document's tokens, closed by a separator, are first cut into full windows.
What remains of each document is placed whole, longest first, into the open
window that it fills most tightly.  A segment tree over remaining capacities
finds that window in a few steps.  Every task packs the documents it reads,
some thousand at a time, so packing needs no shuffle and bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.tokenizing import encode

SEPARATOR = 0
#: Remainders packed together; each holds less than a window of tokens.
REMAINDERS_AT_ONCE = 16_384

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open_below = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open_below[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        """Open a window, or put one back, with ``room`` tokens left."""
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room that holds ``length``."""
        node = length + self.leaves
        while not self.open_below[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open_below[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(window, offset) of each length, none of which exceeds ``capacity``."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    free, new = OpenWindows(capacity), count()
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        window, room = free.take_tightest(lengths[i]) or (next(new), capacity)
        places[i] = (window, capacity - room)
        free.add(window, room - lengths[i])
    return places


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int) -> Iterator[pa.RecordBatch]:
    sequence = count(TaskContext.get().partitionId() << 40)
    columns = [field.split()[0] for field in PIECES.split(", ")]
    rest: list[tuple] = []

    def placed() -> list[tuple]:
        places = best_fit_decreasing([piece[2] for piece in rest], capacity)
        ids = [next(sequence) for _ in range(1 + max((window for window, _ in places), default=-1))]
        rows = [(*piece, ids[window], offset) for piece, (window, offset) in zip(rest, places, strict=True)]
        rest.clear()
        return rows

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary() if c == "ids" else pa.int64() for c in columns]
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=columns)

    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.append(encode(vocabulary, text.as_py() or ""), np.uint32(SEPARATOR)).astype("<u4")
            full = len(ids) // capacity * capacity
            for start in range(0, full, capacity):
                rows.append((doc_id, start, capacity, ids[start : start + capacity].tobytes(), len(ids), next(sequence), 0))
            if full < len(ids):
                rest.append((doc_id, full, len(ids) - full, ids[full:].tobytes(), len(ids)))
        if len(rest) >= REMAINDERS_AT_ONCE:
            rows += placed()
        if rows:
            yield batch_of(rows)
    if rest:
        yield batch_of(placed())


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", *, capacity: int = 1024) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a byte-level ``tokenizer.json`` that every
    executor can read.  Each document becomes its token ids and one separator
    (id 0); a null text counts as empty.  One row per piece: doc_id, start
    (the document's tokens before it), length, ids (little-endian unsigned
    32-bit integers), doc_tokens (with separator), sequence_id and offset,
    the piece's place in its sequence.  Pieces of a sequence follow each
    other without gaps.  Rows with null or repeated ids are packed like any
    other.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(partial(_pieces, vocabulary=vocabulary, capacity=capacity), PIECES)
