"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is found through its Lyndon roots.  The first phase of Baier's suffix
sorter groups positions by the longest Lyndon word that starts there, which is
all that is needed here: the suffixes themselves are never sorted.  It is done
under an order of the words and under the reverse order, because every run has
a root that is such a longest word under one of the two.  A root that follows
itself twice is then extended as far as the words on both sides match.

Only words in windows that occur twice can lie in a run, so texts are cut at
all others first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.words import in_repeated_windows, numbered_words, words_of

#: A run has this many words and this many periods at least.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words compared at first when a root is extended; doubled as long as they match.
COMPARED = 16


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position of ``ranks``.

    Every position starts in the group of its first word.  The greatest group
    is taken out: its words are final.  A position just before one or more of
    them in a row takes them over and moves to a new group above its old one,
    below which stay those that took over fewer.
    """
    n = len(ranks)
    top = max(ranks, default=-1)
    # Index -1 is a position before the first, in a group of its own.
    left, right, group = [*range(-1, n - 1), n - 1], [*range(1, n), -1, 0], [*ranks, -1]
    length, below = [1] * (top + 1), list(range(-1, top))
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for position, rank in enumerate(ranks):
        members[rank].append(position)
    above = [*range(1, top + 1), -1]
    found = [0] * n
    current = top
    while current >= 0:
        size = length[current]
        takers: dict[tuple[int, int], list[int]] = {}
        own = [position for position in members[current] if group[position] == current]
        for position in own:
            found[position] = size
            before = left[position]
            if group[before] == current:
                continue
            repeats, after = 1, right[position]
            while group[after] == current:
                repeats += 1
                after = right[after]
            right[before] = after
            left[after] = before
            if before >= 0:
                takers.setdefault((group[before], repeats), []).append(before)
        for position in own:
            group[position] = -2
        for old, repeats in sorted(takers, reverse=True):
            new, over = len(length), above[old]
            moved = takers[old, repeats]
            length.append(length[old] + repeats * size)
            members.append(moved)
            below.append(old)
            above.append(over)
            above[old] = new
            below[over] = new
            for position in moved:
                group[position] = new
        members[current] = []
        current = below[current]
    return found


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their start on."""
    n, at, step = min(len(a), len(b)), 0, COMPARED
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at += step
        step *= 2
    return n


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among numbered words, by start, then period."""
    inside = np.concatenate([[False], in_repeated_windows(ids), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    found = set()
    for first, last in zip(edges[::2], edges[1::2], strict=True):
        if last - first < LEAST_WORDS:
            continue
        words = ids[first:last]
        ranks = np.unique(words, return_inverse=True)[1]
        for order in (ranks, ranks.max() - ranks):
            size = np.array(lyndon_lengths(order.tolist()))
            place = np.arange(len(size))
            # Beyond the end nothing follows; a root that follows itself twice starts three times in a row.
            padded = np.concatenate([size, [0]])
            follows = lambda times: padded[np.minimum(place + times * size, len(size))] == size
            reached: dict[int, int] = {}
            for at in np.flatnonzero(follows(1) & follows(2)).tolist():
                period = int(size[at])
                if at + 2 * period <= reached.get(period, 0):
                    continue
                ahead = _matching(words[at:], words[at + period :])
                back = _matching(words[:at][::-1], words[: at + period][::-1])
                length = back + ahead + period
                reached[period] = at + ahead + period
                if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    found.add((int(first) + at - back, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, space-joined, with only the first period of every run."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


RUNS = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


def _with_runs(batches: Iterator[pa.RecordBatch], texts: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, left = [], []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            words = words_of(text or b"")
            own = find_runs(numbered_words(words))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
            text = collapsed(words, own)
            left.append(text.decode() if texts else hashlib.sha256(text).hexdigest())
        yield pa.record_batch([batch.column(0), pa.array(runs, RUNS), pa.array(left, pa.string())], names=["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, texts: bool = True) -> DataFrame:
    """One row per row of ``docs``: the id, its ``runs`` and the ``collapsed`` text.

    A run is a stretch of words that repeats with its smallest period, counts
    six words and four periods or more, and can't be extended; ``runs`` has the
    number of its first word (from 0), its length and its period in words.  In
    ``collapsed`` only the first period of every run stays, and single spaces
    separate the words; without ``texts`` its SHA-256 takes its place.  Null
    and empty texts have no runs and collapse to the empty text.  Rows are
    treated one by one, repeated ones too; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(partial(_with_runs, texts=texts), f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
