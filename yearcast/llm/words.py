"""Words of texts as numbers, and the windows of words that a text repeats."""

from __future__ import annotations

import numpy as np


def words_of(text: bytes) -> list[bytes]:
    """What spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns separate."""
    return text.split()


def numbered_words(words: list[bytes]) -> np.ndarray:
    """Each word's number; equal words have equal ones, from 0 without gaps."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))


def in_repeated_windows(ids: np.ndarray, width: int = 3) -> np.ndarray:
    """Which words lie in a window of ``width`` words that occurs twice or more, the first time included."""
    inside = np.zeros(len(ids), dtype=bool)
    n = len(ids) - width + 1
    if n < 2:
        return inside
    distinct = int(ids.max()) + 1
    key = ids
    for i in range(1, width):
        if int(key.max() + 1) * distinct >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key[:-1] * distinct + ids[i:]
    ordered = np.sort(key)
    if not (ordered[1:] == ordered[:-1]).any():
        return inside
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    repeated = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(width):
        inside[repeated + i] = True
    return inside
