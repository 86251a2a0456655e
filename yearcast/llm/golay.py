"""Fuzzy indices from the binary Golay code [23, 12, 7].

Every 23-bit word lies within three bits of exactly one codeword.  A word at
distance three also has five codewords at distance four.  Taking all of these
as the word's indices, any two words that differ in at most one bit share an
index, while an index (12 bits) stands for only a few thousand of the eight
million words.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
CHECK_BITS = 11
#: A word at distance three from its codeword has this many indices, others have one.
MOST_INDICES = 6


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each word modulo the generator; zero for codewords."""
    left = words.astype(np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        left ^= ((left >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return left


@cache
def error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome, the error patterns that lead to nearby codewords, and their number."""
    patterns = np.zeros((1 << CHECK_BITS, MOST_INDICES), dtype=np.int64)
    count = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    nearest = np.full(1 << CHECK_BITS, LENGTH)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(LENGTH), weight)], dtype=np.int64)
        for s, e in zip(syndromes(errors).tolist(), errors.tolist(), strict=True):
            nearest[s] = min(nearest[s], weight)
            if weight == nearest[s] or nearest[s] == 3:
                patterns[s, count[s]] = e
                count[s] += 1
    return patterns, count


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, index) pairs: for each word, the indices of its nearby codewords."""
    patterns, count = error_patterns()
    s = syndromes(words)
    rows = np.repeat(np.arange(len(words)), count[s])
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(count[s]) - count[s], count[s])
    return rows, (words.astype(np.int64)[rows] ^ patterns[s[rows], nth]) >> CHECK_BITS
