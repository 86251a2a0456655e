"""Periodic runs, compared with brute force over all starts and periods."""

import hashlib
import random

import numpy as np
import pytest

from yearcast.llm.jobs import run_digests
from yearcast.llm.runs import find_runs, lyndon_lengths, periodic_runs
from yearcast.llm.words import in_repeated_windows, numbered_words


def brute_runs(w):
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda run: (run[0], run[2]))


def texts():
    rng = random.Random(1)
    for n in range(400):
        letters = "ab" if n % 2 else "abcdef"
        word = rng.choices(letters, k=rng.randint(1, 9))
        yield rng.choices(letters, k=rng.randint(0, 30)) + word * rng.randint(1, 9) + word[: rng.randint(0, len(word))] + rng.choices(letters, k=rng.randint(0, 9))
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield list(fibonacci[-1])
    yield ["x"] * 300
    yield [str(i) for i in range(200)]
    yield [str(i % 50) for i in range(201)]


def test_longest_lyndon_words_match_their_definition():
    for text in texts():
        ranks = np.unique(text, return_inverse=True)[1].tolist() if text else []
        # A Lyndon word ends where the next smaller suffix starts.
        want = [next((j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]), len(ranks)) - i for i in range(len(ranks))]
        assert lyndon_lengths(ranks) == want


def test_runs_match_brute_force():
    for text in texts():
        assert find_runs(numbered_words([w.encode() for w in text])) == brute_runs(text), text


@pytest.mark.parametrize("size", [5, 3_000_000])
def test_repeated_windows_match_counts(size):
    ids = np.random.default_rng(2).integers(0, 5, 300)
    ids[::2] += size - 5
    windows = [tuple(ids[i : i + 3]) for i in range(298)]
    want = {i + k for i, w in enumerate(windows) for k in range(3) if windows.count(w) > 1}
    assert set(np.flatnonzero(in_repeated_windows(ids))) == want


def test_runs_of_documents(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b\ta\nb a b a b c"), (4, "x " * 40_000), (None, "one two"), (5, "é é é é é é é é é é é é")]
    docs = spark.createDataFrame([(i, t, "own", None) for i, t in rows], "doc_id long, text string, runs string, id string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    want = [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 8, 2)], "a b c"), (4, [(0, 40_000, 1)], "x"), (None, [], "one two"), (5, [(0, 6, 1)], "é é")]
    assert sorted(map(str, got)) == sorted(map(str, want))
    digests = {(r.doc_id, r.length): r for r in run_digests(docs).collect()}
    row = digests[4, 8]
    assert (row.n_runs, row.start, row.period, row.exponent_milli) == (1, 0, 2, 4000)
    assert (row.runs_sha256, row.collapsed_sha256) == tuple(hashlib.sha256(x).hexdigest() for x in (b"0,8,2\n", b"a b c"))
    assert digests[1, None].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
