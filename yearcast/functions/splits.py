"""Repeatable train / validation / test assignment.

A row's split depends only on its key: ``u`` is the first 8 hex digits of
``md5(seed ':' key)`` read as an unsigned 32-bit integer and divided by 2^32.
The split is then chosen by the cumulative weights.  Unlike
``DataFrame.randomSplit`` the result does not change with partitioning, row
order or the presence of other rows, so reruns and incremental loads agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the three splits, in the order of their weights.
SPLIT_NAMES = ("train", "validation", "test")
DEFAULT_WEIGHTS = (0.8, 0.1, 0.1)
DEFAULT_SEED = 42


def split_u(key_text: Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform value in [0, 1) derived from the MD5 of ``'<seed>:' + key_text``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return as_int.cast("double") / F.lit(float(2**32))


def split_name(
    u: Column,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    names: Sequence[str] = SPLIT_NAMES,
) -> Column:
    """Split name for ``u`` given cumulative weights (the last name takes the rest)."""
    if len(weights) != len(names):
        raise ValueError("weights and names must have the same length")
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must sum to a positive number")
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr
