"""Vector algebra on ``array<double>`` feature columns.

Two styles are offered.  Higher-order functions (``transform``, ``zip_with``,
``aggregate``) work for any width and for weights held in a column, e.g. after
joining a model table.  When the weights are known on the Spark driver (a model
just fitted, a single stored model) ``dot`` unrolls the product into plain
arithmetic on ``features[i]`` so the expression stays inside whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def all_finite(arr: Column, width: int | Column | None = None) -> Column:
    """True when ``arr`` is non-null, has ``width`` elements (if given) and
    every element is non-null and finite.  Never null."""
    ok = arr.isNotNull() & F.coalesce(F.forall(arr, _finite), F.lit(False))
    if width is not None:
        w = width if isinstance(width, Column) else F.lit(width)
        ok = ok & (F.size(arr) == w)
    return F.coalesce(ok, F.lit(False))


def feature_element(arr: Column, j: int) -> Column:
    """Element ``j`` (0-based); null when ``j`` is outside the array."""
    if j < 0:
        return F.lit(None).cast("double")
    return F.get(arr, j)


def feature_subset(arr: Column, k: int) -> Column:
    """The first ``k`` elements (all of them when the array is shorter)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    if k == 0:
        return F.array_repeat(F.lit(0.0), 0)
    return F.slice(arr, 1, k)


def row_total(arr: Column) -> Column:
    """Sum of the elements of each row's vector."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def pair_products(arr: Column) -> Column:
    """All d*d ordered products ``x_i * x_j``, ``i`` outer and ``j`` inner."""
    return F.flatten(F.transform(arr, lambda a: F.transform(arr, lambda b: a * b)))


def two_way_interactions(arr: Column) -> Column:
    """The features followed by all ordered pairwise products: width d + d^2."""
    return F.concat(arr, pair_products(arr))


def dot_columns(arr: Column, weights: Column) -> Column:
    """Dot product of two array columns of equal length (null otherwise)."""
    return F.when(
        F.size(arr) == F.size(weights),
        F.aggregate(F.zip_with(arr, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x),
    )


def dot(arr: Column, weights: Sequence[float], intercept: float | None = None) -> Column:
    """``intercept + sum_j weights[j] * arr[j]`` with the weights as literals.

    The sum is unrolled so it compiles to straight-line code.  The caller is
    responsible for checking the width of ``arr``.
    """
    expr: Column | None = None
    for j, w in enumerate(weights):
        term = arr[j] * F.lit(float(w))
        expr = term if expr is None else expr + term
    if intercept is not None:
        expr = F.lit(float(intercept)) if expr is None else expr + F.lit(float(intercept))
    return expr if expr is not None else F.lit(0.0)
