"""Least-squares fits on inputs of any width.

Wide inputs are made from narrow rows inside the tasks and never stored.  Up to
``MATRIX_COLUMNS`` distinct columns, one pass sums their second moments in
blocks, and the descent needs no further pass.  Beyond that the matrix would no
longer fit, so every iteration is one pass that gives gradient and error
together, in as many numbers as there are columns.

Partial sums are merged in two levels, so that the last merge reads a few rows
however many partitions the input has.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.operators.descent import DEFAULT_TOL, DescentResult, Gradient, descend_along, first_weights, moment_gradient
from yearcast.operators.moments import MERGE_BUCKETS

#: Distinct columns up to which second moments are kept: 100 MB of doubles on the Spark driver.
MATRIX_COLUMNS = 3_600
#: Columns per block of the matrix, and rows expanded at a time.
BLOCK = 256
ROWS = 2_048


class Inputs(Protocol):
    """Model inputs made from rows of features.

    ``columns`` are the distinct ones and ``place`` says which of them each
    input is, so that repeated inputs cost nothing.
    """

    place: np.ndarray

    def columns(self, x: np.ndarray) -> np.ndarray: ...


class PlainInputs:
    """The features as they are."""

    def __init__(self, width: int):
        self.width = width
        self.place = np.arange(width)

    def columns(self, x: np.ndarray) -> np.ndarray:
        return x


class ProductInputs:
    """Features, then all ordered products of two, of three and so on, the first factor outermost."""

    def __init__(self, d: int, degree: int):
        self._factors = [c for n in range(1, degree + 1) for c in itertools.combinations_with_replacement(range(d), n)]
        number = {c: i for i, c in enumerate(self._factors)}
        self.place = np.array([number[tuple(sorted(p))] for n in range(1, degree + 1) for p in itertools.product(range(d), repeat=n)])
        self.width = len(self.place)

    def columns(self, x: np.ndarray) -> np.ndarray:
        out = np.empty((len(x), len(self._factors)))
        number = {(): None}
        for i, factors in enumerate(self._factors):
            # All but the last factor are a column further left.
            first = number[factors[:-1]]
            out[:, i] = x[:, factors[-1]] if first is None else out[:, first] * x[:, factors[-1]]
            number[factors] = i
        return out


def _expanded(batches, inputs: Inputs, features: str, label: str, by: str | None = None) -> Iterator[tuple]:
    """(columns with a constant 1 appended, labels, groups) for some rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            x = part.column(features).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(part.num_rows, -1)
            z = np.column_stack([inputs.columns(x), np.ones(len(x))])
            yield z, part.column(label).to_numpy(zero_copy_only=False).astype(float), part.column(by) if by else None


def _merged(parts: DataFrame, *by: str) -> DataFrame:
    """Vectors ``sums`` added up per group of ``by``, in two levels."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    bucket = (F.spark_partition_id() % MERGE_BUCKETS).alias("merged_by")
    first = parts.groupBy(*by, bucket).agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
    return first.groupBy(*by).agg(Summarizer.sum(F.col("sums")).alias("sums")).select(*by, vector_to_array("sums").alias("sums"))


def wide_moments(rows: DataFrame, inputs: Inputs, features: str = "features", label: str = "label") -> tuple[np.ndarray, np.ndarray, float]:
    """Means of z zᵀ, z y and y² over all rows, where z are the inputs and a constant 1.

    ``rows`` must hold finite features of one width, and labels.
    """

    def blocks(batches):
        import pyarrow as pa

        total = None
        for z, y, _ in _expanded(batches, inputs, features, label):
            z = np.column_stack([z, y])
            total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            for i, j in itertools.combinations_with_replacement(range(0, len(total), BLOCK), 2):
                yield pa.RecordBatch.from_pydict({"i": [i], "j": [j], "sums": [total[i : i + BLOCK, j : j + BLOCK].ravel()]})

    parts = rows.select(features, F.col(label).cast("double").alias(label)).mapInArrow(blocks, "i long, j long, sums array<double>")
    found = _merged(parts, "i", "j").toLocalIterator()
    pieces = {(r["i"], r["j"]): np.array(r["sums"]) for r in found}
    if not pieces:
        raise ValueError("cannot fit on no rows")
    columns = max(i for i, _ in pieces) + int(round(len(pieces[max(pieces)]) ** 0.5))
    whole = np.empty((columns, columns))
    for (i, j), sums in pieces.items():
        block = sums.reshape(min(BLOCK, columns - i), min(BLOCK, columns - j))
        whole[i : i + BLOCK, j : j + BLOCK] = block
        whole[j : j + BLOCK, i : i + BLOCK] = block.T
    whole /= whole[-2, -2]
    place = np.append(inputs.place, columns - 2)
    return whole[np.ix_(place, place)], whole[place, -1], float(whole[-1, -1])


def gradient_passes(rows: DataFrame, inputs: Inputs, features: str = "features", label: str = "label") -> Gradient:
    """Mean gradient and error at given weights, from one pass over ``rows`` each time."""
    rows = rows.select(features, F.col(label).cast("double").alias(label))

    def at(w: np.ndarray) -> tuple[np.ndarray, float]:
        # Inputs that share a column share its gradient; their weights add up.
        folded = np.append(np.bincount(inputs.place, w[:-1]), w[-1])

        def sums(batches):
            import pyarrow as pa

            total = None
            for z, y, _ in _expanded(batches, inputs, features, label):
                error = z @ folded - y
                part = np.concatenate([z.T @ error, [error @ error, len(y)]])
                total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_pydict({"sums": [total]})

        found = _merged(rows.mapInArrow(sums, "sums array<double>")).first()
        if found is None or not len(found["sums"]):
            raise ValueError("cannot fit on no rows")
        *gradient, squares, n = found["sums"]
        gradient = np.array(gradient) / n
        return np.append(gradient[:-1][inputs.place], gradient[-1]), float(np.sqrt(squares / n))

    return at


def fit_wide(
    rows: DataFrame,
    inputs: Inputs,
    features: str = "features",
    label: str = "label",
    *,
    matrix_columns: int = MATRIX_COLUMNS,
    tol: float = DEFAULT_TOL,
    **parameters,
) -> DescentResult:
    """Ridge descent on ``inputs`` of ``rows``, which should be persisted; the intercept comes last.

    ``matrix_columns`` is the number of distinct columns up to which second
    moments are used; both ways give the same weights but for rounding.
    ``parameters`` are those of ``descend_along``.
    """
    if int(inputs.place.max()) < matrix_columns:
        gradient = moment_gradient(*wide_moments(rows, inputs, features, label))
    else:
        gradient = gradient_passes(rows, inputs, features, label)
    start = first_weights(len(inputs.place) + 1)
    return descend_along(gradient, len(start), **({"tol": tol, "w0": start} | parameters))


def wide_errors(
    rows: DataFrame, inputs: Inputs, weights: np.ndarray, by: str, features: str = "features", label: str = "label"
) -> dict[object, float]:
    """RMSE of a model on each group of ``rows``, in one pass."""
    folded = np.append(np.bincount(inputs.place, weights[:-1]), weights[-1])

    def squares(batches):
        import pyarrow as pa

        for z, y, groups in _expanded(batches, inputs, features, label, by):
            yield pa.RecordBatch.from_arrays([groups, pa.array((z @ folded - y) ** 2)], names=["of", "square"])

    rows = rows.select(by, features, F.col(label).cast("double").alias(label))
    scored = rows.mapInArrow(squares, f"of {rows.schema[by].dataType.simpleString()}, square double")
    return {r["of"]: r["rmse"] for r in scored.groupBy("of").agg(F.sqrt(F.avg("square")).alias("rmse")).collect()}
