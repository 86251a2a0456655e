"""Second moments for full-batch least squares, in one distributed pass.

Every fit in this package (plain descent, ridge, interaction models, whole
parameter grids) sees the training rows only through

    G = mean(z z^T)   and   r = mean(z y)

for its design vector ``z``.  One aggregate therefore serves any number of
fits, and only a fixed-size summary reaches the Spark driver.

For two-way interaction models ``z`` holds the features, all d^2 ordered
products ``x_a x_b`` and a constant, so ``G`` needs moments of the features up
to degree four.  Instead of materialising the (d + d^2 + 1)^2 products per row
(about 25,000 at d = 12) the aggregate sums each distinct monomial once
(C(d+4, 4) - 1 = 1,819 at d = 12) and the Spark driver assembles ``G`` from them.

The sums are grouped by an optional key (the split) and reduced in two levels:
first per (key, input partition bucket), then per key.  Each task emits one
partial row per key, so the final merge reads a few hundred rows however many
input partitions there are.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monomials(d: int, degree: int) -> list[tuple[int, ...]]:
    """All multisets of feature indices of size 1..degree, in a fixed order."""
    out: list[tuple[int, ...]] = []
    for k in range(1, degree + 1):
        out.extend(itertools.combinations_with_replacement(range(d), k))
    return out


#: Tasks that merge the partial sums before the last merge; asking a plan for its own partitions would run it.
MERGE_BUCKETS = 16


def _name(prefix: str, idx: tuple[int, ...]) -> str:
    return prefix + "_".join(str(i) for i in idx)


def unused_name(taken: list[str], name: str = "_bucket") -> str:
    """``name``, lengthened until no column in ``taken`` has it."""
    lowered = {c.lower() for c in taken}
    while name in lowered:
        name += "_"
    return name


def _tree_buckets(df: DataFrame, fan_in: int | None) -> int:
    if fan_in is not None:
        return max(1, int(fan_in))
    return MERGE_BUCKETS


def moment_sums(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    d: int = 12,
    degree: int = 2,
    by: list[str] | None = None,
    fan_in: int | None = None,
    carry_max: list[str] | None = None,
) -> DataFrame:
    """One row per group of ``by`` with ``n`` and sums of feature monomials.

    Columns: ``n``; ``m_<i>_<j>...`` = sum of the product of the listed
    features for every monomial up to ``degree``; ``y`` = sum of the label,
    ``yy`` = sum of its square and ``y_<i>...`` = sum of label times each
    monomial up to ``degree // 2`` (what ``r`` needs).  ``carry_max`` names
    input columns whose maximum is carried along (values constant per table,
    such as a label offset).

    Degree 2 is a plain SQL aggregate.  Higher degrees run NumPy on Arrow
    batches (``moment_sums_arrow``) because hundreds of SQL sums make an
    aggregate that is slow to analyse and to compile.
    """
    if degree > 2:
        return moment_sums_arrow(df, features, label, d, degree, by, fan_in, carry_max)
    by = list(by or [])
    carry = list(carry_max or [])
    xs = [f"{features}[{j}] AS x{j}" for j in range(d)]
    base = df.selectExpr(*by, *carry, f"CAST({label} AS DOUBLE) AS _y", *xs)

    def product(idx: tuple[int, ...]) -> str:
        return " * ".join(f"x{i}" for i in idx)

    sums = ["count(1) AS n", "sum(_y) AS y", "sum(_y * _y) AS yy"]
    sums += [f"sum({product(m)}) AS {_name('m_', m)}" for m in monomials(d, degree)]
    sums += [f"sum(_y * {product(m)}) AS {_name('y_', m)}" for m in monomials(d, max(1, degree // 2))]
    sums += [f"max({c}) AS {c}" for c in carry]
    aggs = [F.expr(e) for e in sums]

    buckets = _tree_buckets(df, fan_in)
    if buckets <= 1:
        return base.groupBy(*by).agg(*aggs)
    merging = unused_name(by + carry)
    partial = base.groupBy(*by, (F.spark_partition_id() % F.lit(buckets)).alias(merging)).agg(*aggs)
    names = [c for c in partial.columns if c not in by and c != merging and c not in carry]
    return partial.groupBy(*by).agg(*[F.sum(c).alias(c) for c in names], *[F.max(c).alias(c) for c in carry])


def _arrow_basis(d: int) -> list[tuple[int, ...]]:
    """Monomials of degree 0, 1 and 2: the columns of W in ``moment_sums_arrow``."""
    return [()] + [(j,) for j in range(d)] + list(itertools.combinations_with_replacement(range(d), 2))


def batch_groups(batch, by: list[str]) -> list[tuple[tuple, np.ndarray | slice]]:
    """(key, its rows) for every combination of the ``by`` columns in an Arrow batch."""
    if not by:
        return [((), slice(None))]
    code = np.zeros(batch.num_rows, dtype=np.int64)
    for column in map(batch.column, by):
        numbered = column.dictionary_encode(null_encoding="encode")
        code = code * len(numbered.dictionary) + numbered.indices.to_numpy()
    groups = [np.flatnonzero(code == value) for value in np.unique(code)]
    return [(tuple(batch.column(c)[rows[0]].as_py() for c in by), rows) for rows in groups]


def _partition_moments(d: int, by: list[str], label: str, features: str, carry: list[str]):
    """Build the per-partition function for ``mapInArrow``."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        pairs = [(a, b) for a in range(d) for b in range(a, d)]
        ia = np.array([a for a, _ in pairs], dtype=int)
        ib = np.array([b for _, b in pairs], dtype=int)
        k = 1 + d + len(pairs)
        iu = np.triu_indices(k)
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            y_all = batch.column(label).to_numpy(zero_copy_only=False).astype(float)
            feats = batch.column(features)
            x_all = feats.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, d)
            carried = [batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in carry]
            for key, idx in batch_groups(batch, by):
                x = x_all[idx]
                y = y_all[idx]
                w = np.empty((len(y), k))
                w[:, 0] = 1.0
                w[:, 1 : 1 + d] = x
                w[:, 1 + d :] = x[:, ia] * x[:, ib]
                m = w.T @ w
                part = np.concatenate([m[iu], w.T @ y, [float(y @ y)]])
                mx = [float(np.max(c[idx])) for c in carried]
                if key in acc:
                    acc[key][0] += part
                    acc[key][1] = [max(a, b) for a, b in zip(acc[key][1], mx)]
                else:
                    acc[key] = [part, mx]
        for key, (part, mx) in acc.items():
            cols = {c: pa.array([v], batch.schema.field(c).type) for c, v in zip(by, key)}
            cols.update({c: [v] for c, v in zip(carry, mx)})
            cols["_sums"] = [part.tolist()]
            yield pa.RecordBatch.from_pydict(cols)

    return run


def moment_sums_arrow(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    d: int = 12,
    degree: int = 4,
    by: list[str] | None = None,
    fan_in: int | None = None,
    carry_max: list[str] | None = None,
) -> DataFrame:
    """Monomial sums up to degree four from per-partition NumPy products.

    Each task builds W = [1, x, x_a x_b (a <= b)] for its rows and sums
    ``W^T W`` (every monomial up to degree four), ``W^T y`` and ``y^T y`` in
    BLAS, emitting one packed vector per group and partition.  The vectors
    are merged with Spark ML's ``Summarizer.sum``, a JVM aggregate with a
    fixed-size buffer and map-side partials, in two levels: per (group,
    partition bucket), then per group.  Output: the ``by`` and carried
    columns and ``_sums``, the packed vector; ``unpack_sums`` (or
    ``Moments.from_row``) names its entries as ``moment_sums`` does.  Rows
    must hold ``d`` non-null features.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    by = list(by or [])
    carry = list(carry_max or [])
    src = df.select(*by, *carry, F.col(label).cast("double").alias(label), F.col(features))
    fields = [src.schema[c].simpleString() for c in by + carry]
    out_schema = ", ".join(
        [f"{c} {t.split(':', 1)[1]}" for c, t in zip(by + carry, fields)] + ["_sums array<double>"]
    )
    parts = src.mapInArrow(_partition_moments(d, by, label, features, carry), out_schema)
    vec = array_to_vector(F.col("_sums")).alias("_v")
    buckets = _tree_buckets(df, fan_in)
    carry_aggs = [F.max(c).alias(c) for c in carry]
    if buckets > 1:
        bucket = (F.spark_partition_id() % F.lit(buckets)).alias(unused_name(by + carry))
        parts = parts.groupBy(*by, bucket).agg(Summarizer.sum(vec).alias("_v"), *carry_aggs)
        vec = F.col("_v")
    merged = parts.groupBy(*by).agg(Summarizer.sum(vec).alias("_v"), *carry_aggs)
    return merged.select(*by, *carry, vector_to_array("_v").alias("_sums"))


def unpack_sums(packed: list[float], d: int, degree: int) -> dict[str, float]:
    """Named sums (as in ``moment_sums``) from a packed vector of ``moment_sums_arrow``."""
    basis = _arrow_basis(d)
    k = len(basis)
    position: dict[tuple[int, ...], int] = {}
    pos = 0
    for i in range(k):
        for j in range(i, k):
            position.setdefault(tuple(sorted(basis[i] + basis[j])), pos)
            pos += 1
    wy = pos
    out = {"n": packed[position[()]], "y": packed[wy], "yy": packed[wy + k]}
    for m in monomials(d, degree):
        out[_name("m_", m)] = packed[position[m]]
    basis_pos = {m: i for i, m in enumerate(basis)}
    for m in monomials(d, max(1, degree // 2)):
        out[_name("y_", m)] = packed[wy + basis_pos[m]]
    return out


@dataclass
class Moments:
    """Moment sums of one group of rows, held on the Spark driver."""

    d: int
    degree: int
    values: dict[str, float]

    @classmethod
    def from_row(cls, row, d: int, degree: int) -> "Moments":
        raw = row.asDict()
        vals = {
            k: (float(v) if v is not None else 0.0)
            for k, v in raw.items()
            if v is None or isinstance(v, (int, float))
        }
        if raw.get("_sums") is not None:
            vals.update(unpack_sums(raw["_sums"], d, degree))
        return cls(d=d, degree=degree, values=vals)

    @classmethod
    def empty(cls, d: int, degree: int) -> "Moments":
        return cls(d=d, degree=degree, values={"n": 0.0})

    @property
    def n(self) -> int:
        return int(self.values.get("n", 0))

    def _m(self, idx: tuple[int, ...]) -> float:
        if not idx:
            return self.values.get("n", 0.0)
        return self.values.get(_name("m_", tuple(sorted(idx))), 0.0)

    def _ym(self, idx: tuple[int, ...]) -> float:
        if not idx:
            return self.values.get("y", 0.0)
        return self.values.get(_name("y_", tuple(sorted(idx))), 0.0)

    def design(self, kind: str = "base", intercept: bool = True) -> list[tuple[int, ...]]:
        """Monomials making up ``z``: features, then products for 'interaction',
        then the constant ``()`` when ``intercept``."""
        terms: list[tuple[int, ...]] = [(j,) for j in range(self.d)]
        if kind == "interaction":
            if self.degree < 4:
                raise ValueError("interaction fits need moments of degree 4")
            terms += [(a, b) for a in range(self.d) for b in range(self.d)]
        elif kind != "base":
            raise ValueError(f"unknown feature kind {kind!r}")
        if intercept:
            terms.append(())
        return terms

    def system(self, kind: str = "base", intercept: bool = True) -> tuple[np.ndarray, np.ndarray, float, int]:
        """``(G, r, mean(y^2), n)`` for the design of ``kind``; G and r are means."""
        cache = self.__dict__.setdefault("_systems", {})
        if (kind, intercept) not in cache:
            cache[(kind, intercept)] = self._build_system(kind, intercept)
        return cache[(kind, intercept)]

    def _build_system(self, kind: str, intercept: bool) -> tuple[np.ndarray, np.ndarray, float, int]:
        n = self.n
        if n <= 0:
            raise ValueError("cannot fit on no rows")
        terms = self.design(kind, intercept)
        k = len(terms)
        g = np.empty((k, k))
        for i in range(k):
            for j in range(i, k):
                g[i, j] = g[j, i] = self._m(terms[i] + terms[j])
        r = np.array([self._ym(t) for t in terms])
        return g / n, r / n, self.values.get("yy", 0.0) / n, n

    def mean(self, j: int) -> float:
        return self._m((j,)) / self.n if self.n else float("nan")

    def __add__(self, other: "Moments") -> "Moments":
        """Moments of two groups of rows together."""
        return self._combined(other, 1.0)

    def __sub__(self, other: "Moments") -> "Moments":
        """Moments without those of rows that were part of them."""
        return self._combined(other, -1.0)

    def _combined(self, other: "Moments", sign: float) -> "Moments":
        keys = self.values.keys() | other.values.keys()
        return Moments(self.d, self.degree, {k: self.values.get(k, 0.0) + sign * other.values.get(k, 0.0) for k in keys})

    def shifted(self, offset: float) -> "Moments":
        """The same with ``offset`` taken from every label (degree 2)."""
        v, n = dict(self.values), self.values.get("n", 0.0)
        total = v.get("y", 0.0)
        v["y"] = total - n * offset
        v["yy"] = v.get("yy", 0.0) - 2 * offset * total + n * offset * offset
        for j in range(self.d):
            v[_name("y_", (j,))] = v.get(_name("y_", (j,)), 0.0) - offset * self._m((j,))
        return Moments(self.d, self.degree, v)
