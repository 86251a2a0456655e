"""Comparison of a Spark result with a DuckDB result, row by row.

Rows are matched after sorting on the key columns; doubles (also inside
arrays) must agree to a relative and absolute tolerance, everything else
exactly.
"""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("song_points", "song_lines", "score_requests", "model_weights", "tuning_grid")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        if a is None or b is None or len(a) != len(b):
            return False
        return all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def _sort_key(row, idx):
    return tuple((row[i] is None, _norm(row[i]) if row[i] is not None else 0) for i in idx)


def compare(spark_df, folder: str, sql: str, key: list[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9):
    """Assert that ``spark_df`` and the SQL give the same rows and column names."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    got.sort(key=lambda r: _sort_key(r, idx))
    expected.sort(key=lambda r: _sort_key(r, idx))
    for g, e in zip(got, expected):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel, abs_), f"column {c} differs: {a!r} vs {b!r} in {g!r}"
