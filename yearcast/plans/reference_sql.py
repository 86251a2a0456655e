"""DuckDB reference SQL for the named queries.

Each ``<query>.sql`` file beside the plan modules states, in plain SQL over
the input tables (registered as views under their names), what a query
returns.  Tests run the query on Spark and the SQL on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every query with a reference statement."""
    out = {}
    for entry in resources.files("yearcast.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
