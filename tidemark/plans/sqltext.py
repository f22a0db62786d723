"""Composition of result-stating SQL texts (DuckDB dialect) from named common table expressions.

Each job module keeps, next to its Spark code, the SQL that states the same result over the input
tables registered as views under their names; the tests run both and compare rows.
"""

from __future__ import annotations


def compose(*ctes: str, select: str) -> str:
    """``WITH <cte>, <cte>, ... <select>``; each cte text is ``name AS (...)`` blocks."""
    parts = [c.strip().rstrip(",") for c in ctes if c.strip()]
    return ("WITH " + ",\n".join(parts) + "\n" if parts else "") + select.strip()
