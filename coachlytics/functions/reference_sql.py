"""Filling parameters into the DuckDB reference SQL kept beside the operators.

Reference queries state a report's result in plain SQL over the raw tables
(registered as views under their names). Parameters are written as
``@NAME@`` markers, which cannot clash with SQL or regular expressions.
"""

from __future__ import annotations


def render(sql: str, **params) -> str:
    """Replace each ``@NAME@`` marker with its value."""
    for name, value in params.items():
        sql = sql.replace(f"@{name.upper()}@", str(value))
    return sql
