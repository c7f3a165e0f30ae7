"""SQL statements (DuckDB dialect) of the results of the catalog queries.

Each file is named after the query it states and reads the stored tables as
views under their own names, with the query's default parameters written in.
They are used to test the Spark jobs against an independent statement.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Query name to SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
