"""DuckDB statements of what the exact queries return.

Each ``*.sql`` file is named for the query it states and runs over views
named like the tables.  Tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
