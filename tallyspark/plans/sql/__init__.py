"""Reference SQL for DuckDB, one file per query result (see README.txt)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL stating the result of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have a reference SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
