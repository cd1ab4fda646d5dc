"""Reference SQL (DuckDB dialect) for the queries whose result SQL states exactly.

Each file in `sql/` is named after the query it checks and reads the service
tables as views of the same names. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
