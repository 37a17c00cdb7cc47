"""Reference SQL (DuckDB dialect) of the jobs whose result plain SQL can state exactly.

Each ``sql/<job>.sql`` file reads the landed tables as views named after
them.  Tests run the job and its SQL over the same tables and compare rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
