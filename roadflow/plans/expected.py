"""DuckDB SQL stating the result of a job, kept as ``sql/<job>.sql``.

Each statement reads the tables as views under their own names. Tests compare a
job's rows with its statement's rows.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def expected_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
