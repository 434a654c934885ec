"""SQL specifications of the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file computes what job ``<job>`` returns, written for
DuckDB over the same tables registered as views under their own names.  The
tests run both and compare; they are a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def spec_sql(name: str) -> str:
    """The SQL specification of job ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def spec_names() -> list[str]:
    """Names of all jobs that have a SQL specification."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
