"""DuckDB statements of what the jobs compute, used to test them.

Each ``<name>.sql`` file beside the job modules states the job's result with its
default parameters over the stored tables, registered as views under their
table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def sql(name: str) -> str:
    """The statement of job ``name``."""
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))
