"""DuckDB statements of the jobs' results, one ``sql/<job>.sql`` file per job.

Each statement runs over views named after the delivery tables
(yearly_counts, region_counts, region_codes) and is written independently of
the Spark code: file selection, validation and keys are spelled out in SQL,
ids use one global ``row_number()``, and the birth expansion is an unnest of
a range.  The tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The statement of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


ORACLE_SQL: dict[str, str] = {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
