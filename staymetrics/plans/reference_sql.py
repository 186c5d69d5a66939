"""Independent SQL statements of what some reports return, for cross-checking the Spark plans.

Each ``sql/<report>.sql`` file states one report over the source tables registered as views
under their own names, in a plain analytical SQL dialect (DuckDB's), written separately from the
DataFrame code it checks.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
