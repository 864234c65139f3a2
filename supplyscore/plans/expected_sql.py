"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file per
query in the ``sql`` folder beside the jobs. The SQL reads the stored tables
as views named after them; it is used to check the Spark jobs."""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def query_sql(name: str) -> str:
    """The SQL text for one query."""
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    """Every query's SQL, keyed by query name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_FOLDER.glob("*.sql"))}
