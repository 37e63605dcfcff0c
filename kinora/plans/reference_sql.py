"""DuckDB SQL stating what a job returns, kept beside the jobs as ``sql/<job>.sql``.

The statements run over views named after the stored tables (``ratings``, ``tags``,
``movies``, ...). Tests run them in DuckDB and compare with the Spark job's rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
