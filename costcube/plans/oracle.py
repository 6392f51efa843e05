"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file beside this module is a statement over the tables
registered as views under their own names (usage_records, usage_tags,
usage_exports, export_rows). Tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
