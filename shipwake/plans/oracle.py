"""DuckDB SQL stating what some jobs return, used to test them.

Each job's SQL lives in ``sql/<job>.sql`` beside this module and reads the
tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = load_sql()
