"""Reference SQL (DuckDB dialect) stating what some queries return, over the
landed tables registered as views under their own names. Tests compare the
Spark results with these."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL: dict[str, str] = {
    path.stem: path.read_text() for path in sorted(_SQL_DIR.glob("*.sql"))
}
