"""Reference SQL (DuckDB) stating what some jobs return, over views named
after the tables.  Each statement lives in ``sql/<job name>.sql`` beside the
job catalog; tests compare the jobs with them."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLES: dict[str, str] = load_oracles()
