"""Reference SQL for the jobs, one DuckDB file per query in ``sql/``.

``sql/shared/latest_state.sql`` states once which events count and what a widget's latest
state is.  Its relations stand before every query, so a query's file holds only what is its
own.  The SQL judges single events with window functions where the Spark jobs aggregate
trips.  Parameters take the jobs' defaults.  Tests run both and compare rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(folder: Path = SQL_DIR) -> dict[str, str]:
    """Query name to SQL text, for every file in ``folder``."""
    shared = (SQL_DIR / "shared" / "latest_state.sql").read_text()
    return {path.stem: f"WITH {shared}SELECT * FROM (\n{path.read_text()})" for path in sorted(folder.glob("*.sql"))}


ORACLE_SQL = load()
