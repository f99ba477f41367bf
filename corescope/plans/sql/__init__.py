"""SQL statements (DuckDB dialect) of what some jobs return, computed
straight from the stored tables registered as views under their own names.
Tests compare each job with its statement."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text, one per ``<job>.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
