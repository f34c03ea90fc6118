"""Expected-result SQL kept beside the jobs: plain DuckDB-dialect queries over the
delivered tables (registered as views under their table names) that state
what a job returns. Tests compare the jobs with them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load_sql(name: str) -> str:
    """Text of ``<name>.sql`` from the plans package."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
