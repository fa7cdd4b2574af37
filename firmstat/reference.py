"""Reference SQL that states what a query returns, for testing the Spark jobs.

Each ``<query>.sql`` file in an ``sql`` folder beside the query's code is
DuckDB SQL over views named after the raw tables (``establishment_rows``,
``company_rows``, ``activity_codes``, ``municipality_codes``,
``landed_files``), computing the query's default result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> its reference SQL."""
    out: dict[str, str] = {}
    for path in sorted(_ROOT.glob("*/sql/*.sql")):
        out[path.stem] = path.read_text(encoding="utf-8")
    return out
