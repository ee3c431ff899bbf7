"""DuckDB reference SQL for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file runs over the warehouse tables registered as views under
their own names and must return the same rows as the Spark query of that name with its
default parameters.  They are independent formulations used to test the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_queries() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
