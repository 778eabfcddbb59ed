"""Reference SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes, over the tables registered as views under
their names, what the job of the same name returns. The test suite runs them
with DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
