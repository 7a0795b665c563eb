"""Reference SQL for the jobs whose result SQL can state.

Each ``<job>.sql`` file beside the job's module is written independently of
the DataFrame plan, for DuckDB over views named after the staging tables, and
the tests compare both results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "plans"


def oracle_queries() -> dict[str, str]:
    """Whole-result SQL, one per job."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql")) if "." not in p.stem}


def keyed_queries() -> dict[str, str]:
    """SQL for every column of a job except its generated surrogate keys."""
    return {p.name.split(".")[0]: p.read_text() for p in sorted(_HERE.glob("*.keyed.sql"))}
