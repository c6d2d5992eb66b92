"""Reference SQL of the jobs, one ``<job>.sql`` file each, for DuckDB over the same tables.

The tests run each file against the tables registered as views under their
names and compare the result with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Every reference query by job name."""
    folder = resources.files(__name__)
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
