"""Reference SQL for the ready-made runs, one file per run, in DuckDB's dialect.

Each file states, over views named after the shop tables, what the run of
the same name in :mod:`martlet.runs` returns. The statements are written in a
different shape from the Spark plans (window de-duplication, correlated
counts, integer rounding), so that the two can check each other.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Runs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of run ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
