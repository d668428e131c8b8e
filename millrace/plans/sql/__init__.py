"""Reference SQL (DuckDB dialect) stating what each table-bound job returns.

Each ``<job>.sql`` file reads the input tables by name and returns the job's columns; the test
suite compares every job with its file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
