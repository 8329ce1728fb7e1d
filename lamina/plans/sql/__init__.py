"""Reference SQL (DuckDB dialect) for queries whose results SQL can state.

Each ``<query>.sql`` file is an independent statement of what the query of
that name returns, written over the raw tables as views. The tests compare
each Spark query with its statement.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
