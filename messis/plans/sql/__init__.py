"""Reference SQL of the queries that plain SQL can state, one ``<query>.sql`` file each.

They are written for DuckDB over the same tables registered as views under
their own names, and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
