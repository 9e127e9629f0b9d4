"""SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the result of the job of the same name over
the stored tables registered as views under their table names. The test
suite runs them with DuckDB and compares the rows with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
