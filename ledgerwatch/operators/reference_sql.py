"""Reference SQL (DuckDB dialect) that states what some operators return, used to test them.

Each file ``<name>.sql`` beside the operator modules computes the result of the job of
the same name over the raw tables registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    pkg = resources.files("ledgerwatch.operators")
    return sorted(p.name[:-4] for p in pkg.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("ledgerwatch.operators").joinpath(f"{name}.sql").read_text()
