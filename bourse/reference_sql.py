"""Reference SQL that states what a query returns, for testing.

Each ``<query>.sql`` file beside the operators is a DuckDB query over the
landed tables, registered as views under their table names.  Tests run
it and compare the answer with the Spark job's.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("bourse.operators",)


def available() -> dict[str, str]:
    """All reference queries, by the name of the query they check."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        folder = resources.files(package) / "sql"
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def text(name: str) -> str:
    """The reference SQL of one query."""
    return available()[name]
