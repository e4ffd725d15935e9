"""Independent SQL statements of what selected reports return.

Each ``<query>.sql`` file sits beside the code of its query (in
``cxlens/plans``, ``cxlens/operators`` or ``cxlens/streaming``) and is written
for DuckDB over the
same tables, registered as views under their table names (for a stream,
what its result is once every file has arrived), with the
report's default parameters as literals.  They serve as cross-checks of
the Spark plans in the test suite.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("cxlens.plans", "cxlens.operators", "cxlens.streaming")


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    names = []
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The reference statement of one query."""
    for pkg in _PACKAGES:
        entry = resources.files(pkg) / f"{name}.sql"
        if entry.is_file():
            return entry.read_text()
    raise KeyError(f"no reference statement for {name!r}")
