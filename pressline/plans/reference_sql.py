"""Reference SQL for reports whose result plain SQL can state.

Each ``<report>.sql`` file in this package computes that report over the
raw tables registered as views under their own names. The test suite runs
them with DuckDB and compares the results with the Spark reports.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map report name to its reference SQL text."""
    folder = resources.files("pressline.plans")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
