"""Reference SQL for the jobs, written for DuckDB over the input tables.

Each ``<job>.sql`` file states what the job of the same name returns, as one
query over views named ``event_log``, ``item_catalog`` and ``landing_lines``.
The tests run both and compare the rows; jobs whose result is not fixed
(estimates, previews, streams) have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    root = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(root.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
