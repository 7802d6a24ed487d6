"""Reference SQL stating what some queries return, for cross-checking in another engine.

Each ``credere/operators/sql/<query>.sql`` file is one query over views named
after the portfolio tables (``applications``, ``accounts`` and so on), written
in a portable dialect (DuckDB). Tests run them beside the Spark jobs and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("credere.operators") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
