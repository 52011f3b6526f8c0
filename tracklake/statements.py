"""DuckDB SQL reference implementations of the jobs, used by the tests to verify job output.

The statements are stored in ``sql`` directories next to the job code. They reference source tables
by name and may reference other statements as if they were tables.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("**/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query for a statement, including its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        cte = pending.pop()
        dependencies[cte] = [
            table
            for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[cte])
            if has_statement(table)
        ]
        pending += [table for table in dependencies[cte] if table not in dependencies]
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
