"""Loads the DuckDB reference queries that define each job's expected output independently of the Spark code.

Each query is stored next to its job as ``<name>.sql``. It can declare dependencies on other queries with a
``-- uses: first, second`` line and then reference them as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)


@cache
def sql_files(*more_folders: Path) -> dict[str, Path]:
    """Return the SQL files in this package and ``more_folders``, keyed by query name."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *more_folders)
        for path in folder.rglob("*.sql")
    }


def load_sql(name: str, *more_folders: Path) -> str:
    """Load the query ``name`` as a single statement, with all its dependencies included as CTEs."""
    files = sql_files(*more_folders)
    queries: dict[str, str] = {}

    def add_query(query_name: str) -> None:
        if query_name not in queries:
            sql = files[query_name].read_text(encoding="utf-8")
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                add_query(dependency)
            queries[query_name] = sql

    add_query(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
