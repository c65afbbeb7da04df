"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each ``<package>/sql/<name>.sql`` file defines a query's expected result, favoring simplicity over scalability.
Tests validate the Spark jobs against them. A ``-- needs: a, b`` line declares dependencies on other definitions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def find_sql_files(folders: Sequence[Path] = (PACKAGE_DIR,)) -> dict[str, Path]:
    """Return the SQL files in the packages under ``folders``, keyed by definition name."""
    return {
        path.stem: path
        for folder in folders
        for path in sorted(folder.glob("*/sql/*.sql"))
    }


def build_sql(name: str, folders: Sequence[Path] = (PACKAGE_DIR,)) -> str:
    """Build a single statement that computes ``name`` from the source tables, with its dependencies as CTEs."""
    sql_files = find_sql_files(folders)
    sql_by_name = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _DEPENDENCY_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
