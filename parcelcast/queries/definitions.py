"""Reference DuckDB SQL for the jobs' expected results, written for simplicity rather than scale.

Each file in `sql/` is a single SELECT over the exports and the other files, which it references by name.
The tests compare each job's output with its reference query, if it has one.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"


def find_sql_files(*extra_dirs: Traversable) -> dict[str, Traversable]:
    entries = (
        entry for directory in (_SQL_DIR, *extra_dirs) for entry in directory.iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry
        for entry in entries
        if entry.name.endswith(".sql")
    }


def build_sql_query(name: str, *extra_dirs: Traversable) -> str:
    """Build the full statement for a SQL file, prepending its dependencies as common table expressions."""
    sql_files, ctes = find_sql_files(*extra_dirs), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
