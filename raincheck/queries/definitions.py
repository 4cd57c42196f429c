"""Reference DuckDB SQL definitions of the queries, used by the tests to verify the Spark plans.

Each ``<name>.sql`` file is stored next to its query. A ``-- uses: a, b`` line declares dependencies
on other definitions, which it can reference as tables.
"""

import re
from pathlib import Path


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    sql, ctes = path.read_text(encoding="utf-8"), {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
