"""Reference SQL definitions of the queries, in the DuckDB dialect.

They favor readability over scalability, so that readers can check the business rules and tests can
verify the Spark implementation. A file that depends on other definitions lists them in a comment
line starting with ``-- uses:``.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Return a self-contained SELECT for the named result, with its dependencies as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        if cte_name not in sql_by_name:
            sql_by_name[cte_name] = (
                files(__package__) / "sql" / f"{cte_name}.sql"
            ).read_text(encoding="utf-8")
            dependencies[cte_name] = [
                dep
                for line in _USES_DIRECTIVE_PATTERN.findall(sql_by_name[cte_name])
                for dep in line.split(", ")
            ]
            pending += dependencies[cte_name]
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
