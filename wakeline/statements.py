"""Reference SQL that specifies the result of each built-in query, in DuckDB's dialect and not optimized for scale.

A query's SQL is in `sql/<query name>.sql` within its package. A `-- uses: a, b` header line names the shared
CTEs, in `wakeline/sql`, that it depends on. The tests compare each query with its reference SQL.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_query_sql(query: Callable) -> str | None:
    """Return a built-in query's full SQL, which reads views named after the input tables, or None if it has none."""
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return prepend_definitions(sql_file.read_text()) if sql_file.is_file() else None


def prepend_definitions(statement: str) -> str:
    """Prepend the shared CTEs that `statement` depends on, including transitive dependencies."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in ctes:
                    definition = (files("wakeline") / "sql" / f"{name}.sql").read_text()
                    resolve_dependencies(definition)
                    ctes[name] = definition

    resolve_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
