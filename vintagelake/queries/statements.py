"""Independent reference implementations of the queries, written in DuckDB SQL over the input tables.

Each file in ``sql/`` is named after the relation it computes. A ``-- uses: a, b`` line declares dependencies
on other files, which are included as CTEs. Files in ``sql/shared/`` are reused by several queries.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the named relation, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        query_file = _SQL_FOLDER / f"{relation}.sql"
        sql = (
            query_file
            if query_file.is_file()
            else _SQL_FOLDER / "shared" / f"{relation}.sql"
        ).read_text()
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(relation, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
