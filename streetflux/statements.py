"""Reference implementations of the jobs in DuckDB SQL.

The statements are stored in the ``sql`` directories next to the jobs. They follow the definitions as directly as
possible, using all-pairs comparisons where that is simplest, and are meant for validating the Spark jobs on small
datasets. A statement can reference the input tables and any other statement by name.
"""

import re
from importlib import resources


def _read_sql_file(name: str) -> str | None:
    for package in ("plans", "streaming"):
        sql_file = resources.files(__package__) / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return sql_file.read_text(encoding="utf-8")
    return None


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    query = _read_sql_file(name)
    if query and name not in ctes:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            _collect_dependencies(dependency, ctes)
        ctes[name] = query


def build_statement(name: str) -> str:
    """Build the statement for ``<name>.sql``, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    if not ctes:
        raise KeyError(f"no SQL statement named {name}")
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
