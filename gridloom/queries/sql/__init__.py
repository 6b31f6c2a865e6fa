"""DuckDB reference SQL for the queries, written independently of the Spark code.

The statements favour readability over speed, and the tests compare each query with its reference.
A statement reads the data folder's tables by name, and may also use the CTEs defined in ``shared/``.
New scenario ids are assigned in run-key order, matching the behaviour of a single load.
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def names() -> list[str]:
    """List the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a query's SQL statement, including the shared CTEs it depends on."""
    return with_shared_ctes((_FOLDER / f"{name}.sql").read_text("utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the definitions of the shared CTEs that ``statement`` depends on."""
    shared_sql = {
        path.stem: path.read_text("utf-8")
        for path in (_FOLDER / "shared").glob("*.sql")
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if relation in shared_sql and relation not in required_ctes:
                collect_dependencies(shared_sql[relation])
                required_ctes[relation] = (
                    f"{relation} AS MATERIALIZED (\n{shared_sql[relation]})"
                )

    collect_dependencies(statement)
    if not required_ctes:
        return statement
    return (
        "WITH "
        + ",\n".join(required_ctes.values())
        + f"\nSELECT * FROM (\n{statement})"
    )
