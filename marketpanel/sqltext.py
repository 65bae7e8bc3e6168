"""Reference DuckDB SQL for the queries, used to cross-check the Spark jobs.

Each statement is a file in the ``sql`` folder of the package that defines its query. A
``-- uses: a, b`` line declares dependencies on other statements, which it reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_sql(name: str, **overrides: str) -> str:
    """Render the statement ``name`` with its dependencies prepended as common table expressions.

    ``overrides`` replaces statements by name, for example ``calendar``.
    """
    files = statement_files()
    sql_by_name: dict[str, str] = {}

    def visit(cte_name: str) -> None:
        if cte_name in sql_by_name:
            return
        sql = overrides.get(cte_name) or files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(","):
                visit(dependency.strip())
        sql_by_name[cte_name] = sql

    visit(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
