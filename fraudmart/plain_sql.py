"""Reference DuckDB SQL for each query, used to validate the Spark job and not tuned for scale.

A query's SQL is in ``sql/<query>.sql`` next to its module. A ``-- uses: a, b as c`` directive
includes the library's ``a.sql`` as CTE ``a``, and ``b.sql`` as CTE ``c``. The first definition of
a name takes precedence, so a statement can override another statement's dependency.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def get_query_sql(query: Callable) -> str | None:
    """Return the full SQL statement for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return (
        compose_with_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def compose_with_ctes(sql: str) -> str:
    """Return the statement with all its dependencies prepended as common table expressions."""
    definitions: dict[str, str] = {}
    _collect_cte_definitions(sql, definitions)
    ctes_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in definitions.items())
    return f"WITH {ctes_sql}\nSELECT * FROM (\n{sql})" if ctes_sql else sql


def _collect_cte_definitions(sql: str, definitions: dict[str, str]) -> None:
    for dependency in (
        entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
    ):
        file_stem, _, alias = dependency.partition(" as ")
        if (alias or file_stem) not in definitions:
            (path,) = Path(__file__).parent.glob(f"*/sql/{file_stem}.sql")
            body = path.read_text(encoding="utf-8")
            _collect_cte_definitions(body, definitions)
            definitions[alias or file_stem] = body
