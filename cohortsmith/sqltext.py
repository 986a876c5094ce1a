"""Reference SQL queries for the job outputs, in the DuckDB dialect.

Each ``.sql`` file is stored next to the job it describes, and the tests compare their results.
A file declares its dependencies in a line such as ``-- uses: ptf_features, robust_scale``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in [*_resolve_dependencies(dep), dep]
        )
    )


def build_statement(name: str) -> str:
    """Build the query in ``<name>.sql``, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
