"""DuckDB reference implementations of the queries, stored in ``sql/`` folders beside their code.

They favour simplicity (OR joins, cross joins, recursion) over scalability, and the tests validate
the Spark jobs against them. A ``-- uses: a, b`` line declares dependencies on other statements,
whose results are then available as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Return the statement ``name`` over a dataset's tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_SQL_FILES[cte].read_text()})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def _resolve_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", _SQL_FILES[name].read_text(), re.MULTILINE)
    deps = [
        dep
        for line in lines
        for direct_dep in line.split(", ")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))
