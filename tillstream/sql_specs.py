"""Reference SQL for the expected query results, in the DuckDB dialect.

Each query whose result can be specified exactly has a `<query>.sql` file next to its code. The
SQL is written for clarity, not for scale, and the tests compare the Spark job against it. A
`-- uses: a, b` line includes shared views, which are stored next to the operators they describe.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_view_dependencies(name: str) -> list[str]:
    """Return a statement's transitive view dependencies in topological order."""
    views = []
    for line in _USES_PATTERN.findall(_load_sql_files()[name]):
        for view in line.split(", "):
            views += [*_resolve_view_dependencies(view), view]
    return list(dict.fromkeys(views))


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained statement over a data folder's tables, inlining views as CTEs."""
    ctes = ",\n".join(
        f"{view} AS (\n{_load_sql_files()[view]})"
        for view in _resolve_view_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )
