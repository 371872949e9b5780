"""Reference SQL for cross-checking query results on another engine.

Each package keeps its statements in its ``sql`` folder, in DuckDB's dialect, named after the query.
They are written for clarity rather than speed, and read the warehouse tables by name. A comment
such as ``-- uses: campaign_master`` declares dependencies on other statements, read as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_dependencies(statement: str, dependencies: dict[str, str]) -> None:
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            if name not in dependencies:
                sql = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(sql, dependencies)
                dependencies[name] = sql


def inline_dependencies(statement: str) -> str:
    """Return the statement with its transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(statement, dependencies)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def has_sql(name: str) -> bool:
    """Return whether the named query has reference SQL."""
    return name in _SQL_FILES


def sql_for(name: str) -> str:
    """Return the reference SQL for the named query, with dependencies inlined."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))
