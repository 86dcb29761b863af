"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package has one file per query in its ``sql`` directory. They document the expected results without regard to
scale, and the tests compare the Spark jobs against them. A file declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> list[str]:
    """List the names of all SQL definitions, including the intermediate steps that queries share."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def _text(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL definition of {name}.")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return the SQL of a statement's transitive dependencies, keyed by name, in topological order."""
    dependencies = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            sql = _text(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def build_standalone_sql(statement: str) -> str:
    """Prepend a statement's dependencies as CTEs, so that it can run directly on views of the exports."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query, including its dependencies."""
    return build_standalone_sql(_text(name))
