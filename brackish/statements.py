"""Reference SQL implementations of the queries, used to cross-check their results.

Each package keeps its statements in its ``sql`` directory. They use the DuckDB dialect, refer to
the input tables by name, and are written to be easy to verify rather than to scale.
A ``-- uses: a, b`` line makes the named statements available as common table expressions (CTEs).
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^\s*-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_statement(name: str) -> bool:
    """Return whether a statement with the given name exists."""
    return name in _load_statements()


def get_statement(name: str) -> str:
    """Return the named statement, including all its dependencies."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)"


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the direct and transitive dependencies of ``sql`` in topological order."""
    ordered = []
    for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
        ordered += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(ordered))
