"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables.

The queries favour clear correctness over performance, and the tests compare each job with its reference query.
A file may begin with lines such as ``-- uses: a, b`` to read other files' results as tables.
"""

from __future__ import annotations

from importlib import resources

_DEPENDENCY_PREFIX = "-- uses:"


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``. Approximations and fitted models have none."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def build_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    statement = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    for line in statement.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                _collect_statements(dependency.strip(), statements)
    statements.setdefault(name, statement)
