"""DuckDB SQL reference implementations of the exact jobs, used to verify Spark results in tests.

``NAME.sql`` implements the job of the same name over views named after the input tables. It may
reference the CTEs in ``shared/``, each of which is named after its file.
"""

import re
from importlib.resources import files


def build_statements() -> dict[str, str]:
    """Build a self-contained statement for each job that has a SQL implementation."""
    shared_ctes = _read("shared")
    return {
        name: _prepend_ctes(query, shared_ctes) for name, query in _read(".").items()
    }


def _read(folder: str) -> dict[str, str]:
    entries = sorted(
        files(__name__).joinpath(folder).iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in entries
        if file.name.endswith(".sql")
    }


def _resolve_cte_dependencies(query: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the shared CTEs that ``query`` transitively depends on, in topological order."""
    direct_deps = [
        name for name in shared_ctes if re.search(rf"\b(FROM|JOIN) {name}\b", query)
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [
                *_resolve_cte_dependencies(shared_ctes[name], shared_ctes),
                name,
            ]
        )
    )


def _prepend_ctes(query: str, shared_ctes: dict[str, str]) -> str:
    cte_sql = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in _resolve_cte_dependencies(query, shared_ctes)
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if cte_sql else query
