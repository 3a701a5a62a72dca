"""Reference DuckDB SQL statements for the jobs, over views named after the dataset's exports.

Each statement defines a job's result without regard to scalability, so it serves as both a specification and an
independent check. Shared CTEs, such as `current_cells`, are defined once in `terms/`.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_TERMS_DIR = _PLANS_DIR / "terms"


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    return sorted(_find_statement_files())


def load_statement(name: str) -> str:
    """Load a job's SQL statement and prepend the shared CTEs it depends on."""
    shared_ctes = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_TERMS_DIR.glob("*.sql"))
    }
    queries = {
        **shared_ctes,
        name: _find_statement_files()[name].read_text(encoding="utf-8"),
    }
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            cte
            for cte in shared_ctes
            if re.search(rf"\b(FROM|JOIN) {cte}\b", queries[current])
        ]
        pending += dependencies[current]
    definitions = ",\n".join(
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _find_statement_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in _PLANS_DIR.glob("*/*.sql")
        if path.parent != _TERMS_DIR
    }
