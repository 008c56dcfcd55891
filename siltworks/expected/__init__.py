"""Reference queries in DuckDB SQL that define each job's expected output.

A job's query is the ``.sql`` file of the same name next to its module. It reads the input
tables by name and may use the shared views defined in this directory.
The queries favour readability over performance and share no code with the jobs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def load_expected_sql(job: Callable, name: str = "") -> str | None:
    """Load a job's reference query with its shared views, or None if its result is not exact.

    ``name`` selects another query next to the job, such as one covering only its exact columns.
    """
    path = Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")
    return (
        prepend_shared_views(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def prepend_shared_views(query: str) -> str:
    """Prepend the shared views a query depends on as CTEs."""
    ctes = ",\n".join(
        f"{view} AS (\n{view_sql})"
        for view, view_sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return the shared views a query uses, directly or transitively, in dependency order."""
    views: dict[str, str] = {}
    for path in sorted(Path(__file__).parent.glob("*.sql")):
        if re.search(rf"\b(FROM|JOIN)\s+{path.stem}\b", query):
            view_sql = path.read_text(encoding="utf-8")
            views |= {**_resolve_view_dependencies(view_sql), path.stem: view_sql}
    return views
