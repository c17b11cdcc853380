"""DuckDB reference queries over the landed tables that define each job's expected output.

The queries target a single machine, favor readability and use different methods than the jobs.
Tests compare each job's output with its reference query. Shared definitions are in ``views``.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def prepend_view_ctes(query: str) -> str:
    """Return ``query`` with the shared views it depends on prepended as CTEs."""
    views: dict[str, str] = {}

    def collect_views(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            view_path = _FOLDER / "views" / f"{name}.sql"
            if name not in views and view_path.is_file():
                definition = view_path.read_text("utf-8")
                collect_views(definition)
                views[name] = definition

    collect_views(query)
    if not views:
        return query
    ctes = ", ".join(f"{name} AS (\n{sql})" for name, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """Load the query in ``<name>.sql``, including the views it depends on."""
    return prepend_view_ctes((_FOLDER / f"{name}.sql").read_text("utf-8"))
