"""Reference SQL kept beside the operators, as an independent statement of their results.

Each ``<name>.sql`` file states in plain SQL (DuckDB dialect, tables as views
under their own names) what one job returns. A file whose first line is
``-- after: <prefix>`` continues the common table expressions of ``<prefix>.sql``.
The test suite runs them against the same tables and compares.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "plans" / "sql"]


def _find(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """The full SQL text for ``name``, with its prefixes expanded."""
    text = _find(name).read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- after:"):
        prefix = first.split(":", 1)[1].strip()
        return reference_sql(prefix).rstrip() + "\n" + rest
    return text


def reference_names() -> list[str]:
    """Names that have reference SQL (shared prefixes excluded)."""
    prefixes = {"version_views", "assignment_decisions"}
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql") if p.stem not in prefixes)
