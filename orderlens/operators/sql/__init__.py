"""Reference SQL for the reports, written for DuckDB over the base tables.

Each ``<name>.sql`` states in plain SQL what report ``<name>`` returns. The
shared reporting model (``model.sql``) is a list of common table
expressions that :func:`reference_sql` puts in front of a report's query.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "model")


def reference_sql(name: str) -> str:
    """The complete query for report ``name``: model expressions, then the report."""
    body = _read(name).strip().rstrip(";")
    model = "\n".join(
        line for line in _read("model").splitlines() if not line.lstrip().startswith("--")
    )
    if body.upper().startswith("WITH "):
        return f"WITH {model},\n{body[5:]}"
    return f"WITH {model}\n{body}"
