"""Reference SQL definitions of the jobs, written for DuckDB in a UTC session.

The queries are stored in the `sql` folder next to each job. They favour clarity over speed and can be used to
validate a job's output on sample data. A `${name}` placeholder expands to the contents of `name.sql`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named job has a reference SQL definition."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load a job's SQL and expand its placeholders. The query expects views named after the input tables."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: load_sql_definition(match[1]),
        _find_sql_files()[name].read_text(encoding="utf-8"),
    )
