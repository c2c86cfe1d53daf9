"""Reference SQL statements that define each job's expected output.

Each package stores them in its ``sql`` directory. They run on DuckDB against exported tables and are not
optimised for scale. Tests validate the Spark jobs against them. ``${name}`` includes another statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each ``${name}`` with that statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", statement
    )
