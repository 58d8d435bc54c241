"""Reference SQL for the queries, in the DuckDB dialect.

Each package keeps its statements in its ``sql`` directory. They document the expected results
without the optimizations needed at scale, and the tests compare every query with its statement.

Within a statement, ``${name}`` includes another SQL file, and ``${name(a, b)}`` includes it with
the arguments substituted for ``$1`` and ``$2``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for ``name``."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the runnable SQL for ``name``, with all includes expanded."""
    return expand(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Recursively expand each ``${...}`` include in ``sql``."""

    def render_include(match: re.Match) -> str:
        template = statement(match[1])
        arguments = (match[2] or "").split(",")
        return re.sub(
            r"\$(\d)",
            lambda placeholder: f"({arguments[int(placeholder[1]) - 1]})",
            template,
        )

    return re.sub(r"\$\{(\w+)(?:\(([^}]*)\))?\}", render_include, sql)
