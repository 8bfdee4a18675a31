"""Reference SQL implementations of the queries.

Each package keeps them in its ``sql`` directory, in DuckDB's dialect. They favour clear correctness
over performance, and the tests compare the Spark jobs' results against them. ``$name`` in a
statement is a placeholder for the statement with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named statement, recursively expanding ``$name`` placeholders into subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", sql)
