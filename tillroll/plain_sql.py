"""Reference implementations of the named queries in DuckDB SQL.

Each statement is stored under its query's name in the ``sql`` directory of that query's package. They favor
clarity over performance, and the tests compare the Spark jobs against them. A ``{{name}}`` placeholder
expands to another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_statement(name: str) -> bool:
    """Return whether the query has a reference SQL statement. Estimates and trained models have none."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the query's SQL over the input tables, with all placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
