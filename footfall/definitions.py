"""Reference SQL that defines each query's expected result, in DuckDB's dialect.

Each ``NAME.sql`` is stored next to the code that implements NAME. The statements favour readability over
performance, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_SUBQUERY = re.compile(r"\$\{(\w+)\}")


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for ``name``."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the SQL for ``name``, recursively expanding each ``${other}`` placeholder into a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _SUBQUERY.sub(lambda match: f"(\n{load_sql(match[1])})", sql)
