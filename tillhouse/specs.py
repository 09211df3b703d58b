"""Portable reference SQL that specifies the expected query results.

Each package keeps its statements in its ``sql`` directory, written for DuckDB over the input
tables. They share no code with the Spark jobs, which makes them an independent check. In a
statement, ``$name`` expands to the contents of ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for this name. Estimates and models have none."""
    return name in _SQL_FILES


def sql_for(name: str) -> str:
    """Return the named SQL statement with all ``$name`` references expanded."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\$([a-z]\w+)", lambda match: sql_for(match[1]), sql)
