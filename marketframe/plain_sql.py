"""Single-node reference SQL for each query, used by the tests to verify results.

The statements are written for DuckDB and stored in the ``sql`` directory next to their query. A
statement can include another as a subquery by naming it in double braces.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for ``name``."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the SQL for ``name`` with subqueries expanded. It reads views named after input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
