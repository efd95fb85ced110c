"""Reference SQL: each query's result stated in plain SQL over the stored tables.

The files in ``sql/`` are written for DuckDB with each table registered as a view
under its own name.  They are independent statements of what the Spark operators
compute and are used to check them on sample tables.  A statement may include a
shared building block by writing its name in braces, such as
``{classified_responses}``; the block's text is put in its place.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def reference_sql(name: str) -> str:
    """The reference SQL of one statement, with its building blocks included."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: _block(m.group(1)), text)


def _block(name: str) -> str:
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        return "{" + name + "}"
    return reference_sql(name)


def reference_names() -> list[str]:
    """Every statement that has reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
