"""Reference implementations of the queries in single-node SQL (DuckDB), used to cross-check the Spark jobs.

A statement can use a ``$name`` placeholder to include another statement, shared common table expressions
from ``parts/``, or one of the column lists below.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from riskloom.schemas import (
    ATTRIBUTES,
    BIGINT,
    DECIMAL,
    NUMERIC_ATTRIBUTES,
    TEXT_ATTRIBUTES,
)

_HERE = Path(__file__).parent
_COLUMN_LISTS = {
    "text_columns": TEXT_ATTRIBUTES,
    "bigint_columns": ATTRIBUTES.columns_of(BIGINT),
    "decimal_columns": ATTRIBUTES.columns_of(DECIMAL),
    "numeric_columns": NUMERIC_ATTRIBUTES,
}


def statement(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` and recursively substitute its placeholders."""
    if name in _COLUMN_LISTS:
        return ", ".join(_COLUMN_LISTS[name])
    for directory in (*extra_dirs, _HERE, _HERE / "parts"):
        if (path := directory / f"{name}.sql").exists():
            template = Template(path.read_text(encoding="utf-8").strip())
            return template.substitute(
                {key: statement(key, *extra_dirs) for key in template.get_identifiers()}
            )
    raise LookupError(f"no SQL statement {name}")
