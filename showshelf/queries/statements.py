"""Reference DuckDB SQL that the tests use to verify each exact query.

``sql/NAME.sql`` defines the expected result over the input tables, which are registered as views
of the same name. A ``${OTHER}`` placeholder expands to the statement in ``sql/OTHER.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for ``name``."""
    return files(__package__).joinpath("sql", f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return the reference SQL for ``name`` with all includes expanded recursively."""
    template = (
        files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({statement(match[1])})", template.strip()
    )
