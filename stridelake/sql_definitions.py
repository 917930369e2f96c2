"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for performance.

Each statement is a file in the `sql` folder of its job's package. The tests compare job output against their results.
"""

from __future__ import annotations

from importlib import resources


def _read_sql_file(package: str, name: str) -> str:
    return (
        resources.files(f"stridelake.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def with_zone_ctes(statement: str) -> str:
    """Prepend the zone table CTEs to `statement`, so that it depends only on the landing tables."""
    return f"{_read_sql_file('plans', 'zone_tables')}SELECT * FROM (\n{statement}\n)"


def load_sql_definition(package: str, name: str) -> str:
    """Load the SQL file `name` from `package` and prepend the zone table CTEs."""
    return with_zone_ctes(_read_sql_file(package, name))
