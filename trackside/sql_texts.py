"""DuckDB reference queries for jobs with exact results, stored next to the jobs as `.sql` files.

Use them to validate a job's output on a small extract with an independent engine, without Spark.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = ("plans/sql", "plans/sql/shared", "streaming/sql")


def load_duckdb_sql(name: str) -> str:
    """Load the named query, recursively expanding each `${other}` placeholder as a subquery.

    The query expects the source tables to be registered as views.
    """
    for folder in _SQL_FOLDERS:
        sql_file = files("trackside").joinpath(f"{folder}/{name}.sql")
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"(\n{load_duckdb_sql(match[1])})",
                template,
            )
    raise KeyError(name)
