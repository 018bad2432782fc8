"""Helpers for building SQL literals.

Every operation on a `Column` is a call into the JVM. A fitted model has hundreds of constants and
a search has hundreds of models, so their expressions are built as SQL and parsed in one call.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_double(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def doubles(values: Iterable[float]) -> Column:
    """Build an array literal from finite doubles."""
    return F.expr(f"cast(array({', '.join(map(sql_double, values))}) as array<double>)")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal. Values are hex-encoded to avoid escaping."""
    hex_literals = ", ".join(f"X'{value.encode().hex()}'" for value in values)
    return F.expr(f"cast(array({hex_literals}) as array<string>)")
