"""Hash expressions for row fingerprints and deterministic pseudo-random numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. Null flags are included because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))


def hash_to_fraction(hash_value: ColumnOrName) -> Column:
    """Map a 64-bit hash to a uniformly distributed value between 0 and 1."""
    return as_column(hash_value) / 2.0**64 + 0.5
