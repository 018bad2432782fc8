"""Numeric parsing and division helpers that return null for invalid input.

Spark orders NaN above every number, so an unguarded `distance >= 500` would be true for NaN.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column

# Digits with an optional sign, decimal point, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Lower bound on the natural logarithm of any positive double.
_MIN_LOG_VALUE = -746


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, or null. A plain cast would accept `nan` and `95d`."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is zero."""
    return F.try_divide(as_column(part) * 100.0, as_column(whole))


def magnitude_bucket(value: ColumnOrName, resolution: int) -> Column:
    """Assign finite values to log-scale buckets with a relative width of about `1 / resolution`.

    Bucket IDs are non-decreasing in the value and require no precomputed statistics.
    """
    value = as_column(value)
    abs_bucket = F.floor(F.log(F.abs(value)) * resolution) - _MIN_LOG_VALUE * resolution
    return F.when(value == 0, 0).otherwise(F.signum(value).cast("long") * abs_bucket)
