"""Departure time parsing and night service flags based on hour or train type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.domain import NIGHT_START_HOUR, NIGHT_END_HOUR
from trackside.functions import ColumnOrName, as_column

# H:M:S with one or two digits each, up to 23:59:59.
_TIME_OF_DAY_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def decimal_hour(time: ColumnOrName) -> Column:
    """Parse a strict H:M:S string as `hour + minute / 60`; null for any other input."""
    hour = F.substring_index(time, ":", 1).try_cast("int")
    minute = F.substring_index(F.substring_index(time, ":", 2), ":", -1).try_cast("int")
    return F.when(as_column(time).rlike(_TIME_OF_DAY_PATTERN), hour + minute / 60.0)


def database_hour(time: ColumnOrName) -> Column:
    """Parse a database HH:MM:SS time as a decimal hour, ignoring any fraction or time zone."""
    return decimal_hour(F.substring(time, 1, len("HH:MM:SS")))


def _is_night_hour(hour: ColumnOrName) -> Column:
    hour = as_column(hour)
    return (hour >= NIGHT_START_HOUR) | (hour < NIGHT_END_HOUR)


def night_by_hour(hour: ColumnOrName) -> Column:
    """Return 1 for a night departure, else 0. A null hour counts as night, as in model training."""
    return F.coalesce(_is_night_hour(hour), F.lit(True)).cast("int")


def night_by_type(label: ColumnOrName) -> Column:
    """Return 1 if the train type is exactly `nuit` and 0 for anything else, including null."""
    return as_column(label).eqNullSafe("nuit").cast("int")


def train_type(hour: ColumnOrName) -> Column:
    """Return `nuit` or `jour` based on the departure hour, or null if the hour is null."""
    is_night = _is_night_hour(hour)
    return F.when(is_night, "nuit").when(~is_night, "jour")
