"""Column expressions that use only Spark built-ins and behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a `Column` given either a column or its name, as Spark's built-in functions allow."""
    return F.col(column) if isinstance(column, str) else column
