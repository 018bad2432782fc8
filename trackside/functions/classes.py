"""Conversions between class names, indices and probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column
from trackside.functions.literals import string_array_literal


def index_of(value: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the zero-based index of `value` in `names`; -1 if not found, null for null input."""
    return (F.array_position(string_array_literal(names), as_column(value)) - 1).cast(
        "int"
    )


def most_likely_class(
    probabilities: Sequence[ColumnOrName], class_names: Sequence[str]
) -> Column:
    """Return the class name with the highest probability, choosing the first on ties."""
    proba_array = F.array(*probabilities)
    return F.element_at(
        string_array_literal(class_names),
        F.array_position(proba_array, F.array_max(proba_array)).cast("int"),
    )
