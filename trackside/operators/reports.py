"""Build reports from aggregates: fixed sets of rows and top-N rankings."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName


def to_struct_array(row_specs: Iterable[Mapping[str, Any]]) -> Column:
    """Build an array with one struct per spec. A spec maps field names to columns or literals."""
    return F.array(
        *(
            F.struct(*(F.lit(cell).alias(name) for name, cell in spec.items()))
            for spec in row_specs
        )
    )


def build_fixed_report(
    df: DataFrame, row_specs: Iterable[Mapping[str, Any]], keys: Sequence[str] = ()
) -> DataFrame:
    """Build a report with predefined rows whose cells are aggregates or literals.

    All cells are computed in one pass. Each group gets every report row, even those with no
    matching data. Without keys, an empty input also produces every row.
    """
    report = df.groupBy(*keys).agg(to_struct_array(row_specs).alias("_lines"))
    return report.select(*keys, F.inline("_lines"))


def top_n(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first `n` rows in the given order, with a leading 1-based `rank` column."""
    # Apply the limit first so the unpartitioned window processes at most `n` rows.
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_n_per_group(
    df: DataFrame, key: str, n: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank` column.

    Spark applies the limit in each task before the shuffle, so large groups are not fully shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def round_doubles(df: DataFrame, decimals: int) -> DataFrame:
    """Round every double column half to even, for display."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: F.bround(name, decimals) for name in double_columns})
