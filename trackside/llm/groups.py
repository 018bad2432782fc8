"""Skew-tolerant group aggregates and prefix sums using built-in Spark functions.

Both salt each group into hash buckets and pre-aggregate the buckets, so a task that processes a
whole group only sees one row per bucket.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName

_BUCKETS_PER_PARTITION = 2


def salt_bucket(spark: SparkSession, hash_col: ColumnOrName) -> Column:
    """Return enough leading bits of a 64-bit hash to spread a group over all shuffle partitions."""
    n_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return F.shiftright(hash_col, 65 - n_buckets.bit_length())


def with_group_totals(
    df: DataFrame,
    group_col: str,
    hash_col: ColumnOrName,
    **aggregations: tuple[Callable[[ColumnOrName], Column], ColumnOrName],
) -> DataFrame:
    """Add group aggregates to each row, given as `name=(F.sum, column)` or with `F.min`/`F.max`.

    `group_col` must be non-null, and `hash_col` must be a hash that varies within each group.
    """
    df = df.withColumn("_part", salt_bucket(df.sparkSession, hash_col))
    partials = df.groupBy(group_col, "_part").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    group_window = Window.partitionBy(group_col)
    totals = {
        name: agg_fn(name).over(group_window)
        for name, (agg_fn, _) in aggregations.items()
    }
    return df.join(partials.withColumns(totals), [group_col, "_part"]).drop("_part")


def with_prefix_sum(
    df: DataFrame,
    name: str,
    weight: Column,
    group_col: str,
    hash_col: ColumnOrName,
    *tiebreakers: str,
) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of `weight` within each group.

    `group_col` must be non-null. Rows are ordered by `hash_col`, a 64-bit hash, and then by
    `tiebreakers`. The result does not depend on the number of partitions.
    """
    df = df.withColumns(
        {"_part": salt_bucket(df.sparkSession, hash_col), "_weight": weight}
    )
    partials = df.groupBy(group_col, "_part").agg(F.sum("_weight").alias("_weight"))
    bucket_offset = window_prefix_sum("_weight", [group_col], ["_part"]).alias(
        "_earlier"
    )
    local_prefix_sum = window_prefix_sum(
        "_weight", [group_col, "_part"], [hash_col, *tiebreakers]
    )
    return (
        df.join(
            partials.select(group_col, "_part", bucket_offset), [group_col, "_part"]
        )
        .withColumn(name, F.col("_earlier") + local_prefix_sum)
        .drop("_part", "_weight", "_earlier")
    )


def window_prefix_sum(
    weight: str, keys: list[str], order_by: list[ColumnOrName]
) -> Column:
    """Return the exclusive prefix sum of `weight` per group. Only suitable for small groups."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - F.col(weight)
