"""Exact medians and percentiles per group, without ever holding a group's values in one task.

Spark's built-in `percentile` keeps all the distinct values of a group in one aggregation buffer.
This module first counts values in narrow ordered buckets. The counts locate the bucket containing
each target rank, and only buckets with several distinct values are refined in a further pass.
Whole-minute values need one pass over the rows, and no input needs more than three.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.literals import sql_double
from trackside.functions.numbers import magnitude_bucket
from trackside.sources.scratch import checkpoint

# A coarse bucket spans about a million fine buckets, and a fine bucket spans at most about a
# million distinct doubles.
BUCKET_RESOLUTIONS = (2**13, 2**33)

# Maximum number of eight-byte bucket hashes to broadcast to filter out rows in resolved buckets.
_MAX_BROADCAST_BUCKETS = 1_000_000

# A bucket has `_size` values from `_low` to `_high`, preceded by `_before` of its group's `_total`.
# Its first and last ranks need no refinement, since they are its minimum and maximum.
_CONTAINS_RANK = "exists(_ranks, r -> r >= _before and r < _before + _size)"
_NEEDS_REFINEMENT = (
    "_low < _high and exists(_ranks, r -> r > _before and r < _before + _size - 1)"
)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fractions: Sequence[float],
    copies: str | None = None,
) -> DataFrame:
    """Return one row per group with its keys, `n_rows`, and an array of quantiles per column.

    A quantile is the value at position `fraction * (n - 1)` among the column's non-null values,
    interpolated linearly, or null if there are none. Values must be finite. Without keys the
    result is always one row. `copies` optionally names a column of frequency weights.
    """
    value_array = F.array(*(F.col(name).cast("double") for name in columns))
    weight = (F.col(copies) if copies else F.lit(1)).alias("_copies")
    values = rows.select(
        *keys, weight, F.posexplode(value_array).alias("_column", "_value")
    )
    resolved = _resolve_buckets(values, [*keys, "_column"], fractions)
    # Each group has at most two buckets left per column and fraction.
    bucket = F.struct("_column", "_total", "_before", "_size", "_low", "_high")
    groups = resolved.groupBy(*keys).agg(
        F.coalesce(F.max("n_rows"), F.lit(0)).alias("n_rows"),
        F.collect_list(bucket).alias("_buckets"),
    )
    quantiles = (
        _interpolate_quantiles(index, fractions).alias(name)
        for index, name in enumerate(columns)
    )
    return groups.select(*keys, "n_rows", *quantiles)


def exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    copies: str | None = None,
) -> DataFrame:
    """Return each group's keys, `n_rows` and medians. `medians` maps output to input columns."""
    groups = exact_quantiles(rows, keys, list(medians.values()), [0.5], copies)
    median_columns = (F.col(column)[0].alias(name) for name, column in medians.items())
    return groups.select(*keys, "n_rows", *median_columns)


def _resolve_buckets(
    values: DataFrame, group: list[str], fractions: Sequence[float]
) -> DataFrame:
    """Return the buckets containing the target ranks, refined until those values are known."""
    levels = [
        magnitude_bucket("_value", resolution) for resolution in BUCKET_RESOLUTIONS
    ]
    levels.append(F.col("_value"))
    is_unresolved = F.expr(_NEEDS_REFINEMENT)

    passes = [checkpoint(_build_initial_buckets(values, group, levels[0], fractions))]
    for coarse, fine in pairwise(levels):
        unresolved = passes[-1].filter(is_unresolved)
        n_unresolved = unresolved.count()
        if n_unresolved == 0:
            break
        candidates = values.withColumn("_parent", coarse)
        if n_unresolved <= _MAX_BROADCAST_BUCKETS:
            bucket_hashes = unresolved.select(
                F.xxhash64(*group, "_bucket").alias("_mark")
            )
            matches_hash = F.xxhash64(*group, "_parent") == F.col("_mark")
            candidates = candidates.join(
                F.broadcast(bucket_hashes), matches_hash, "left_semi"
            )
        passes.append(checkpoint(_refine_buckets(candidates, group, fine, unresolved)))
    return reduce(DataFrame.unionByName, (p.drop("_bucket") for p in passes)).filter(
        ~is_unresolved
    )


def _build_initial_buckets(
    values: DataFrame, group: list[str], bucket: Column, fractions: Sequence[float]
) -> DataFrame:
    group_window = Window.partitionBy(*group)
    positions = [f"{sql_double(fraction)} * (_total - 1)" for fraction in fractions]
    ranks = F.expr(f"array({', '.join(f'floor({p}), ceil({p})' for p in positions)})")
    buckets = _count_buckets(values, group, bucket).withColumns(
        {
            "n_rows": F.sum("_rows").over(group_window),
            "_total": F.sum("_size").over(group_window),
            "_before": _count_preceding_values(group),
        }
    )
    return _filter_target_buckets(buckets.withColumn("_ranks", ranks), group)


def _refine_buckets(
    values: DataFrame, group: list[str], bucket: Column, parents: DataFrame
) -> DataFrame:
    parent_keys = [*group, "_parent"]
    # Join on a struct for null-safe key matching. Aggregate before the join to avoid key skew.
    parents = parents.withColumnRenamed("_bucket", "_parent").select(
        F.struct(*parent_keys).alias("_within"), "n_rows", "_total", "_ranks", "_before"
    )
    buckets = (
        _count_buckets(values, parent_keys, bucket)
        .withColumn("_within", F.struct(*parent_keys))
        .join(parents, "_within")
        .withColumn("_before", F.col("_before") + _count_preceding_values(["_within"]))
    )
    return _filter_target_buckets(buckets, group)


def _count_buckets(values: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    return values.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.nvl2("_value", "_copies", F.lit(0))).alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _count_preceding_values(keys: list[str]) -> Column:
    return F.sum("_size").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col(
        "_size"
    )


def _filter_target_buckets(buckets: DataFrame, group: list[str]) -> DataFrame:
    """Keep the buckets that contain a target rank. An all-null group keeps its null bucket."""
    return buckets.filter(f"_total = 0 or {_CONTAINS_RANK}").select(
        *group,
        "n_rows",
        "_total",
        "_ranks",
        "_bucket",
        "_before",
        "_size",
        "_low",
        "_high",
    )


def _interpolate_quantiles(column_index: int, fractions: Sequence[float]) -> Column:
    """Interpolate a column's quantiles from its group's resolved `_buckets`."""
    buckets = f"filter(_buckets, b -> b._column = {column_index})"

    def value_at(rank: str) -> str:
        matching = f"filter({buckets}, b -> {rank} >= b._before and {rank} < b._before + b._size)"
        return f"get(transform({matching}, b -> if({rank} = b._before, b._low, b._high)), 0)"

    fractions_sql = ", ".join(map(sql_double, fractions))
    positions = (
        f"transform(array({fractions_sql}), f -> f * (get({buckets}, 0)._total - 1))"
    )
    lower = value_at("floor(p)")
    upper = value_at("ceil(p)")
    return F.expr(
        f"transform({positions}, p -> {lower} + ({upper} - {lower}) * (p - floor(p)))"
    )
