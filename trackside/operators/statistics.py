"""Descriptive statistics of numeric columns. Values must be finite or null; nulls are skipped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column
from trackside.operators.quantiles import exact_quantiles
from trackside.operators.reports import build_fixed_report
from trackside.sources.literals import literal_table

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

# A value within this tolerance of a bin edge or an outlier bound is treated as equal to it.
_EDGE_TOLERANCE = 1e-9


def _population_stddev(column: ColumnOrName) -> Column:
    """Return an aggregate for the population standard deviation, null for a constant column.

    Merging partial aggregates across tasks can give a constant column a tiny nonzero deviation.
    """
    return F.when(F.min(column) < F.max(column), F.stddev_pop(column))


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return an aggregate for the Pearson correlation over rows where both values are non-null.

    The result is null if either column is constant, a case where Spark's `corr` fails in ANSI mode.
    """
    x = F.when(F.isnotnull(right), as_column(left))
    y = F.when(F.isnotnull(left), as_column(right))
    corr = F.try_divide(
        F.covar_pop(x, y), _population_stddev(x) * _population_stddev(y)
    )
    return F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)


def compute_scaling_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return each column's mean and population stddev. The stddev is None for constant columns."""
    stats = df.agg(
        *(F.struct(F.avg(name), _population_stddev(name)) for name in columns)
    ).first()
    return dict(zip(columns, map(tuple, stats), strict=True))


def z_scores(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return `<column>_z` z-score expressions using the population stddev; 0 if constant."""
    return {
        f"{name}_z": (
            (F.col(name) - mean) / stddev if stddev else F.when(F.isnotnull(name), 0.0)
        )
        for name, (mean, stddev) in compute_scaling_stats(df, columns).items()
    }


def with_z_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the `z_scores` columns, using statistics computed from `df` itself."""
    return df.withColumns(z_scores(df, columns))


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[Column]]:
    """Compute each column's exact quantiles and return them as literals for a later pass."""
    result = exact_quantiles(df, [], columns, probabilities).first()
    return {
        name: [F.lit(value).cast("double") for value in result[name]]
        for name in columns
    }


def column_quantile(df: DataFrame, column: str, probability: float) -> Column:
    """Compute one exact quantile of a column and return it as a literal."""
    return column_quantiles(df, [column], [probability])[column][0]


def describe(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return row and non-null counts, mean, sample stddev, min, max and percentiles per column."""
    quantiles = column_quantiles(df, columns, [p / 100 for p in percentiles])
    report_rows = (
        {
            "column_name": name,
            "n_rows": F.count("*"),
            "n": F.count(name),
            "mean": F.avg(name),
            "std": F.stddev_samp(name),
            "min": F.min(name).cast("double"),
            **{
                f"p{p}": value
                for p, value in zip(percentiles, quantiles[name], strict=True)
            },
            "max": F.max(name).cast("double"),
        }
        for name in columns
    )
    return build_fixed_report(df, report_rows)


def box_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return box plot statistics per column: quartiles, whisker ends and outlier counts."""
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75])

    def build_row(name: str) -> dict:
        value = F.col(name)
        q1, median, q3 = quartiles[name]
        margin = WHISKER_IQR_MULTIPLIER * (q3 - q1) + _EDGE_TOLERANCE
        inlier = F.when(value.between(q1 - margin, q3 + margin), value)
        return {
            "column_name": name,
            "n": F.count(value),
            "q1": q1,
            "median": median,
            "q3": q3,
            "whisker_low": F.min(inlier),
            "whisker_high": F.max(inlier),
            "n_below": F.count_if(value < q1 - margin),
            "n_above": F.count_if(value > q3 + margin),
        }

    return build_fixed_report(df, map(build_row, columns))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of every ordered pair of columns, excluding nulls pairwise."""
    report_rows = (
        {
            "column_a": a,
            "column_b": b,
            "n": F.count_if(F.isnotnull(a) & F.isnotnull(b)),
            "correlation": correlation(*sorted((a, b))),
        }
        for a in columns
        for b in columns
    )
    return build_fixed_report(df, report_rows)


def histograms(df: DataFrame, wanted: Sequence[tuple[str, int]]) -> DataFrame:
    """Compute an equal-width histogram for each (column, bin count) pair in `wanted`.

    Bins span the column's range, with the maximum in the last bin, and empty bins are included.
    A column with no non-null values produces no histogram.
    """
    bounds = df.agg(*(F.struct(F.min(name), F.max(name)) for name, _ in wanted)).first()
    bin_exprs, bin_rows = [], []
    for hist_id, ((name, n_bins), (low, high)) in enumerate(
        zip(wanted, bounds, strict=True)
    ):
        index = F.lit(0)
        if low != high:
            index = F.floor(
                n_bins * (F.col(name) - low) / (high - low) + _EDGE_TOLERANCE
            )
        bin_exprs.append(
            F.when(F.isnotnull(name), F.least(index, F.lit(n_bins - 1)).cast("int"))
        )
        if low is not None:
            edges = [low + step * (high - low) / n_bins for step in range(n_bins + 1)]
            bin_rows += [
                (hist_id, name, n_bins, b, edges[b], edges[b + 1])
                for b in range(n_bins)
            ]

    counts = (
        df.select(F.posexplode(F.array(*bin_exprs)).alias("histogram", "bin"))
        .groupBy("histogram", "bin")
        .count()
    )
    all_bins = literal_table(
        df.sparkSession,
        bin_rows,
        "histogram int, column_name string, n_bins int, bin int,"
        " lower_edge double, upper_edge double",
    )
    return all_bins.join(counts, ["histogram", "bin"], "left").select(
        *all_bins.columns[1:], F.coalesce("count", F.lit(0)).alias("n")
    )
