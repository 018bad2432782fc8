"""Feature binning used to train and score all tree models.

Numeric features are binned and countries are encoded as categorical levels, so each row maps to
one cell of a grid whose size is independent of the row count. Rows in the same cell are
indistinguishable to a tree.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.domain import NUMERIC_FEATURES
from trackside.functions.literals import sql_double
from trackside.functions.numbers import magnitude_bucket
from trackside.learning.preparation import LEVEL_COLUMNS, SCALED_COLUMNS, Preparation

N_BINS = 32

# The bin column that `Grid.apply` adds for each numeric feature.
BIN_COLUMNS = {name: f"{name}_bin" for name in NUMERIC_FEATURES}

# Bin edges are fitted at a relative precision of about 1 / _CUT_RESOLUTION.
_CUT_RESOLUTION = 512


class CandidateSplits(NamedTuple):
    """Candidate tree splits, stored as parallel arrays ordered by feature.

    Bins are indexed consecutively across all columns. A split routes a cell to the right child
    if its bin in `column` is in the range [`low`, `high`).
    """

    feature: np.ndarray
    threshold: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class Grid:
    """Interior bin edges of scaled numeric features and level counts of categorical features."""

    cuts: list[list[float]]
    n_levels: list[int]

    @classmethod
    def of(cls, preparation: Preparation, raw_edges: dict[str, list[float]]) -> "Grid":
        """Build a grid for prepared rows from unscaled upper bin edges."""
        edges = [
            [(edge - scaling.mean) / scaling.scale for edge in raw_edges.get(name, [])]
            for name, scaling in preparation.numeric.items()
        ]
        return cls(
            edges,
            [len(encoding.levels) for encoding in preparation.categorical.values()],
        )

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of codes per feature. Categorical code 0 represents an unknown country."""
        return (
            *(len(edges) + 1 for edges in self.cuts),
            *(n + 1 for n in self.n_levels),
        )

    @property
    def most_bins(self) -> int:
        """The maximum cardinality of any model input, counting two for a one-hot indicator."""
        return max(2, *(len(edges) + 1 for edges in self.cuts))

    @cached_property
    def splits(self) -> CandidateSplits:
        shape, n_numeric = self.shape, len(self.cuts)
        offsets = np.cumsum([0, *shape])
        candidates = [
            (
                column,
                threshold,
                column,
                offsets[column] + threshold + 1,
                offsets[column + 1],
            )
            for column in range(n_numeric)
            for threshold in range(shape[column])
        ]
        categorical_columns = range(n_numeric, len(shape))
        levels = [
            (c, offsets[c] + n) for c in categorical_columns for n in range(1, shape[c])
        ]
        candidates += [
            (n, 0, c, low, low + 1) for n, (c, low) in enumerate(levels, n_numeric)
        ]
        return CandidateSplits(*np.transpose(candidates))

    def apply(self, prepared_df: DataFrame) -> DataFrame:
        """Add the `BIN_COLUMNS` and the flattened `cell` index to prepared rows."""
        features = zip(
            BIN_COLUMNS.values(), SCALED_COLUMNS.values(), self.cuts, strict=True
        )
        bins = {
            name: F.expr(_bisect_sql(scaled, edges)) for name, scaled, edges in features
        }
        cell_sql = "0L"
        codes = [*bins, *(f"{level} + 1" for level in LEVEL_COLUMNS.values())]
        for code, size in zip(codes, self.shape, strict=True):
            cell_sql = f"({cell_sql}) * {size} + {code}"
        return prepared_df.withColumns(bins).withColumn("cell", F.expr(cell_sql))

    def encode(self, cells: np.ndarray) -> np.ndarray:
        """Return one feature row per cell: numeric bins, then one-hot encoded countries."""
        codes = np.unravel_index(cells, self.shape)
        bins = codes[: len(self.cuts)]
        countries = codes[len(self.cuts) :]
        indicators = [
            code[:, None] == np.arange(1, n + 1)
            for code, n in zip(countries, self.n_levels, strict=True)
        ]
        return np.column_stack([*(code.astype(np.uint8) for code in bins), *indicators])


def _bisect_sql(column: str, edges: list[float], offset: int = 0) -> str:
    """Build a binary search SQL expression that counts the bin edges below a column's value."""
    if not edges:
        return str(offset)
    middle = len(edges) // 2
    lower = _bisect_sql(column, edges[:middle], offset)
    upper = _bisect_sql(column, edges[middle + 1 :], offset + middle + 1)
    return f"if({column} > {sql_double(edges[middle])}, {upper}, {lower})"


def fit_bin_edges(
    weighted_df: DataFrame, n_bins: int
) -> dict[int, dict[str, list[float]]]:
    """Compute weighted quantile bin edges for each `scope` and numeric feature.

    Bins have roughly equal total `weight`, so class weighting gives the rare long journeys their
    own bins. A low-cardinality feature gets one bin per distinct value.
    """
    if not 2 <= n_bins <= 256:
        raise ValueError("a number needs between 2 and 256 bins")
    feature_window = Window.partitionBy("scope", "feature")
    ordered_window = feature_window.orderBy("top")
    weight_below = F.sum("weight").over(ordered_window) - F.col("weight")
    quantile = weight_below / F.sum("weight").over(feature_window)
    # Round so that floating-point summation order cannot move a value across a bin edge.
    quantile_bin = F.least(F.floor(F.round(quantile * n_bins, 6)), F.lit(n_bins - 1))
    is_low_cardinality = F.count("*").over(feature_window) <= n_bins
    bounds_df = (
        weighted_df.unpivot(
            ["scope", "weight"], list(NUMERIC_FEATURES), "feature", "value"
        )
        .dropna()
        .groupBy("scope", "feature", magnitude_bucket("value", _CUT_RESOLUTION))
        .agg(F.sum("weight").alias("weight"), F.max("value").alias("top"))
        .withColumn(
            "bin",
            F.when(is_low_cardinality, F.rank().over(ordered_window)).otherwise(
                quantile_bin
            ),
        )
        .groupBy("scope", "feature", "bin")
        .agg(F.max("top").alias("top"))
        .groupBy("scope", "feature")
        .agg(F.sort_array(F.collect_list("top")))
    )
    edges = defaultdict(dict)
    for scope, name, upper_bounds in bounds_df.collect():
        edges[scope][name] = upper_bounds[:-1]
    return edges
