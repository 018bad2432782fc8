"""Training samples with preprocessed features and balanced class weights."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.domain import FEATURES, TARGET
from trackside.errors import UnusableDataError
from trackside.functions.classes import index_of
from trackside.functions.literals import doubles
from trackside.learning.grid import BIN_COLUMNS, N_BINS, Grid, fit_bin_edges
from trackside.learning.preparation import (
    COUNT_COLUMN,
    LEVEL_COLUMNS,
    Preparation,
    count_duplicates,
    fit_preparations,
)
from trackside.session import run_concurrently
from trackside.sources.scratch import checkpoint, materialize

FOLD = "fold"

# At this many deduplicated rows or more, materializing a copy per fold costs more than it saves.
_TOO_MANY_TO_COPY = 200_000


@dataclass(frozen=True)
class TrainingSample:
    """Deduplicated, prepared and binned training rows, with their fitted preparation and grid.

    Each row has its class index as `label` and the total weight of its duplicates as `weight`.
    `left_out` holds the validation fold's rows, with the same schema.
    """

    rows: DataFrame
    left_out: DataFrame
    class_names: tuple[str, ...]
    class_weights: tuple[float, ...]
    n_rows: int
    total_weight: float
    preparation: Preparation
    grid: Grid | None

    @cached_property
    def _cells(self) -> DataFrame:
        keys = [
            "is_left_out",
            TARGET,
            "cell",
            "label",
            *BIN_COLUMNS.values(),
            *LEVEL_COLUMNS.values(),
        ]
        grouped = self.rows.unionByName(self.left_out).groupBy(*keys)
        return checkpoint(
            grouped.agg(
                F.max(FOLD).alias(FOLD), F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)
            )
        )

    def cells(self) -> DataFrame:
        """Return training row counts per grid cell and class, computed once for all tree models."""
        return self._cells.filter("not is_left_out").drop("is_left_out", FOLD, TARGET)

    def left_out_cells(self) -> DataFrame:
        return self._cells.filter("is_left_out")


def balanced_weights(class_sizes: Mapping[str, int]) -> dict[str, float]:
    """Return row weights by class, such that class totals are equal and the mean weight is 1."""
    total = sum(class_sizes.values())
    return {
        name: total / (len(class_sizes) * size)
        for name, size in sorted(class_sizes.items())
    }


def build_full_sample(rows: DataFrame, n_bins: int = N_BINS) -> TrainingSample:
    """Build a training sample from all rows, which must contain the six features and the target."""
    return build_fold_samples(rows.withColumn(FOLD, F.lit(-1)), 0, n_bins)[0]


def build_fold_samples(
    rows: DataFrame, n_folds: int, n_bins: int = N_BINS
) -> list[TrainingSample]:
    """Build one training sample per held-out fold, then one of all rows, scanning the input once.

    Each sample's preparation is fitted on its own training rows only, though all share the same
    passes. Class weights come from all rows. `n_bins=0` skips the grid, which only trees need.
    """
    counts_df = materialize(count_duplicates(rows, FOLD, TARGET))
    sizes_by_scope = _class_sizes(counts_df, n_folds)
    weights = balanced_weights(sizes_by_scope[-1])
    row_weight = doubles(weights.values())[index_of(TARGET, list(weights))]
    counts_df = counts_df.withColumn("weight", F.col(COUNT_COLUMN) * row_weight)

    exploded_df = counts_df.selectExpr(
        "*", f"explode(array_remove(sequence(0, {n_folds}), {FOLD})) scope"
    )
    preparations, bin_edges = run_concurrently(
        rows.sparkSession,
        lambda: fit_preparations(exploded_df, len(sizes_by_scope)),
        lambda: fit_bin_edges(exploded_df, n_bins) if n_bins else None,
    )
    grids = [
        Grid.of(p, bin_edges[scope]) if n_bins else None
        for scope, p in enumerate(preparations)
    ]

    def prepare_scope(scope: int) -> DataFrame:
        extra_columns = {
            "label": index_of(TARGET, sorted(sizes_by_scope[scope])),
            "is_left_out": F.expr(f"{FOLD} = {scope}"),
            "scope": F.lit(scope),
        }
        prepared_df = preparations[scope].apply(counts_df)
        if n_bins:
            prepared_df = grids[scope].apply(prepared_df)
        return prepared_df.withColumns(extra_columns).drop(*FEATURES)

    scope_dfs = list(map(prepare_scope, range(len(sizes_by_scope))))
    if n_folds and counts_df.count() < _TOO_MANY_TO_COPY:
        # On small datasets, the hyperparameter search rereads each fold for every setting.
        materialized_df = materialize(reduce(DataFrame.unionByName, scope_dfs), "scope")
        scope_dfs = [
            materialized_df.filter(f"scope = {scope}")
            for scope in range(len(sizes_by_scope))
        ]
    return [
        TrainingSample(
            rows=scope_dfs[scope].filter("not is_left_out"),
            left_out=scope_dfs[scope].filter(
                "is_left_out" if scope < n_folds else "false"
            ),
            class_names=tuple(sorted(class_sizes)),
            class_weights=tuple(weights[name] for name in sorted(class_sizes)),
            n_rows=class_sizes.total(),
            total_weight=sum(
                class_sizes[name] * weights[name] for name in sorted(class_sizes)
            ),
            preparation=preparations[scope],
            grid=grids[scope],
        )
        for scope, class_sizes in enumerate(sizes_by_scope)
    ]


def _class_sizes(counts_df: DataFrame, n_folds: int) -> list[Counter]:
    sizes_by_scope = [Counter() for _ in range(n_folds + 1)]
    for fold, name, count in (
        counts_df.groupBy(FOLD, TARGET).sum(COUNT_COLUMN).collect()
    ):
        for scope in set(range(n_folds + 1)) - {fold}:
            sizes_by_scope[scope][name] += count
    if not all(sizes_by_scope):
        raise UnusableDataError("there are too few labelled rows to fit a model on")
    return sizes_by_scope
