"""Train many boosted models in shared Spark jobs, instead of Spark ML's job per model and level.

Blocks of cells are cached on the executors along with their margins for every model. A single job
aggregates residuals by node and bin for the current level of all trees, across samples, classes
and hyperparameter settings. Only these histograms are collected to the driver, which splits the
nodes using Spark ML's rules.

Weights and weighted residuals use fixed-point values, so their sums are exact and the trees do not
depend on how the cells are partitioned. Ties between splits resolve to the first candidate.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trackside.learning.ensembles import cell_counts, check_node_limit
from trackside.learning.grid import Grid
from trackside.learning.preparation import COUNT_COLUMN
from trackside.learning.samples import TrainingSample
from trackside.learning.trees import LEAF, Trees
from trackside.sources.scratch import checkpoint

# (learning rate, max depth)
SeriesKey = tuple[float, int]

# A sample's total weight in fixed-point units. Residuals are at most 4 in magnitude, so any
# weighted sum of them is exactly representable as a double.
_WEIGHT_SCALE = 2.0**50

# A split must reduce the residual variance by more than floating-point rounding error.
_MIN_GAIN = np.finfo(float).eps

_CELLS_PER_BLOCK = 20_000
_FEWEST_TASKS = 3
_ROUNDS_PER_CHECKPOINT = 20


class _Block(NamedTuple):
    """A block of one sample's cells. `bins` has a row per column and `margins` a row per model."""

    sample: int
    bins: np.ndarray
    weights: np.ndarray
    signs: np.ndarray
    margins: np.ndarray


class _RoutingTable(NamedTuple):
    """Lookup arrays for traversing a sample's partially built trees. Leaves point to themselves."""

    n_trees: int
    depth: int
    first_child: np.ndarray
    column: np.ndarray
    low: np.ndarray
    width: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each cell in each tree."""
        nodes = np.arange(self.n_trees)[:, None]
        cells = np.arange(bins.shape[1])
        offsets = self.column.astype(int) * len(cells)
        first_child = self.first_child.astype(int)
        for _ in range(self.depth):
            # Bins are unsigned, so a bin below `low` wraps around and fails the width check.
            relative_bins = bins.take(offsets.take(nodes) + cells) - self.low.take(
                nodes
            )
            nodes = first_child.take(nodes) + (relative_bins < self.width.take(nodes))
        return np.broadcast_to(nodes, (self.n_trees, len(cells)))


class _BoostingRound:
    """The trees added to a sample's models in one boosting round, with nodes in level order.

    Histograms are computed only for the lower-weight sibling of each pair (`measured`). The other
    sibling's histogram is derived by subtraction from the parent's.
    """

    def __init__(
        self, sample: TrainingSample, series: Sequence[SeriesKey], is_first: bool
    ):
        self._sample = sample
        self._splits = sample.grid.splits
        rates, self._depths = np.repeat(series, len(sample.class_names), axis=0).T
        self._rates = np.ones(len(rates)) if is_first else rates
        self.model = self.measured = np.arange(len(rates))
        self._split = np.full(len(rates), LEAF)
        self._first_child = np.arange(len(rates))
        self._mean, self._gain = np.zeros((2, len(rates)))
        self._siblings, self._depth = np.zeros(0, int), 0
        self._parents = np.zeros((2, 0, sum(sample.grid.shape)), np.int64)

    @property
    def histogram_shape(self) -> tuple[int, int, int]:
        return 2, len(self.measured), self._parents.shape[2]

    def routes(self) -> _RoutingTable:
        column, low, high = (field[self._split] for field in self._splits[2:])
        conditions = np.array(
            [column, low, (high - low) * (self._split != LEAF)], np.uint16
        )
        return _RoutingTable(
            len(self._rates),
            self._depth,
            self._first_child.astype(np.int32),
            *conditions,
        )

    def steps(self) -> np.ndarray:
        """Return the margin update that each node would contribute as a leaf."""
        return self._mean * self._rates[self.model]

    def deepen(self, histograms: np.ndarray) -> None:
        """Split the current level, given the `measured` nodes' weight and residual histograms."""
        nodes = np.concatenate([self.measured, self._siblings])
        sibling_histograms = self._parents - histograms[:, : len(self._siblings)]
        histograms = np.concatenate([histograms, sibling_histograms], axis=1)
        split, gain, child_sums = _best_splits(histograms, self._sample.grid)
        weights, residuals = child_sums.sum(axis=2)
        self._mean[nodes] = residuals / weights

        remaining_depth = self._depths[self.model[nodes]] - self._depth
        to_split = np.flatnonzero((gain > _MIN_GAIN) & (remaining_depth > 0))
        parents = nodes[to_split]
        left = len(self.model) + 2 * np.arange(len(to_split))
        self._split[parents], self._first_child[parents] = split[to_split], left
        self._gain[parents] = (gain * weights)[to_split]

        (weights, residuals), children = child_sums[:, to_split], len(
            self.model
        ) + np.arange(2 * len(to_split))
        self.model = np.append(self.model, self.model[parents].repeat(2))
        self._split = np.append(self._split, np.full(len(children), LEAF))
        self._first_child = np.append(self._first_child, children)
        self._mean = np.append(self._mean, residuals / weights)
        self._gain = np.append(self._gain, np.zeros(len(children)))

        lighter = weights.argmin(axis=1)
        can_grow = remaining_depth[to_split] > 1
        self.measured, self._siblings = (left + lighter)[can_grow], (
            left + 1 - lighter
        )[can_grow]
        self._parents, self._depth = histograms[:, to_split[can_grow]], self._depth + 1

    def trees(self) -> Trees:
        """Return this round's trees, with node values in log odds (twice the margin)."""
        n_classes = len(self._sample.class_names)
        is_leaf = self._split == LEAF
        return Trees(
            roots=np.arange(len(self._rates)),
            feature=np.where(is_leaf, LEAF, self._splits.feature[self._split]).astype(
                np.int32
            ),
            threshold=self._splits.threshold[self._split].astype(np.uint8),
            children=self._first_child[:, None] + [0, 1],
            value=2 * self.steps()[:, None] * np.eye(n_classes)[self.model % n_classes],
            gain=self._gain * (self._sample.total_weight / _WEIGHT_SCALE),
        )


def boost_jointly(
    samples: Sequence[TrainingSample], n_rounds: Mapping[SeriesKey, int]
) -> dict[tuple[SeriesKey, int, int], Trees]:
    """Fit trees for each (series, sample index, label) whose outputs sum to the class log odds."""
    # Sort by descending round count so that finished models can be sliced off the end.
    n_rounds = dict(sorted(n_rounds.items(), key=lambda item: -item[1]))
    fitted = [[] for _ in samples]
    node_counts = [
        np.zeros(len(n_rounds) * len(sample.class_names), int) for sample in samples
    ]
    for rounds in _iter_boosting_rounds(samples, n_rounds):
        for i, round_ in enumerate(rounds):
            node_counts[i] += np.bincount(round_.model, minlength=len(node_counts[i]))
            check_node_limit(node_counts[i].max(), 1 / len(samples[i].class_names))
            fitted[i].append((round_.trees(), round_.model))
    ensembles = {}
    for i, sample in enumerate(samples):
        trees, models = zip(*fitted.pop(0), strict=True)
        trees = Trees.joined(trees)
        models = np.concatenate(models)
        for model, (series, label) in enumerate(
            product(n_rounds, range(len(sample.class_names)))
        ):
            ensembles[series, i, label] = _select_trees(trees, models == model)
    return ensembles


def _select_trees(trees: Trees, mask: np.ndarray) -> Trees:
    new_indices = np.cumsum(mask) - 1
    selected = Trees(
        new_indices[trees.roots[mask[trees.roots]]], *(a[mask] for a in trees[1:])
    )
    return selected._replace(children=new_indices.take(selected.children, mode="clip"))


def _iter_boosting_rounds(
    samples: Sequence[TrainingSample], n_rounds: Mapping[SeriesKey, int]
) -> Iterator[list[_BoostingRound]]:
    """Run each boosting round and yield its completed trees for every sample."""
    cached_rdds = [
        _build_blocks(samples, len(n_rounds)).persist(StorageLevel.MEMORY_AND_DISK)
    ]
    try:
        for round_idx in range(max(n_rounds.values())):
            active_series = [
                key for key, limit in n_rounds.items() if round_idx < limit
            ]
            rounds = [
                _BoostingRound(sample, active_series, round_idx == 0)
                for sample in samples
            ]
            while any(len(r.measured) for r in rounds):
                sample_histograms = _histograms(cached_rdds[-1], rounds, round_idx == 0)
                for round_, histograms in zip(rounds, sample_histograms, strict=True):
                    round_.deepen(histograms)
            yield rounds
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            update = partial(
                _update_margins, moves=[(r.routes(), r.steps()) for r in rounds]
            )
            cached_rdds.append(
                cached_rdds[-1].map(update).persist(StorageLevel.MEMORY_AND_DISK)
            )
            if round_idx % _ROUNDS_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()


def _build_blocks(samples: Sequence[TrainingSample], n_series: int) -> RDD:
    """Build an RDD of cell blocks for all samples.

    Each tree level runs a Spark job, so small inputs use few partitions.
    """

    def weight_cells(i: int, sample: TrainingSample) -> DataFrame:
        scaled = (
            F.col(COUNT_COLUMN)
            * F.col("row_weight")
            * (_WEIGHT_SCALE / sample.total_weight)
        )
        weight = F.greatest(F.rint(scaled), F.lit(1.0)).alias("weight")
        return cell_counts(sample).select(
            F.lit(i).alias("sample"), "cell", "label", weight
        )

    cells_df = checkpoint(
        reduce(DataFrame.unionByName, map(weight_cells, range(len(samples)), samples))
    )
    n_cells = cells_df.count()
    n_partitions = max(_FEWEST_TASKS, math.ceil(math.sqrt(n_cells * n_series) / 200))
    n_blocks = n_partitions * math.ceil(
        n_cells / len(samples) / n_partitions / _CELLS_PER_BLOCK
    )
    layouts = [(sample.grid.shape, len(sample.class_names)) for sample in samples]
    return (
        cells_df.withColumn(
            "block", F.pmod(F.xxhash64("cell"), F.lit(n_blocks)).cast("int")
        )
        .groupBy("block", "sample")
        .agg(F.collect_list(F.struct("cell", "label", "weight")).alias("cells"))
        .repartitionById(n_partitions, "block")
        .select("sample", "cells.cell", "cells.label", "cells.weight")
        .rdd.map(partial(_init_block, layouts=layouts, n_series=n_series))
    )


def _init_block(row: Row, layouts: Sequence[tuple], n_series: int) -> _Block:
    shape, n_classes = layouts[row.sample]
    bins = np.unravel_index(row.cell, shape) + np.cumsum([0, *shape[:-1]])[:, None]
    is_positive = np.tile(np.arange(n_classes), n_series)[:, None] == np.array(
        row.label
    )
    signs = np.where(is_positive, 1, -1).astype(np.int8)
    bins = np.ascontiguousarray(bins, np.uint16)
    return _Block(row.sample, bins, np.array(row.weight), signs, np.zeros(signs.shape))


def _update_margins(
    block: _Block, moves: Sequence[tuple[_RoutingTable, np.ndarray]]
) -> _Block:
    routes, steps = moves[block.sample]
    margins = block.margins[: routes.n_trees] + steps.take(routes.leaves(block.bins))
    return block._replace(signs=block.signs[: routes.n_trees], margins=margins)


def _histograms(
    blocks: RDD, rounds: Sequence[_BoostingRound], is_first: bool
) -> list[np.ndarray]:
    """Aggregate weights and weighted residuals by sample, `measured` node and bin in one job."""
    specs = [(r.routes(), r.measured, r.histogram_shape) for r in rounds]
    totals = [np.zeros(r.histogram_shape, np.int64) for r in rounds]
    subtotals = blocks.mapPartitions(
        partial(_task_histograms, wanted=specs, is_first=is_first)
    )
    for sample, nonzero_bitmap, sums in subtotals.collect():
        totals[sample].ravel()[np.flatnonzero(np.unpackbits(nonzero_bitmap))] += sums
    return totals


def _task_histograms(
    blocks: Iterable[_Block], wanted: Sequence[tuple], is_first: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield a partition's sparse histograms as (sample index, non-zero bitmap, non-zero values)."""
    totals = [np.zeros(shape) for *_, shape in wanted]
    for block in blocks:
        routes, nodes, (*_, n_bins) = wanted[block.sample]
        offsets = np.full(len(routes.first_child), -1)
        offsets[nodes] = np.arange(len(nodes)) * n_bins
        offsets = offsets.take(routes.leaves(block.bins))
        active_pairs = np.flatnonzero(offsets >= 0)
        offsets = offsets.take(active_pairs)
        cells = active_pairs % len(block.weights)
        # As in Spark ML, the first tree fits the +/-1 labels and later trees fit the negative
        # gradient of the log loss.
        weights = block.weights.take(cells)
        residuals = block.signs.take(active_pairs)
        if not is_first:
            residuals = 2 * (residuals - np.tanh(block.margins.take(active_pairs)))
        residuals = np.rint(weights * residuals)
        for column in block.bins:
            indices = offsets + column.take(cells)
            for total, values in zip(
                totals[block.sample], (weights, residuals), strict=True
            ):
                np.add.at(total.ravel(), indices, values)
    for sample, total in enumerate(totals):
        yield sample, np.packbits(total != 0), total[total != 0].astype(np.int64)


def _best_splits(
    histograms: np.ndarray, grid: Grid
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split, variance reduction, and per-child weight and residual sums."""
    cumulative = np.zeros((*histograms.shape[:2], histograms.shape[2] + 1), np.int64)
    np.cumsum(histograms, axis=2, out=cumulative[..., 1:])
    totals = cumulative[..., [grid.shape[0]]].astype(float)
    right = (
        cumulative.take(grid.splits.high, 2) - cumulative.take(grid.splits.low, 2)
    ).astype(float)
    left = totals - right
    mean_diffs = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * mean_diffs**2
    nodes = np.arange(len(gains))
    best = gains.argmax(axis=1)
    child_sums = np.stack([left[:, nodes, best], right[:, nodes, best]], axis=2)
    return best, gains[nodes, best] / totals[0, :, 0] ** 2, child_sums
