"""Random forest training on per-cell row counts, so cost scales with cells rather than rows.

Bootstrap sampling draws each row Poisson(1) times, so a cell of n rows gets Poisson(n) draws.
Spark ML does not accept per-tree sample counts, so this module applies its split rules directly
to the counts. Large nodes are split using histograms that Spark aggregates over blocks of cells.
The cells are then shuffled by subtree, and each small subtree is completed within a single task.

A node ID holds the tree index in its high bits. The low 32 bits encode the path from the root,
prefixed with a 1 bit.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.domain import SEED
from trackside.learning.ensembles import get_node_limit, check_node_limit
from trackside.learning.preparation import COUNT_COLUMN
from trackside.learning.samples import TrainingSample
from trackside.learning.sums import as_matrix, sum_over_batches
from trackside.learning.trees import LEAF, Trees
from trackside.sources.scratch import checkpoint

_CELLS_PER_BLOCK = 20_000

# Limits each block or subtree to roughly 1 / _MIN_PARTS of the cells.
_MIN_PARTS = 3

# Caps the size of the histograms held in memory at once (nodes * bins).
_BINS_AT_ONCE = 1 << 22

_PATH_MASK = (1 << 32) - 1
_NODES_SCHEMA = (
    "id bigint, split bigint, gain double, predicted bigint, counts array<double>"
)


@dataclass(frozen=True)
class _Splits:
    """The grid's `CandidateSplits` and the constraints on selecting them."""

    shape: tuple[int, ...]
    class_weights: np.ndarray
    max_depth: int
    min_leaf: int
    feature: np.ndarray
    threshold: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, sample: TrainingSample, max_depth: int, min_leaf: int) -> "_Splits":
        grid = sample.grid
        class_weights = np.array(sample.class_weights)
        return cls(grid.shape, class_weights, max_depth, min_leaf, *grid.splits)

    @property
    def histogram_shape(self) -> tuple[int, int]:
        return len(self.class_weights), sum(self.shape)

    def decode(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode cell keys into bin indices (one row per grid column) and labels."""
        *codes, labels = np.unravel_index(keys, (*self.shape, len(self.class_weights)))
        return (codes + np.cumsum([0, *self.shape[:-1]])[:, None]).astype(
            np.int16
        ), labels

    def histograms(
        self,
        n_nodes: int,
        node_idx: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
        n: np.ndarray,
    ) -> np.ndarray:
        """Sum the per-cell counts `n` by node, class and bin."""
        n_classes, n_bins = self.histogram_shape
        offsets = (node_idx * n_classes + labels) * n_bins
        totals = np.zeros((n_nodes, n_classes, n_bins))
        for column in bins:
            np.add.at(totals.ravel(), offsets + column, n)
        return totals

    def choose(self, ids: np.ndarray, histograms: np.ndarray) -> pa.Table:
        """Return a node table with each node's best Gini split among its sampled features."""
        cumulative = np.zeros((*histograms.shape[:2], histograms.shape[2] + 1))
        np.cumsum(histograms, axis=2, out=cumulative[..., 1:])
        counts = cumulative[..., self.shape[0]]
        can_split = (ids & _PATH_MASK) < 1 << self.max_depth
        nodes, splits = np.nonzero(
            self._drawn_features(ids)[:, self.feature] & can_split[:, None]
        )
        right = (
            cumulative[nodes, :, self.high[splits]]
            - cumulative[nodes, :, self.low[splits]]
        )
        left = counts[nodes] - right
        ones = np.ones(counts.shape[1])
        valid = np.minimum(left @ ones, right @ ones) >= self.min_leaf
        nodes = nodes[valid]
        splits = splits[valid]
        left = left[valid]
        right = right[valid]

        gains = np.zeros((len(ids), len(self.feature)))
        purity = self._purity(left + right)
        gain = self._purity(left) + self._purity(right) - purity
        gains[nodes, splits] = np.where(gain > 1e-14 * purity, gain, 0)
        best_gain = gains.max(axis=1)
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * counts.shape[1]
        return pa.table(
            {
                "id": ids,
                "split": np.where(best_gain > 0, gains.argmax(axis=1), LEAF),
                "gain": best_gain,
                "predicted": (counts * self.class_weights).argmax(axis=1),
                "counts": pa.ListArray.from_arrays(offsets, counts.ravel()),
            }
        )

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        weights = counts.T * self.class_weights[:, None]
        return sum(weights * weights) / sum(weights)

    def _drawn_features(self, ids: np.ndarray) -> np.ndarray:
        """Sample sqrt(n_features) features per node, hashing its ID so that all tasks agree."""
        n_features = self.feature[-1] + 1
        salts = np.random.default_rng(SEED).integers(
            2**64, size=n_features, dtype=np.uint64
        )
        hashes = ids.astype(np.uint64)[:, None] ^ salts
        for _ in range(3):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        return hashes <= np.sort(hashes)[:, [math.ceil(math.sqrt(n_features)) - 1]]


def build_cell_blocks(
    sample: TrainingSample, cells_df: DataFrame, n_cells: int
) -> DataFrame:
    """Hash-partition cell counts into blocks with deterministic contents and ordering."""
    n_blocks = max(_MIN_PARTS, math.ceil(n_cells / _CELLS_PER_BLOCK))
    key = (F.col("cell") * len(sample.class_names) + F.col("label")).alias("key")
    return checkpoint(
        cells_df.select(key, COUNT_COLUMN)
        .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)).cast("int"))
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("key", COUNT_COLUMN))).alias("cells"))
        .select("block", "cells.key", f"cells.{COUNT_COLUMN}")
    )


def grow_counted(
    sample: TrainingSample,
    blocks: DataFrame,
    n_cells: int,
    numbers: range,
    max_depth: int,
    min_leaf: int,
    share_of_model: float = 1.0,
) -> tuple[Trees, np.ndarray]:
    """Train one tree per index in `numbers` from cell counts.

    Return the trees, with weighted class counts as node values, and each node's row count.
    """
    splits = _Splits.of(sample, max_depth, min_leaf)
    batch_size = _BINS_AT_ONCE // sum(splits.shape)
    max_cells = min(batch_size, math.ceil(n_cells / _MIN_PARTS))
    top_nodes, chosen, sizes = _split_large_nodes(
        blocks, splits, numbers, max_cells, batch_size
    )
    bundles = dict(
        zip(sizes, (np.cumsum([*sizes.values()]) // batch_size).tolist(), strict=True)
    )
    subtrees = (
        blocks.mapInArrow(
            partial(
                _partition_by_branch, splits=splits, chosen=chosen, bundles=bundles
            ),
            "bundle bigint, id bigint, n_cells bigint, keys binary, drawn binary",
        )
        .groupBy("bundle")
        .applyInArrow(lambda chunks: _grow_subtrees(chunks, splits), _NODES_SCHEMA)
        .limit(get_node_limit(share_of_model) + len(sizes) + 1)
        .toArrow()
    )
    # Of the collected nodes, only the subtree roots can still be pruned.
    check_node_limit(len(subtrees) - len(sizes), share_of_model)
    nodes = _prune_redundant_splits(
        pa.concat_tables([top_nodes, subtrees.cast(top_nodes.schema)])
    )
    check_node_limit(len(nodes), share_of_model)
    ids = nodes["id"].to_numpy()
    split = nodes["split"].to_numpy()
    counts = as_matrix(nodes["counts"])
    trees = Trees(
        roots=np.flatnonzero(ids & _PATH_MASK == 1),
        feature=np.where(split == LEAF, LEAF, splits.feature[split]).astype(np.int32),
        threshold=splits.threshold[split].astype(np.uint8),
        children=np.searchsorted(ids, _first_child(ids))[:, None] + [0, 1],
        value=counts * splits.class_weights,
        gain=nodes["gain"].to_numpy(),
    )
    return trees, counts.sum(axis=1)


def _first_child(ids: np.ndarray | int) -> np.ndarray | int:
    return ids + (ids & _PATH_MASK)


def _split_large_nodes(
    blocks: DataFrame, splits: _Splits, numbers: range, max_cells: int, batch_size: int
) -> tuple[pa.Table, dict[int, int], dict[int, int]]:
    """Split the roots and all nodes with over `max_cells` cells using distributed histograms.

    Return those nodes, their chosen splits, and the cell count of each remaining subtree.
    """
    pending = [tree << 32 | 1 for tree in numbers]
    node_tables = []
    chosen = {}
    sizes = {}
    while pending:
        positions = {node: i for i, node in enumerate(islice(pending, batch_size))}
        del pending[:batch_size]
        shape = (2, len(positions), *splits.histogram_shape)
        compute_histograms = partial(
            _measure, splits=splits, chosen=chosen, places=positions
        )
        row_hists, cell_hists = sum_over_batches(blocks, compute_histograms, shape)
        node_tables.append(splits.choose(np.array([*positions]), row_hists))
        for node, split, hist in zip(
            positions, node_tables[-1]["split"].to_pylist(), cell_hists, strict=True
        ):
            if split == LEAF:
                continue
            chosen[node] = split
            n_right = int(hist[:, splits.low[split] : splits.high[split]].sum())
            n_left = int(hist[:, : splits.shape[0]].sum()) - n_right
            for child, size in enumerate((n_left, n_right), _first_child(node)):
                if size > max_cells:
                    pending.append(child)
                else:
                    sizes[child] = size
    return pa.concat_tables(node_tables), chosen, sizes


def _iter_sampled_cells(
    blocks: pa.RecordBatch,
    splits: _Splits,
    chosen: Mapping[int, int],
    wanted: Mapping[int, int],
) -> Iterator[tuple]:
    """Yield (node, keys, bins, labels, bootstrap counts) per block for each node in `wanted`."""
    for block, keys, counts in zip(*blocks.columns, strict=True):
        keys = keys.values.to_numpy()
        counts = counts.values.to_numpy()
        bins, labels = splits.decode(keys)
        for tree in {node >> 32 for node in wanted}:
            draws = np.random.default_rng([SEED, tree, block.as_py()]).poisson(counts)
            pending = [(tree << 32 | 1, np.flatnonzero(draws))]
            while pending:
                node, idx = pending.pop()
                if node in wanted and len(idx):
                    yield node, keys[idx], bins.take(idx, axis=1), labels[idx], draws[
                        idx
                    ]
                elif (split := chosen.get(node)) is not None:
                    bin_idx = bins[splits.column[split]].take(idx)
                    is_right = (bin_idx >= splits.low[split]) & (
                        bin_idx < splits.high[split]
                    )
                    pending += enumerate(
                        (idx[~is_right], idx[is_right]), _first_child(node)
                    )


def _measure(
    blocks: pa.RecordBatch,
    splits: _Splits,
    chosen: Mapping[int, int],
    places: Mapping[int, int],
) -> np.ndarray:
    """Compute histograms of sampled rows and of cells for each node in `places`."""
    row_hists, cell_hists = histograms = np.zeros(
        (2, len(places), *splits.histogram_shape)
    )
    for node, _, bins, labels, draws in _iter_sampled_cells(
        blocks, splits, chosen, places
    ):
        row_hists[places[node]] += splits.histograms(
            1, 0, bins, labels, draws.astype(float)
        )[0]
        cell_hists[places[node]] += splits.histograms(
            1, 0, bins, labels, np.ones(len(draws))
        )[0]
    return histograms


def _partition_by_branch(
    batches: Iterator[pa.RecordBatch],
    splits: _Splits,
    chosen: Mapping[int, int],
    bundles: Mapping[int, int],
) -> Iterator[pa.RecordBatch]:
    """Partition each block's sampled cells by subtree, packed in the smallest dtype that fits."""

    def pack(numbers: np.ndarray) -> bytes:
        return numbers.astype(
            f"<u{np.min_scalar_type(numbers.max()).itemsize}"
        ).tobytes()

    for batch in batches:
        chunks = [
            (bundles[node], node, len(keys), pack(keys), pack(draws))
            for node, keys, _, _, draws in _iter_sampled_cells(
                batch, splits, chosen, bundles
            )
        ]
        if chunks:
            columns = list(map(list, zip(*chunks, strict=True)))
            yield pa.record_batch(columns, ["bundle", "id", "n_cells", "keys", "drawn"])


def _grow_subtrees(chunks: pa.Table, splits: _Splits) -> pa.Table:
    """Grow a group of small subtrees together, level by level, and return their nodes."""
    sizes = chunks["n_cells"].to_numpy()

    def unpack(name: str) -> np.ndarray:
        blobs = zip(chunks[name].to_pylist(), sizes, strict=True)
        return np.concatenate(
            [np.frombuffer(blob, f"<u{len(blob) // n}") for blob, n in blobs]
        )

    ids, node_idx = np.unique(chunks["id"].to_numpy(), return_inverse=True)
    node_idx = np.repeat(node_idx, sizes)
    draws = unpack("drawn").astype(float)
    bins, labels = splits.decode(unpack("keys").astype(np.int64))
    levels = []
    while len(ids):
        levels.append(
            splits.choose(
                ids, splits.histograms(len(ids), node_idx, bins, labels, draws)
            )
        )
        split = levels[-1]["split"].to_numpy()
        is_split = split != LEAF
        active = np.flatnonzero(is_split[node_idx])
        node_idx = node_idx[active]
        labels = labels[active]
        draws = draws[active]
        bin_idx = bins.take((splits.column[split] * bins.shape[1])[node_idx] + active)
        is_right = (bin_idx >= splits.low[split][node_idx]) & (
            bin_idx < splits.high[split][node_idx]
        )
        node_idx = (2 * np.cumsum(is_split) - 2)[node_idx] + is_right
        bins = bins.take(active, axis=1)
        ids = (_first_child(ids[is_split])[:, None] + [0, 1]).ravel()
    return _prune_redundant_splits(pa.concat_tables(levels))


def _prune_redundant_splits(nodes: pa.Table) -> pa.Table:
    """Sort nodes by ID and, like Spark ML, collapse subtrees that predict one class into leaves."""
    nodes = nodes.sort_by("id")
    ids = nodes["id"].to_numpy()
    predicted = nodes["predicted"].to_numpy()
    parent_ids = ids - (ids & _PATH_MASK) + (ids & _PATH_MASK) // 2
    parents = np.searchsorted(ids, parent_ids)
    has_parent = ids[parents] == parent_ids
    keep_split = np.zeros(len(ids), bool)
    frontier = np.flatnonzero(predicted != predicted[parents])
    while len(frontier := np.unique(parents[frontier[has_parent[frontier]]])):
        frontier = frontier[~keep_split[frontier]]
        keep_split[frontier] = True
    pruned_columns = {
        "split": np.where(keep_split, nodes["split"], LEAF),
        "gain": np.where(keep_split, nodes["gain"], 0.0),
    }
    columns = {
        name: pruned_columns.get(name, nodes[name]) for name in nodes.column_names
    }
    return pa.table(columns).filter(~has_parent | keep_split[parents])
