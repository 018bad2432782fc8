"""A flat array representation of forests and boosted trees for serialization and inference."""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.errors import ModelError
from trackside.learning.grid import Grid
from trackside.learning.preparation import Preparation

LEAF = -1

# A model must fit in a single registry field, and in the memory of each Python worker that applies
# it. A node takes 53 bytes.
MAX_NODES = 5_000_000

# Number of (tree, cell) pairs traversed per batch.
_PATHS_PER_BATCH = 1 << 17


class Trees(NamedTuple):
    """An ensemble of binary trees, stored as parallel arrays with one entry per node.

    An input goes to a node's second child if its `feature` exceeds the `threshold`, otherwise to
    the first. `value` holds one number per class, and `gain` is the gain of the node's split.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def joined(cls, ensembles: Sequence["Trees"]) -> "Trees":
        """Concatenate several ensembles into one."""
        offsets = np.cumsum([0, *(len(trees.feature) for trees in ensembles[:-1])])
        shifted = (
            trees._replace(roots=trees.roots + offset, children=trees.children + offset)
            for trees, offset in zip(ensembles, offsets, strict=True)
        )
        return cls(*map(np.concatenate, zip(*shifted, strict=True)))

    def to_bytes(self, **metadata: str) -> bytes:
        """Serialize the arrays and any metadata strings to a compressed NumPy archive."""
        archive = io.BytesIO()
        np.savez_compressed(archive, **self._asdict(), **metadata)
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Trees":
        with np.load(io.BytesIO(data)) as archive:
            return cls(*(archive[name] for name in cls._fields))

    def pruned(self, split_mask: np.ndarray) -> "Trees":
        """Prune all splits outside `split_mask`, which must include each selected node's parent."""
        is_split = split_mask & (self.feature != LEAF)
        retained = np.sort(
            np.concatenate([self.roots, self.children[is_split].ravel()])
        )
        return Trees(
            roots=np.searchsorted(retained, self.roots),
            feature=np.where(is_split, self.feature, LEAF)[retained],
            threshold=self.threshold[retained],
            children=np.searchsorted(retained, self.children[retained]),
            value=self.value[retained],
            gain=np.where(is_split, self.gain, 0.0)[retained],
        )

    def tree_of_node(self) -> np.ndarray:
        return (
            np.searchsorted(self.roots, np.arange(len(self.feature)), side="right") - 1
        )

    def first(self, n_trees: int) -> "Trees":
        stop = self.roots[n_trees] if n_trees < len(self.roots) else None
        return Trees(self.roots[:n_trees], *(array[:stop] for array in self[1:]))

    def depth(self) -> int:
        """Return the maximum number of splits on any root-to-leaf path."""
        nodes, depth = self.roots, 0
        while len(nodes := self.children[nodes[self.feature[nodes] != LEAF]].ravel()):
            depth += 1
        return depth

    def with_at_most(self, max_leaves: int) -> "Trees":
        """Prune the lowest-gain terminal splits until each tree has at most `max_leaves` leaves."""
        trees = self
        while True:
            tree_ids = trees.tree_of_node()
            is_leaf = trees.feature == LEAF
            splits = np.flatnonzero(
                ~is_leaf & (np.bincount(tree_ids, is_leaf) > max_leaves)[tree_ids]
            )
            if not len(splits):
                return trees
            terminal = splits[is_leaf[trees.children[splits]].all(axis=1)]
            terminal = terminal[np.argsort(trees.gain[terminal], kind="stable")]
            is_leaf[terminal[np.unique(tree_ids[terminal], return_index=True)[1]]] = (
                True
            )
            trees = trees.pruned(~is_leaf)

    def descend(self, inputs: np.ndarray) -> np.ndarray:
        """Return the index of the leaf each input row reaches, with shape (trees, rows)."""
        n_rows, n_features = inputs.shape
        nodes = np.repeat(self.roots, n_rows)
        row_starts = np.tile(np.arange(n_rows) * n_features, len(self.roots))
        active = np.flatnonzero(self.feature[nodes] != LEAF)
        while active.size:
            idx = nodes[active]
            is_above = (
                inputs.take(row_starts[active] + self.feature[idx])
                > self.threshold[idx]
            )
            nodes[active] = idx = self.children.take(2 * idx + is_above)
            active = active[self.feature[idx] != LEAF]
        return nodes.reshape(len(self.roots), n_rows)

    def total(self, inputs: np.ndarray) -> np.ndarray:
        """Sum the leaf values across all trees for each input row."""
        totals = np.zeros((len(inputs), self.value.shape[1]))
        batch_size = max(1, _PATHS_PER_BATCH // len(self.roots))
        for start in range(0, len(inputs), batch_size):
            leaves = self.descend(inputs[start : start + batch_size])
            totals[start : start + batch_size] = self.value.take(leaves, axis=0).sum(
                axis=0
            )
        return totals


def to_probabilities(raw_scores: np.ndarray, *, as_log_odds: bool) -> np.ndarray:
    """Convert forest votes or one-vs-rest log odds to class probabilities."""
    unnormalized = np.exp(-np.logaddexp(0, -raw_scores)) if as_log_odds else raw_scores
    return unnormalized / unnormalized.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class TreeScorer:
    """Scores grid cells with a tree ensemble."""

    trees: Trees
    grid: Grid
    boosted: bool

    @cached_property
    def _shared_arrays(self) -> Broadcast:
        """The tree arrays, broadcast to the executors once and reused for every batch."""
        if len(self.trees.feature) > MAX_NODES:
            raise ModelError(f"the model has more than {MAX_NODES} nodes")
        return SparkSession.active().sparkContext.broadcast(tuple(self.trees))

    def apply(
        self, df: DataFrame, preparation: Preparation, names: Sequence[str]
    ) -> DataFrame:
        """Add one probability column per class, named by `names`, to rows with a grid `cell`.

        Only the cell ID is passed to Python, and each task traverses the trees once per distinct
        cell, so on a large table nearly every row is a cache hit.
        """
        broadcast_trees = self._shared_arrays
        grid = self.grid
        boosted = self.boosted

        @F.arrow_udf("array<double>")
        def score_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = Trees(*broadcast_trees.value)
            n_classes = trees.value.shape[1]
            seen = np.empty(0, np.int64)
            scores = np.empty((0, n_classes))
            for batch in batches:
                cells = batch.to_numpy()
                unseen = np.setdiff1d(cells, seen)
                idx = np.searchsorted(seen, unseen)
                probs = to_probabilities(
                    trees.total(grid.encode(unseen)), as_log_odds=boosted
                )
                seen = np.insert(seen, idx, unseen)
                scores = np.insert(scores, idx, probs, 0)
                offsets = np.arange(len(cells) + 1, dtype=np.int32) * n_classes
                yield pa.ListArray.from_arrays(
                    offsets, scores[seen.searchsorted(cells)].ravel()
                )

        scored = df.withColumn("_listed", score_cells("cell"))
        class_cols = {
            name: F.expr(f"_listed[{label}]") for label, name in enumerate(names)
        }
        return scored.withColumns(class_cols).drop("_listed")

    def importances(self, n_features: int) -> np.ndarray:
        """Return each encoded feature's importance as its fraction of the total split gain."""
        is_split = self.trees.feature != LEAF
        gains = np.bincount(
            self.trees.feature[is_split], self.trees.gain[is_split], n_features
        )
        return gains / (gains.sum() or 1.0)
