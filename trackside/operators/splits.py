"""Train, validation and test splits and cross-validation folds with exact sizes.

The functions take a DataFrame that has sampling sort keys and return a column to add to it.
"""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.domain import SPLITS, TEST, TRAIN, VAL
from trackside.operators.lottery import DEFAULT_STRATUM, StratifiedSampler

log = logging.getLogger(__name__)

HELD_OUT_PERCENT = 30


class Split(NamedTuple):
    """A split column, the labelled row count, and whether every stage was stratified."""

    column: Column
    n_labelled: int
    stratified: bool


def split_sizes(n_rows: int) -> tuple[int, int, int]:
    """Return 70/15/15 train, validation and test sizes, rounding the holdout and test sizes up."""
    n_holdout = -(-n_rows * HELD_OUT_PERCENT // 100)
    return n_rows - n_holdout, n_holdout // 2, n_holdout - n_holdout // 2


def apportion(places: int, sizes: Mapping[str, int]) -> dict[str, int]:
    """Allocate `places` in proportion to `sizes` by largest remainder, breaking ties by name."""
    total = max(1, sum(sizes.values()))
    quotas = {name: places * size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(places * sizes[name] % total), name)
    )
    for name in by_remainder[: places - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def can_stratify(class_sizes: Mapping[str, int]) -> bool:
    """Return whether a stratified split is possible, i.e. no class has exactly one row."""
    return 1 not in class_sizes.values()


def class_quotas(
    class_sizes: Mapping[str, int],
) -> dict[str, tuple[int, int, int]] | None:
    """Return train/validation/test sizes per class, or None if a stage cannot be stratified."""
    n_train, n_val, _ = split_sizes(sum(class_sizes.values()))
    train = apportion(n_train, class_sizes)
    holdout = {name: size - train[name] for name, size in class_sizes.items()}
    if not (can_stratify(class_sizes) and can_stratify(holdout)):
        return None
    val = apportion(n_val, holdout)
    return {
        name: (train[name], val[name], holdout[name] - val[name])
        for name in class_sizes
    }


def random_split(df: DataFrame) -> Column:
    """Return a column that randomly splits all rows 70/15/15."""
    sampler = StratifiedSampler(df)
    return sampler.deal({DEFAULT_STRATUM: split_sizes(sampler.total)}, SPLITS)


def stratified_split(df: DataFrame, label_col: str) -> Split:
    """Split the labelled rows 70/15/15, stratified by class. Unlabelled rows get null.

    The split has two stages: train vs. holdout, then validation vs. test. A stage in which a class
    has only one row falls back to unstratified sampling; the three split sizes remain exact.
    """
    sampler = StratifiedSampler(df, label_col)
    quotas = class_quotas(sampler.sizes)
    if quotas is not None:
        return Split(sampler.deal(quotas, SPLITS), sampler.total, stratified=True)

    log.warning(
        "A class is too rare to stratify every stage of the split: %s", sampler.sizes
    )
    n_train, n_val, _ = split_sizes(sampler.total)
    is_labelled = F.col(label_col).isNotNull()
    in_train = _sample_rows(df.filter(is_labelled), label_col, n_train)
    in_val = _sample_rows(df.filter(is_labelled & ~in_train), label_col, n_val)
    split_col = F.when(in_train, TRAIN).when(in_val, VAL).otherwise(TEST)
    return Split(F.when(is_labelled, split_col), sampler.total, stratified=False)


def _sample_rows(df: DataFrame, label_col: str, places: int) -> Column:
    sampler = StratifiedSampler(df, label_col)
    if can_stratify(sampler.sizes):
        return sampler.first(apportion(places, sampler.sizes))
    return StratifiedSampler(df).first({DEFAULT_STRATUM: places})


def stratified_fold(df: DataFrame, label_col: str, n_folds: int) -> Column:
    """Assign each row a zero-based fold. Sizes differ by at most one, per class and overall."""
    sampler = StratifiedSampler(df, label_col)
    quotas, offset = {}, 0
    for name, size in sampler.sizes.items():
        # Distribute the remainder round-robin, continuing from where the previous class stopped.
        base, remainder = divmod(size, n_folds)
        quotas[name] = [
            base + ((fold - offset) % n_folds < remainder) for fold in range(n_folds)
        ]
        offset += size
    return sampler.deal(quotas, range(n_folds))
