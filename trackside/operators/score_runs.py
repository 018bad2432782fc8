"""Pack probabilities by narrow score range, so that ranking shuffles arrays instead of rows."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.domain import CLASSES, PROBABILITIES, TARGET
from trackside.functions.classes import index_of

SCORE_RANGE = "_range"

# Dropping this many low mantissa bits of a double leaves 64 ranges per power of two.
_DROPPED_BITS = 46

_BATCHES_PER_CHUNK = 50


def build_score_runs(
    scored: DataFrame, keys: Sequence[str], weight_col: str
) -> DataFrame:
    """Pack rows into runs that share the keys and the `SCORE_RANGE` of one `label`'s probability.

    A run holds its rows' `scores` and `signed` weights, which are negative for other classes. Its
    `tallies` count the label's positives, negatives, predicted positives and true positives.
    """
    df = scored.select(
        *keys,
        index_of(TARGET, CLASSES).alias(TARGET),
        F.col(weight_col).cast("bigint").alias("_copies"),
        *(F.col(name).cast("double") for name in PROBABILITIES),
    )
    fields = [f"`{name}` {dtype}" for name, dtype in df.dtypes[: len(keys)]]
    fields += ["label string", f"{SCORE_RANGE} bigint", "tallies array<bigint>"]
    fields += ["scores array<double>", "signed array<bigint>"]
    return df.mapInArrow(partial(_pack_runs, keys=list(keys)), ", ".join(fields))


def count_concordant_pairs(scores: Column, signed_weights: Column) -> Column:
    """Count the (positive, negative) pairs where the positive scores higher. Ties count as half."""

    @F.arrow_udf("double")
    def count_pairs(scores: pa.Array, signed_weights: pa.Array) -> pa.Array:
        runs = zip(scores, signed_weights, strict=True)
        counts = [
            _mann_whitney_u(s.values.to_numpy(), w.values.to_numpy()) for s, w in runs
        ]
        return pa.array(counts, pa.float64())

    return count_pairs(scores, signed_weights)


def _mann_whitney_u(scores: np.ndarray, signed_weights: np.ndarray) -> float:
    ranks = np.unique(scores, return_inverse=True)[1]
    pos, neg = (
        np.bincount(ranks, np.maximum(w, 0)) for w in (signed_weights, -signed_weights)
    )
    return pos @ (neg.cumsum() - neg / 2)


def _bucketize_scores(scores: np.ndarray) -> np.ndarray:
    """Map scores to ascending range ids. Ranges are narrower near 0 and 1, where scores cluster."""
    margins = np.fmax(np.minimum(scores, 1 - scores), 0) + 0.0
    steps = (np.float64(0.5).view(np.int64) - margins.view(np.int64)) >> _DROPPED_BITS
    return np.where(scores < 0.5, -steps, steps)


def _pack_runs(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(filter(len, batches), _BATCHES_PER_CHUNK):
        batch = pa.concat_batches(chunk)
        key_codes = [
            batch[name].dictionary_encode("encode").indices.to_numpy() for name in keys
        ]
        probabilities = np.array([batch[name].to_numpy() for name in PROBABILITIES])
        actual = batch[TARGET].to_numpy()
        weights = batch["_copies"].to_numpy()
        predicted = probabilities.argmax(axis=0)
        for label, scores in enumerate(probabilities):
            codes = np.array([_bucketize_scores(scores), *key_codes])
            order = np.lexsort(codes)
            starts = np.flatnonzero(
                np.append(True, np.diff(codes.take(order, axis=1)).any(axis=0))
            )
            first_indices, offsets = order[starts], np.append(
                starts, len(batch)
            ).astype(np.int32)
            positives = weights * (actual == label)
            is_predicted = predicted == label
            row_counts = (
                positives,
                weights - positives,
                weights * is_predicted,
                positives * is_predicted,
            )
            run_counts = np.column_stack(
                [np.add.reduceat(n[order], starts) for n in row_counts]
            )
            count_offsets = np.arange(len(starts) + 1, dtype=np.int32) * len(row_counts)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(first_indices) for name in keys},
                    "label": pa.repeat(CLASSES[label], len(starts)),
                    SCORE_RANGE: codes[0, first_indices],
                    "tallies": pa.ListArray.from_arrays(
                        count_offsets, run_counts.ravel()
                    ),
                    "scores": pa.ListArray.from_arrays(offsets, scores[order]),
                    "signed": pa.ListArray.from_arrays(
                        offsets, (2 * positives - weights)[order]
                    ),
                }
            )
