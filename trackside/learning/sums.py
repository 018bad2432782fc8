"""Aggregation of array-valued statistics across the partitions of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    rows: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `statistic` over all Arrow batches of `rows`.

    Each task computes a partial sum and a shuffle combines them element-wise, so the driver
    receives a single array of the given shape regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = sum(map(statistic, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(subtotal)
        yield pa.record_batch(
            {"entry": nonzero_indices, "subtotal": subtotal[nonzero_indices]}
        )

    entries = (
        rows.mapInArrow(sum_partition, "entry bigint, subtotal double")
        .groupBy("entry")
        .agg(F.sum("subtotal").alias("total"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[entries["entry"].to_numpy()] = entries["total"].to_numpy()
    return total


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
