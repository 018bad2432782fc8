"""Deduplicate redelivered messages in batch or streaming DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key. The key must be non-null, and rows sharing it must be identical.

    Streaming state holds one id per row and has no watermark, since a duplicate may arrive at any
    time. Spark only deduplicates before the shuffle in batch queries, so streams are first
    deduplicated per Arrow batch. This keeps a heavily redelivered message from overloading the
    task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([key])
