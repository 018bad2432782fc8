"""Exact deduplication using content-defined chunking.

A single scan splits each text at boundaries that depend only on the local bytes. Each batch's
distinct chunks are shuffled once, compared byte for byte and assigned one canonical ID per
distinct content. Each document is then represented by its ordered list of chunk IDs (`recipe`).
Equal lists imply equal texts, so hash collisions cannot cause false matches.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.batches import from_blobs, slice_text_batches
from trackside.llm.corpus import (
    as_doc_id,
    doc_id,
    document_key,
    select_one_row_per_key,
    text,
)
from trackside.llm.groups import with_group_totals
from trackside.llm.words import GOLDEN_RATIO, WHITE_SPACE, sliding_uint64_view
from trackside.sources.scratch import checkpoint, temporary_table

CHUNK_BYTES = 2048

# Size limit for each task's cache of previously seen chunks. The cache avoids shuffling the chunks
# of a heavily duplicated text once per copy.
_CHUNK_CACHE_BYTES = 48 << 20

_WHITESPACE_TO_SPACE = bytes(
    ord(" ") if WHITE_SPACE[byte] else byte for byte in range(256)
)
_NEW_CHUNKS_TYPE = pa.list_(pa.struct({"chunk": pa.int64(), "content": pa.binary()}))
_CHUNKED_SCHEMA = """
    doc_id long, key struct<id: long, draw: long>, text_sha256 string,
    recipe array<long>, new_chunks array<struct<chunk: long, content: binary>>
"""


def find_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Group texts that are identical after collapsing each whitespace run to a single space.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest ID), `group_size`,
    `kept`, `text_sha256` (of the normalized text, for manifests) and `key`. Null and empty texts
    form one group. Exactly one row per group is `kept`, even if that row is duplicated; a null ID
    is kept only if the group has no other. `chunk_bytes` affects performance, not the result.
    """
    texts = docs.select(doc_id(), document_key(), text())
    chunked = texts.mapInArrow(
        partial(_chunk_texts, chunk_bytes=chunk_bytes), _CHUNKED_SCHEMA
    )
    with temporary_table(
        chunked.withColumn("row", F.monotonically_increasing_id())
    ) as staged:
        canonical = checkpoint(_canonicalize_chunk_ids(staged))
    rank = F.struct("key.id", "row")
    groups = with_group_totals(
        canonical,
        "recipe",
        F.xxhash64("row"),
        first=(F.min, rank),
        group_size=(F.sum, F.lit(1)),
    )
    return groups.select(
        "doc_id",
        as_doc_id(F.col("first.id")).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all input columns unchanged."""
    return select_one_row_per_key(
        docs, find_exact_duplicates(docs, chunk_bytes).filter("kept")
    )


def _canonicalize_chunk_ids(chunked: DataFrame) -> DataFrame:
    """Replace each task-local chunk ID with the smallest ID that has the same content."""
    id_mapping = (
        chunked.select(F.inline("new_chunks"))
        .withColumn("hash", F.xxhash64("content"))
        .selectExpr("chunk", "min(chunk) over (partition by hash, content) as verified")
        .filter("verified != chunk")
    )
    doc_cols = ["row", "doc_id", "key", "text_sha256"]
    indexed_chunk = F.struct("step", F.coalesce("verified", "chunk").alias("chunk"))
    return (
        chunked.select(*doc_cols, F.posexplode("recipe").alias("step", "chunk"))
        .join(id_mapping, "chunk", "left")
        .groupBy(*doc_cols)
        .agg(F.sort_array(F.collect_list(indexed_chunk))["chunk"].alias("recipe"))
    )


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    id_counter = count(TaskContext.get().partitionId() << 32)
    cache: dict[bytes, int] = {}
    for batch in slice_text_batches(batches):
        if len(cache) * chunk_bytes > _CHUNK_CACHE_BYTES:
            cache.clear()
        digests, chunk_id_lists, new_chunks = [], [], []
        for chunks in content_defined_chunks(batch["text"], chunk_bytes):
            new_ids = {
                chunk: next(id_counter) for chunk in chunks if chunk not in cache
            }
            cache.update(new_ids)
            digests.append(hashlib.sha256(b"".join(chunks)).hexdigest())
            chunk_id_lists.append([cache[chunk] for chunk in chunks])
            new_chunks.append(
                [(chunk_id, chunk) for chunk, chunk_id in new_ids.items()]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "text_sha256": digests,
                "recipe": chunk_id_lists,
                "new_chunks": pa.array(new_chunks, _NEW_CHUNKS_TYPE),
            }
        )


def content_defined_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield the chunks of each normalized text. An empty text has one empty chunk.

    A chunk ends after an 8-byte window whose hash falls below a threshold. These boundaries are at
    least a quarter of `chunk_bytes` apart, and chunks are capped at four times `chunk_bytes`.
    """
    data, offsets = _single_spaced(texts)
    is_boundary = sliding_uint64_view(data) * GOLDEN_RATIO <= np.uint64(
        (2**64 - 1) // chunk_bytes
    )
    boundaries = np.flatnonzero(is_boundary) + 8
    boundaries_by_text = np.split(boundaries, np.searchsorted(boundaries, offsets[1:]))
    min_size = max(8, chunk_bytes // 4)
    max_size = 4 * chunk_bytes
    for (start, end), candidates in zip(pairwise(offsets.tolist()), boundaries_by_text):
        cut_points = [start]
        for boundary in candidates.tolist():
            if boundary - cut_points[-1] >= min_size:
                cut_points.append(boundary)
        yield [
            data[chunk_start : min(chunk_start + max_size, segment_end)]
            for segment_start, segment_end in pairwise([*cut_points, end])
            for chunk_start in range(segment_start, segment_end, max_size)
        ] or [b""]


def _single_spaced(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    raw, offsets = from_blobs(texts, np.uint8)
    data = np.frombuffer(raw.tobytes().translate(_WHITESPACE_TO_SPACE), np.uint8)
    is_space = data == ord(" ")
    extra_spaces = np.setdiff1d(
        np.flatnonzero(is_space[1:] & is_space[:-1]) + 1, offsets
    )
    return np.delete(data, extra_spaces).tobytes(), offsets - np.searchsorted(
        extra_spaces, offsets
    )
