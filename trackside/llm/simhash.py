"""Near-duplicate detection by SimHash fingerprints and pigeonring filtering.

The 64 bits are split into a ring of d + 1 segments. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of n consecutive segments has at most
n * d / (d + 1) differing bits: none in the first, one in the first two, and so on.

The shuffle key enforces the chains of length one and two, which require the first segment and one
half of the second to match. The chain of length three also requires a third of the bits in the
second and third segments to match, which each task exploits by sorting. Longer chains prune the
remaining candidates before the full Hamming distance check. Only distinct fingerprints are
searched, and each task emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    slice_text_batches,
)
from trackside.llm.components import connected_components, min_component_labels
from trackside.llm.corpus import (
    as_doc_id,
    doc_id,
    document_key,
    select_one_row_per_key,
    text,
)
from trackside.llm.groups import salt_bucket, with_group_totals
from trackside.llm.words import TokenizedTexts
from trackside.operators.lookup import join_dimensions
from trackside.sources.scratch import checkpoint, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 4096

_HASH_SEED = 42
_PAIRS_PER_BATCH = 1 << 18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `key` and the 64-bit SimHash `fingerprint` for each row.

    A bit is set if it is set in the XXH64 hash of more than half the text's shingles, counting
    duplicates and lowercasing ASCII letters. A text shorter than `shingle_words` forms a single
    shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            fingerprints = _compute_simhashes(
                TokenizedTexts(pc.ascii_lower(batch["text"])), shingle_words
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    return docs.select(doc_id(), document_key(), text()).mapInArrow(
        fingerprint_batches,
        "doc_id long, key struct<id: long, draw: long>, fingerprint long",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the component's smallest
    id), `kept` (true for that document and its duplicate rows) and `key`. Null, empty and blank
    texts all have fingerprint zero. A null id is `kept` only if its component has no non-null id.
    """
    spark = docs.sparkSession
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    fingerprints = fingerprints.withColumn("part", salt_bucket(spark, "key.draw"))
    edges = find_spanning_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    min_keys = checkpoint(
        fingerprints.groupBy("fingerprint", "part")
        .agg(F.min("key").alias("lowest"))
        .join(components, "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_keys = with_group_totals(
        min_keys, "component", "lowest.draw", first=(F.min, "lowest")
    )
    return fingerprints.join(min_keys, ["fingerprint", "part"]).select(
        "doc_id",
        "fingerprint",
        as_doc_id(F.col("first.id")).alias("component_id"),
        (F.col("key") == F.col("first")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component from `find_near_duplicates`, with all columns unchanged."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return select_one_row_per_key(docs, components.filter("kept"))


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs within `max_distance`.

    Buckets with more than `tile_size` fingerprints are split into tiles, and each pair of tiles is
    compared in its own cell. This covers all pairs without loading a large bucket into one task.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be between 0 and 31 bits")
    masks = F.array(*(F.lit(mask).cast("long") for mask in _bucket_masks(max_distance)))
    entries = distinct_fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("table", "mask")
    ).selectExpr(
        "fingerprint",
        "table div 2 as start",
        "xxhash64(table, fingerprint & mask) as bucket",
    )
    tile_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    large_buckets = {"bucket": materialize(tile_counts.filter("n_tiles > 1"))}
    cells = (
        join_dimensions(entries, large_buckets, spread_by=["fingerprint"])
        .fillna(1, "n_tiles")
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "n_tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .selectExpr(
            "fingerprint",
            "start",
            "bucket",
            "least(tile, other) * n_tiles + greatest(tile, other) as cell",
            "cast(sign(tile - other) as tinyint) as side",
        )
    )
    return (
        cells.repartition("bucket", "cell")
        .sortWithinPartitions("bucket", "start", "cell")
        .mapInArrow(
            partial(_find_cell_edges, max_distance=max_distance), "a long, b long"
        )
    )


def _compute_simhashes(words: TokenizedTexts, shingle_words: int) -> np.ndarray:
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    doc_indices = words.text_numbers[starts]
    shingles = words.phrases(starts, starts + widths[doc_indices])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    # Counting byte values takes an eighth of the work of counting individual hash bits.
    bit_counts = [
        np.bincount(256 * doc_indices + byte, minlength=256 * len(widths)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS.astype(float)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def _segment_rotations(max_distance: int) -> list[list[range]]:
    """Return the segments' bit ranges in ring order, once for each starting segment."""
    n = max_distance + 1
    segments = [range(64 * i // n, 64 * (i + 1) // n) for i in range(n)]
    return [segments[start:] + segments[:start] for start in range(n)]


def _to_bitmask(bits: range) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


def _bucket_masks(max_distance: int) -> list[int]:
    """Return two masks per starting segment, each covering that segment and half of the next."""
    if max_distance == 0:
        return [_to_bitmask(range(64))]
    return [
        _to_bitmask(first) | _to_bitmask(second[half::2])
        for first, second, *_ in _segment_rotations(max_distance)
        for half in (0, 1)
    ]


def _sorting_masks(max_distance: int) -> np.ndarray:
    """Return masks that split the two segments after each start into interleaved thirds.

    Indexed by [third, start]. With at most two differing bits, at least one third must match.
    """
    if max_distance < 2:
        return np.zeros((1, max_distance + 1), np.int64)
    rings = _segment_rotations(max_distance)
    return np.array(
        [
            [_to_bitmask(r[1][n::3]) | _to_bitmask(r[2][n::3]) for r in rings]
            for n in range(3)
        ]
    )


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    chain_masks = np.array(
        [
            list(accumulate(map(_to_bitmask, ring)))
            for ring in _segment_rotations(max_distance)
        ]
    )
    chain_masks = chain_masks.view(np.uint64)
    for cells in _align_batches_to_cells(batches):
        fingerprints = cells["fingerprint"].to_numpy()
        starts = cells["start"].to_numpy()
        roots = np.arange(len(fingerprints))
        for a, b in _iter_candidate_pairs(
            cells, fingerprints & _sorting_masks(max_distance)[:, starts]
        ):
            diff_bits = (fingerprints[a] ^ fingerprints[b]).view(np.uint64)
            # The last chain covers the whole ring, so it checks the full Hamming distance.
            for length in range(min(2, len(chain_masks)), len(chain_masks) + 1):
                chain_distances = np.bitwise_count(
                    diff_bits & chain_masks[starts[a], length - 1]
                )
                viable = np.flatnonzero(
                    chain_distances <= length * max_distance // len(chain_masks)
                )
                a = a[viable]
                b = b[viable]
                diff_bits = diff_bits[viable]
            roots = min_component_labels(len(roots), roots[a], roots[b])[roots]
        has_edge = fingerprints != fingerprints[roots]
        endpoints = np.sort(
            [fingerprints[has_edge], fingerprints[roots[has_edge]]], axis=0
        )
        yield pa.record_batch({"a": endpoints[0], "b": endpoints[1]})


def _cell_bounds(cells: pa.RecordBatch) -> np.ndarray:
    return run_offsets(
        *(cells[name].to_numpy() for name in ("bucket", "start", "cell"))
    )


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no cell is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = _cell_bounds(rows)[-2]
        pending = [rows.slice(last_cell_start)]
        if last_cell_start:
            yield rows.slice(0, last_cell_start)
    yield from pending


def _iter_candidate_pairs(
    cells: pa.RecordBatch, sort_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices of pairs that share a cell and match on at least one sort key."""
    offsets = _cell_bounds(cells)
    sides = cells["side"].to_numpy()
    cell_ids = np.repeat(offsets[:-1], np.diff(offsets))
    for sort_key in sort_keys:
        order = np.lexsort([sides, sort_key, cell_ids])
        for a, b in _iter_pair_batches(
            run_offsets(cell_ids[order], sort_key[order]), sides[order]
        ):
            yield order[a], order[b]


def _iter_pair_batches(
    offsets: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each run's within-tile or cross-tile pairs in batches of bounded size."""
    row_indices = np.arange(len(sides))
    run_end = np.repeat(offsets[1:], np.diff(offsets))
    side_offsets = run_offsets(run_end, sides)
    first_candidate = np.where(
        sides == 0, row_indices + 1, np.repeat(side_offsets[1:], np.diff(side_offsets))
    )
    n_pairs = run_end - first_candidate
    for start, stop in pairwise(
        run_offsets(sizes_to_offsets(n_pairs)[:-1] // _PAIRS_PER_BATCH)
    ):
        batch = slice(start, stop)
        yield np.repeat(row_indices[batch], n_pairs[batch]), concat_ranges(
            first_candidate[batch], n_pairs[batch]
        )
