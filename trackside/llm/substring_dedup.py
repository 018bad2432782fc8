"""Corpus-wide substring deduplication with a count-min sketch prefilter.

Texts are shuffled once into blocks of a few megabytes, then processed in three passes:

1. Each block sketches its word windows. The count-min sketch is sharded by hash, so it scales with
   the corpus while no task holds more than one shard. Each shard merges the blocks' sparse
   sketches and flags, per block, the entries with an estimated count of at least two. Counts are
   never underestimated, so there are no false negatives.
2. Only the flagged candidates are grouped, by the 128-bit digest of their words, and each block
   receives flags marking which of its candidates are first occurrences.
3. Each block removes the candidates that are not first occurrences.

A block emits a window at most twice to the sketch and once to the grouping, regardless of its
frequency. This limits skew: even the most frequent passage adds one entry per block to a shard.
"""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trackside.llm.batches import from_blobs, run_offsets, to_blobs
from trackside.llm.corpus import doc_id, document_key, text
from trackside.llm.words import GOLDEN_RATIO, TokenizedTexts, mix64

WINDOW_WORDS = 20
BLOCK_BYTES = 4 << 20

# With at least five counters per window in each of three rows, the false positive rate for unique
# windows is below 1%. The multipliers are arbitrary odd numbers, giving one hash function per row.
_COUNTERS_PER_WINDOW = 5
_SKETCH_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

_RESPONSE_SCHEMA = "block long, shard long, flags binary"
_RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, stop: long>>
"""


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_shard: int = 1,
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window.

    A window is earlier if it has a smaller `doc_id` or an earlier position in the same text, always
    based on the original input. Returns one row per input row: `doc_id`, `text` (the remaining
    words, space-separated), `n_words`, `n_removed` and `removed` (half-open word index ranges).

    Null texts have no words, and no words are removed from texts shorter than a window. Null ids
    sort last, and a duplicate row counts as a later occurrence.

    `block_bytes` and `blocks_per_shard` affect performance only. The defaults suit small executors.
    Each block sends a row to each shard, so beyond a few hundred gigabytes raise both as far as
    memory allows: a task needs about 40 times its block size, or 8 times its shard's text size.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(doc_id(), document_key(), text()).select(
        "doc_id", "key.*", "text"
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / block_bytes), n_cores)
    passes = _DedupPasses(window_words, n_shards=math.ceil(n_blocks / blocks_per_shard))

    def group_by_block() -> GroupedData:
        # Range-partition on `draw` so that block order matches the order of texts sharing an id.
        block = F.shiftright((F.shiftright("draw", 32) + 2**31) * n_blocks, 32)
        return texts.withColumn("block", block).groupBy("block")

    sketches = group_by_block().applyInArrow(
        lambda rows: passes.sketch(rows), "block long, shard long, addresses binary"
    )
    candidate_flags = sketches.groupBy("shard").applyInArrow(
        _merge_sketches, _RESPONSE_SCHEMA
    )
    candidates = (
        group_by_block()
        .cogroup(candidate_flags.groupBy("block"))
        .applyInArrow(
            lambda rows, responses: passes.digest(rows, responses),
            "block long, shard long, digests binary, ids binary",
        )
    )
    first_occurrence_flags = candidates.groupBy("shard").applyInArrow(
        _mark_first_occurrences, _RESPONSE_SCHEMA
    )
    all_flags = candidate_flags.withColumn("final", F.lit(False)).unionByName(
        first_occurrence_flags.withColumn("final", F.lit(True))
    )
    return (
        group_by_block()
        .cogroup(all_flags.groupBy("block"))
        .applyInArrow(
            lambda rows, responses: passes.cut(rows, responses), _RESULT_SCHEMA
        )
    )


def flag_probable_duplicates(addresses: np.ndarray) -> np.ndarray:
    """Flag the 32-bit addresses whose count-min sketch estimate is at least two."""
    n_bits = min(32, (_COUNTERS_PER_WINDOW * len(addresses)).bit_length())
    is_candidate = np.ones(len(addresses), bool)
    for multiplier in _SKETCH_HASH_MULTIPLIERS:
        buckets = ((addresses * multiplier) >> np.uint32(32 - n_bits)).astype(np.intp)
        counters = np.zeros(1 << n_bits, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        is_candidate &= (counters >= 2)[buckets]
    return is_candidate


class _DocumentBlock:
    """A block of documents sorted by document key, with a sketch key for each word window."""

    def __init__(self, rows: pa.Table, width: int, n_shards: int):
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("id", "ascending"), ("draw", "ascending")])
        self.words = TokenizedTexts(self.rows["text"])
        self.width = width
        self.starts = self.words.window_starts(width)
        # A sketch key packs the shard in the high 32 bits and the address within it in the low 32.
        hash_halves = self._rolling_hashes().view("<u4").reshape(-1, 2)
        hash_halves[:, 1] %= np.uint32(n_shards)
        self.spots = hash_halves.view("<i8").ravel()

    def _rolling_hashes(self) -> np.ndarray:
        inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))
        powers, inverse_powers = (
            np.full(len(self.words), x).cumprod() for x in (GOLDEN_RATIO, inverse)
        )
        prefix_sums = np.cumulative_sum(
            self.words.hashes() * powers, include_initial=True
        )
        return mix64(
            (prefix_sums[self.starts + self.width] - prefix_sums[self.starts])
            * inverse_powers[self.starts]
        )

    def suspects(
        self, candidate_flags: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all candidate windows, plus each distinct one's first local index and digest."""
        order = np.argsort(self.spots)
        entry_indices = np.cumsum(_first_two_occurrences_mask(self.spots[order])) - 1
        windows = np.sort(order[_decode_flags(candidate_flags)[entry_indices]])
        starts = self.starts[windows]
        phrases = self.words.phrases(starts, starts + self.width)
        digests = np.fromiter(map(xxhash.xxh3_128_digest, phrases), "S16", len(windows))
        first_indices = _first_occurrence_indices(digests)
        first_indices = first_indices[
            np.argsort(self.spots[windows[first_indices]] >> 32, kind="stable")
        ]
        return windows, windows[first_indices], digests[first_indices]

    def messages(self, sketch_keys: np.ndarray, **entries: np.ndarray) -> pa.Table:
        """Serialize the entries into one row per shard. Inputs must already be sorted by shard."""
        offsets = run_offsets(sketch_keys >> 32)
        shards = sketch_keys[offsets[:-1]] >> 32
        blobs = {name: to_blobs(values, offsets) for name, values in entries.items()}
        return pa.table(
            {"block": np.full(len(shards), self.number), "shard": shards, **blobs}
        )


@dataclass(frozen=True)
class _DedupPasses:
    """Per-block logic for each pass. Responses contain one flag per entry the block emitted."""

    width: int
    n_shards: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, self.width, self.n_shards)
        sketch_keys = np.sort(block.spots)
        sketch_keys = sketch_keys[_first_two_occurrences_mask(sketch_keys)]
        return block.messages(sketch_keys, addresses=sketch_keys.astype(np.uint32))

    def digest(self, rows: pa.Table, candidate_flags: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, self.width, self.n_shards)
        _, distinct_windows, digests = block.suspects(candidate_flags)
        ids = block.rows["id"].to_numpy()[
            block.words.text_numbers[block.starts[distinct_windows]]
        ]
        return block.messages(block.spots[distinct_windows], digests=digests, ids=ids)

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, self.width, self.n_shards)
        words = block.words
        is_final = responses["final"].to_numpy()
        candidates, distinct_windows, _ = block.suspects(responses.filter(~is_final))
        first_occurrences = distinct_windows[_decode_flags(responses.filter(is_final))]
        duplicate_starts = block.starts[
            candidates[~np.isin(candidates, first_occurrences, kind="table")]
        ]

        follows_gap = np.diff(duplicate_starts, prepend=0) > self.width
        spans = run_offsets(
            words.text_numbers[duplicate_starts], np.cumsum(follows_gap)
        )
        starts = duplicate_starts[spans[:-1]]
        stops = duplicate_starts[spans[1:] - 1] + self.width
        doc_indices = words.text_numbers[starts]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(words.bounds)))
        removed = pa.StructArray.from_arrays(
            [starts - words.bounds[doc_indices], stops - words.bounds[doc_indices]],
            ["start", "stop"],
        )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "text": _remove_spans(words, starts, stops),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    doc_indices, stops - starts, len(words.counts)
                ).astype(int),
                "removed": pa.ListArray.from_arrays(span_offsets, removed),
            }
        )


def _remove_spans(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    keep_starts = np.sort(np.concatenate([words.bounds[:-1], stops]))
    keep_stops = np.sort(np.concatenate([words.bounds[1:], starts]))
    keep_starts, keep_stops = (
        keep_starts[keep_starts < keep_stops],
        keep_stops[keep_starts < keep_stops],
    )
    passages = words.phrases(keep_starts, keep_stops)
    n_passages = np.bincount(
        words.text_numbers[keep_starts], minlength=len(words.counts)
    )
    texts = [b" ".join(islice(passages, n)) for n in n_passages.tolist()]
    return pa.array(texts, pa.binary()).view(pa.string())


def _first_two_occurrences_mask(sorted_keys: np.ndarray) -> np.ndarray:
    """Flag the first two occurrences of each sketch key, which suffice to detect a duplicate."""
    mask = np.ones(len(sorted_keys), bool)
    mask[2:] = sorted_keys[2:] != sorted_keys[:-2]
    return mask


def _first_occurrence_indices(digests: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct digest."""
    codes = (
        to_blobs(digests, np.arange(len(digests) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def _merge_sketches(messages: pa.Table) -> pa.Table:
    addresses, offsets = from_blobs(messages["addresses"], np.uint32)
    return _build_responses(messages, flag_probable_duplicates(addresses), offsets)


def _mark_first_occurrences(messages: pa.Table) -> pa.Table:
    messages = messages.sort_by("block")
    digests, offsets = from_blobs(messages["digests"], "S16")
    order = np.argsort(from_blobs(messages["ids"], np.int64)[0], kind="stable")
    is_first = np.zeros(len(digests), bool)
    is_first[order[_first_occurrence_indices(digests[order])]] = True
    return _build_responses(messages, is_first, offsets)


def _build_responses(
    messages: pa.Table, flags: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return messages.select(["block", "shard"]).append_column(
        "flags", to_blobs(flags, offsets)
    )


def _decode_flags(responses: pa.Table) -> np.ndarray:
    return from_blobs(responses.sort_by("shard")["flags"], bool)[0]
