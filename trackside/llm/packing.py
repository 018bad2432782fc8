"""Packing documents into fixed-length training sequences that each match the target source mix.

Each source is a queue of tokens, scheduled by deficit round-robin. Every round credits each queue
with its share of one window, dequeues the integer part of its credit in tokens, and carries the
remainder over as its deficit. When a queue is exhausted, its credit is redistributed to the others.

A queue's cumulative credit, tokens served and deficit all have a closed form for any number of
rounds. A task can therefore start anywhere in the schedule and get exactly the same result as if the
deficits had been carried through all earlier windows and partitions.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.batches import (
    sizes_to_offsets,
    from_blobs,
    concat_ranges,
    run_offsets,
    to_blobs,
)
from trackside.llm.corpus import doc_id, text
from trackside.llm.groups import with_prefix_sum
from trackside.llm.tokens import Vocabulary, tokenize
from trackside.sources.literals import literal_table
from trackside.sources.scratch import checkpoint, materialize

WINDOW_TOKENS = 4096

# Minimum share of a round per queue. Bounds the number of queues and avoids tiny chunks.
MIN_SHARE = 1 / 256

_TURNS_PER_BATCH = 8192
_DOCUMENT_COLUMNS = ["doc_id", "copy", "source", "doc_tokens"]
_PIECES_SCHEMA = """
    doc_id long, copy long, source string, doc_tokens long,
    start long, length long, ids binary, sequence_id long, offset long
"""


class DeficitRoundRobin:
    """A deficit round-robin schedule over token queues. `totals` and `weights` must be positive."""

    def __init__(self, totals: Sequence[int], weights: Sequence[float], window: int):
        self.totals = np.array(totals, np.int64)
        self.weights = np.array(weights, float)
        self.window = window
        # Credit is weight times virtual time, which advances faster each time a queue is exhausted.
        finish_times = self.totals / self.weights
        self._clocks = np.concatenate([[0.0], np.unique(finish_times)[:-1]])
        self._credited = self._credits(self._clocks).sum(axis=1)
        self._weight_left = (finish_times > self._clocks[:, None]) @ self.weights

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative tokens served per queue after each given number of rounds."""
        credit = rounds * float(self.window)
        phase = np.searchsorted(self._credited, credit, side="right") - 1
        times = (
            self._clocks[phase]
            + (credit - self._credited[phase]) / self._weight_left[phase]
        )
        return self._credits(times).astype(np.int64)

    def round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Estimate the round in which each queue reaches a position, to within one round."""
        credit = self._credits(positions / self.weights[queues]).sum(axis=1)
        return (credit / self.window).astype(np.int64)

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split queue ranges into turns and return their range indices, output offsets and lengths."""
        first_round = np.maximum(self.round_of(queues, starts) - 1, 0)
        n_rounds = self.round_of(queues, stops) + 2 - first_round
        range_idx = np.repeat(np.arange(len(queues)), n_rounds)
        rounds = concat_ranges(first_round, n_rounds)
        before = self.served(rounds)
        after = self.served(rounds + 1)
        # Queues with a lower index have already been served in the current round.
        is_served = np.arange(len(self.totals)) < queues[range_idx, None]
        current = np.arange(len(rounds)), queues[range_idx]
        turn_starts = np.maximum(before[current], starts[range_idx])
        turn_ends = np.minimum(after[current], stops[range_idx])
        out_starts = (
            np.where(is_served, after, before).sum(axis=1)
            + turn_starts
            - before[current]
        )
        non_empty = turn_starts < turn_ends
        return (
            range_idx[non_empty],
            out_starts[non_empty],
            (turn_ends - turn_starts)[non_empty],
        )

    def _credits(self, times: np.ndarray) -> np.ndarray:
        return np.minimum(np.outer(times, self.weights), self.totals)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    window: int = WINDOW_TOKENS,
    proportions: Mapping[str | None, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize the documents and split them into chunks that fill sequences of `window` tokens.

    `proportions` maps a `source` to its target share of each sequence until it is exhausted.
    Unlisted sources get their share of all tokens, so by default every sequence matches the corpus
    distribution; those below `MIN_SHARE` are pooled into one queue. Shares are normalized to sum to
    1. Every token is packed exactly once, and only the last sequence can be incomplete.

    Returns one row per chunk: `doc_id`, `copy` (zero-based index among rows with that id), `source`,
    `doc_tokens`, `start` (within the document), `length`, `ids` (little-endian uint32),
    `sequence_id` and `offset`. A null or empty text yields only the end token. Null sources and ids
    are treated as regular values, and each duplicate row is packed at an independent position.
    """
    if window < 1:
        raise ValueError("a window needs at least one token")
    texts = docs.select(
        doc_id(), F.col("source").cast("string").alias("source"), text()
    )
    tokenized = materialize(
        tokenize(texts, vocabulary)
        .withColumnRenamed("n_ids", "doc_tokens")
        .withColumn("row", F.monotonically_increasing_id())
    )
    queued, schedule = _assign_queues(tokenized.drop("ids"), proportions or {}, window)
    queued = queued.withColumn("id", F.struct("doc_id"))
    numbered = with_prefix_sum(queued, "copy", F.lit(1), "id", F.xxhash64("row"), "row")
    sort_key = F.xxhash64("id", "copy", F.lit(seed))
    with_offsets = with_prefix_sum(
        checkpoint(numbered), "first", F.col("doc_tokens"), "queue", sort_key, "row"
    )
    return (
        with_offsets.join(tokenized.select("row", "ids"), "row")
        .select(*_DOCUMENT_COLUMNS, "queue", "first", "ids")
        .mapInArrow(
            partial(_split_batches, schedule=schedule, dtype=vocabulary.dtype),
            _PIECES_SCHEMA,
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Build one row per sequence, with its `ids` padded to `window` and its chunk `offsets`."""
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return chunks.groupBy("sequence_id").agg(
        F.expr(
            f"rpad(listagg(ids) within group (order by offset), {4 * window}, X'{pad_hex}') as ids"
        ),
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


def _assign_queues(
    docs: DataFrame, proportions: Mapping[str | None, float], window: int
) -> tuple[DataFrame, DeficitRoundRobin]:
    """Add a `queue` column and build the schedule. Dedicated queues are served largest first."""
    spark = docs.sparkSession
    source_sizes = checkpoint(
        docs.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    )
    total = source_sizes.agg(F.sum("tokens")).first()[0] or 0
    is_listed = F.coalesce(F.col("source").isin(*proportions), F.isnull("source"))
    dedicated = source_sizes.filter(is_listed | (F.col("tokens") >= MIN_SHARE * total))
    dedicated = dedicated.orderBy(F.desc("tokens"), "source").head(
        len(proportions) + round(1 / MIN_SHARE) + 1
    )

    totals = [tokens for _, tokens in dedicated]
    shares = [proportions.get(source, tokens / total) for source, tokens in dedicated]
    if pooled_tokens := total - sum(totals):
        totals = [*totals, pooled_tokens]
        shares = [*shares, pooled_tokens / total]
    schedule = DeficitRoundRobin(
        totals, np.maximum(shares, MIN_SHARE * (sum(shares) or 1)), window
    )
    queue_lookup = literal_table(
        spark, enumerate(row.source for row in dedicated), "queue int, name string"
    )
    queued = docs.join(
        F.broadcast(queue_lookup), F.col("source").eqNullSafe(F.col("name")), "left"
    )
    return queued.drop("name").fillna(len(dedicated), "queue"), schedule


def _split_batches(
    batches: Iterator[pa.RecordBatch], schedule: DeficitRoundRobin, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    quanta = schedule.window * schedule.weights / schedule.weights.sum()
    for batch in batches:
        n_turns = (
            batch["doc_tokens"].to_numpy() // quanta[batch["queue"].to_numpy()] + 3
        )
        for start, stop in pairwise(
            run_offsets(np.cumsum(n_turns) // _TURNS_PER_BATCH)
        ):
            yield _split_documents(batch.slice(start, stop - start), schedule, dtype)


def _split_documents(
    docs: pa.RecordBatch, schedule: DeficitRoundRobin, dtype: np.dtype
) -> pa.RecordBatch:
    queues, starts, sizes = (
        docs[name].to_numpy() for name in ("queue", "first", "doc_tokens")
    )
    doc_idx, out_starts, lengths = schedule.turns(queues, starts, starts + sizes)

    # Merge turns of the same document that are contiguous in the output into a single run.
    turn_offsets = sizes_to_offsets(lengths)
    run_bounds = run_offsets(doc_idx, out_starts - turn_offsets[:-1])
    doc_idx, out_starts = doc_idx[run_bounds[:-1]], out_starts[run_bounds[:-1]]
    out_ends = out_starts + np.diff(turn_offsets[run_bounds])

    window = schedule.window
    n_chunks = (out_ends - 1) // window - out_starts // window + 1
    sequence_ids = concat_ranges(out_starts // window, n_chunks)
    doc_idx, out_starts, out_ends = (
        np.repeat(x, n_chunks) for x in (doc_idx, out_starts, out_ends)
    )
    offsets = np.maximum(out_starts - sequence_ids * window, 0)
    lengths = np.minimum(out_ends - sequence_ids * window, window) - offsets

    token_ids, doc_bounds = from_blobs(docs["ids"], dtype)
    chunk_bounds = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_idx) for name in _DOCUMENT_COLUMNS},
            "start": chunk_bounds[:-1] - doc_bounds[doc_idx],
            "length": lengths,
            "ids": to_blobs(token_ids.astype("<u4"), chunk_bounds),
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )
