"""Deterministic random sampling and splitting with exact row counts, without a global sort.

Each row gets a sort key: a 64-bit hash of its identifying values. The first n rows are those whose
sort key is at most the n-th smallest. That cutoff is found from histograms of the sort keys'
leading bits, so the rows themselves are neither sorted nor shuffled, and the result is independent
of input order and partitioning.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.domain import SEED
from trackside.functions.hashes import row_hash
from trackside.sources.scratch import materialize

SORT_KEY = "_ticket"

# The single stratum used for unstratified sampling.
DEFAULT_STRATUM = ""

# Each pass resolves this many more bits of a cutoff, until few enough sort keys share the prefix
# for one final pass to collect them all.
_BITS_PER_PASS = 10
_MAX_TICKETS_FETCHED = 4_096

_COPIES_PER_TASK = 100_000


def with_sort_keys(rows: DataFrame, namespace: str, key: str) -> DataFrame:
    """Add a sort key hashed from each row's unique key. Each namespace has an independent order."""
    return rows.withColumn(SORT_KEY, F.xxhash64(F.lit(f"{namespace}/{SEED}"), key))


def with_content_sort_keys(
    rows: DataFrame, namespace: str, derived: Sequence[str] = ()
) -> DataFrame:
    """Add content-based sort keys to rows without a unique key. Duplicates get distinct sort keys.

    `derived` columns are computed from the others and are excluded from the hash, so that
    floating-point differences in them do not affect the order.
    """
    return _with_copy_sort_keys(
        _explode_copies(_count_copies(rows, derived)), namespace
    )


def materialize_with_content_sort_keys(
    rows: DataFrame, namespace: str, derived: Sequence[str] = ()
) -> DataFrame:
    """Materialize `with_content_sort_keys` for reuse, reading and shuffling the input only once."""
    counts = materialize(_count_copies(rows, derived))
    if not counts.filter(F.col("_copies") > _COPIES_PER_TASK).isEmpty():
        return materialize(_with_copy_sort_keys(_explode_copies(counts), namespace))
    exploded = counts.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return _with_copy_sort_keys(exploded, namespace)


def _count_copies(rows: DataFrame, derived: Sequence[str]) -> DataFrame:
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    hash_columns = [name for name in rows.columns if name not in derived]
    return counts.withColumn("_content", row_hash(hash_columns))


def _explode_copies(counts: DataFrame) -> DataFrame:
    """Explode counts into rows numbered by `_copy`, splitting large counts across tasks."""
    is_large = F.col("_copies") > _COPIES_PER_TASK
    chunk_starts = F.sequence(F.lit(1), "_copies", F.lit(_COPIES_PER_TASK))
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = counts.filter(is_large).withColumn("_first", F.explode(chunk_starts))
    small = counts.filter(~is_large).withColumn("_first", F.lit(1))
    chunks = small.unionByName(large.repartition(n_partitions, *large.columns))
    chunk_end = F.least("_copies", F.col("_first") + (_COPIES_PER_TASK - 1))
    return chunks.select(
        *counts.columns, F.explode(F.sequence("_first", chunk_end)).alias("_copy")
    )


def _with_copy_sort_keys(exploded: DataFrame, namespace: str) -> DataFrame:
    sort_key = F.xxhash64(F.lit(f"{namespace}/{SEED}"), "_content", "_copy")
    return exploded.withColumn(SORT_KEY, sort_key).drop("_copies", "_content", "_copy")


def uniform_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample exactly `size` rows without replacement, or all rows if there are fewer.

    Sort keys are computed from row hashes, so only the hashes need to be shuffled to sample each
    duplicate separately. A second scan then retrieves the `size` selected rows.
    """
    hashed = rows.withColumn("_mark", row_hash(rows.columns))
    sampled = (
        with_content_sort_keys(hashed.select("_mark"), "sample")
        .orderBy(SORT_KEY)
        .limit(size)
    )
    sample_counts = sampled.groupBy("_mark").agg(F.count("*").alias("_wins"))
    matched = hashed.join(F.broadcast(sample_counts), "_mark").distinct()
    return matched.selectExpr("*", "explode(sequence(1, _wins)) as _win").select(
        *rows.columns
    )


class _RankSearch(NamedTuple):
    """Search state: the target is the `rank`-th of the `size` sort keys starting with `prefix`."""

    prefix: int
    rank: int
    size: int


class StratifiedSampler:
    """Select rows in sort key order within each of a few strata, such as class labels.

    Rows with a null stratum are excluded. Two columns of the input are scanned several times, so
    it should be materialized rather than the result of a shuffle.
    """

    def __init__(self, rows: DataFrame, stratum_col: str | None = None):
        self._stratum = (
            F.lit(DEFAULT_STRATUM) if stratum_col is None else F.col(stratum_col)
        )
        self._tickets = rows.select(self._stratum.alias("stratum"), SORT_KEY).dropna()
        self._shift = 64 - _BITS_PER_PASS
        self._histograms = self._count_prefixes(self._tickets, self._shift)
        self.sizes = {
            name: sum(size for _, size in histogram)
            for name, histogram in sorted(self._histograms.items())
        }
        self.total = sum(self.sizes.values())

    def first(self, places: Mapping[str, int]) -> Column:
        """Return true for the first `places[stratum]` rows of each stratum, and false otherwise."""
        is_selected = self.deal(
            {name: [count] for name, count in places.items()}, [True]
        )
        return F.coalesce(is_selected, F.lit(False))

    def deal(
        self, split_sizes: Mapping[str, Sequence[int]], labels: Sequence
    ) -> Column:
        """Assign `labels` using each stratum's row counts in `split_sizes`; other rows get null."""
        bounds = [
            (name, end, label)
            for name, sizes in split_sizes.items()
            for size, end, label in zip(sizes, accumulate(sizes), labels, strict=True)
            if size > 0
        ]
        cutoffs = self._tickets_at(
            [(name, end) for name, end, _ in bounds if end < self.sizes[name]]
        )
        assignment = F.when(F.lit(False), labels[0])
        for name, end, label in bounds:
            in_split = (
                F.col(SORT_KEY) <= cutoffs[name, end]
                if (name, end) in cutoffs
                else F.lit(True)
            )
            assignment = assignment.when((self._stratum == name) & in_split, label)
        return assignment

    def _tickets_at(self, wanted: list[tuple[str, int]]) -> dict[tuple[str, int], int]:
        """Find the sort key at each (stratum, 1-based rank), sharing passes across all searches."""
        searches = {
            (name, rank): _locate_rank(self._histograms[name], rank)
            for name, rank in wanted
        }
        shift = self._shift
        while searches and shift > 0:
            can_collect = (
                max(search.size for search in searches.values()) <= _MAX_TICKETS_FETCHED
            )
            bits = shift if can_collect else min(shift, _BITS_PER_PASS)
            is_candidate = F.lit(False)
            for (name, _), search in searches.items():
                matches_prefix = F.shiftright(SORT_KEY, shift) == search.prefix
                is_candidate |= (F.col("stratum") == name) & matches_prefix
            shift -= bits
            histograms = self._count_prefixes(self._tickets.filter(is_candidate), shift)
            for (name, rank), search in searches.items():
                buckets = [
                    entry
                    for entry in histograms[name]
                    if entry[0] >> bits == search.prefix
                ]
                searches[name, rank] = _locate_rank(buckets, search.rank)
        return {target: search.prefix for target, search in searches.items()}

    @staticmethod
    def _count_prefixes(
        sort_keys: DataFrame, shift: int
    ) -> dict[str, list[tuple[int, int]]]:
        counts = (
            sort_keys.groupBy("stratum", F.shiftright(SORT_KEY, shift))
            .count()
            .collect()
        )
        histograms = defaultdict(list)
        for name, prefix, size in sorted(counts):
            histograms[name].append((prefix, size))
        return histograms


def _locate_rank(histogram: list[tuple[int, int]], rank: int) -> _RankSearch:
    cumulative_counts = list(accumulate(size for _, size in histogram))
    index = bisect_left(cumulative_counts, rank)
    prefix, size = histogram[index]
    return _RankSearch(prefix, rank - (cumulative_counts[index] - size), size)
