"""Exact top-k search by inner product, with MaxScore pruning.

Each vector dimension is treated as a term whose postings are the candidates' values in that
dimension. Within a segment of candidates, the minimum and maximum postings bound each query term's
score contribution. The terms with the lowest bounds, which together cannot exceed the query's k-th
best score, are non-essential. Essential postings are scanned in full; the others are probed in
descending bound order, only while a candidate can still reach the top k.

Queries are partitioned into blocks and candidates into shards, both of bounded size, since either
input may grow with the data. Each block-shard pair is searched in one task, and the results are
merged across shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.llm.batches import concat_ranges, run_offsets

SHARD_ROWS = 32_768
BLOCK_ROWS = 16_384

_SEGMENT_ROWS = 2048
_QUERY_BATCH_SIZE = 128
_SCORE_SENTINEL = -(2**62)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector` of floor(scale * x) for each x in `embedding`.

    Drops null ids, null vectors, vectors with a null or non-finite component, and vectors large
    enough (a norm near 2^30 after scaling) that their scores might overflow a long.
    """
    scaled_expr = f"{int(scale)} * cast(x as double)"
    is_valid = F.expr(
        f"forall(embedding, x -> pow({scaled_expr}, 2) * size(embedding) < pow(2, 60))"
    )
    return embeddings.filter(is_valid & F.col("vec_id").isNotNull()).selectExpr(
        "cast(vec_id as long) as vec_id",
        f"transform(embedding, x -> floor({scaled_expr})) as vector",
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must come from `quantize`. Self-matches are excluded, and ties go to the smaller id.
    If there are fewer than `k` candidates, all are returned; if there are none, the result is
    empty. Shorter vectors are zero-padded. Duplicate ids count once, with their highest score.
    `shard_rows` and `block_rows` affect performance only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(
        math.ceil(candidates.count() / shard_rows), math.ceil(n_cores / n_blocks)
    )

    def partition_and_replicate(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ):
        return df.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int").alias(hash_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
        ).groupBy("block", "shard")

    shard_results = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(
            partition_and_replicate(candidates, "shard", n_shards, "block", n_blocks)
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        shard_results.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def max_score_search(
    queries: np.ndarray, segment: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, candidate indices and scores for pairs above the query's threshold."""
    n_terms = queries.shape[1]
    upper_bounds = np.maximum(
        queries * segment.max(axis=0), queries * segment.min(axis=0)
    ).clip(min=0)
    term_order = np.argsort(upper_bounds, axis=1)
    # Maximum total contribution of the n terms with the lowest bounds.
    cumulative_bounds = np.cumulative_sum(
        np.sort(upper_bounds, axis=1), axis=1, include_initial=True
    )
    n_nonessential = (cumulative_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)
    is_essential = np.argsort(term_order, axis=1) >= n_nonessential[:, None]

    partial_scores = _exact_inner_products(queries * is_essential, segment)
    cutoffs = thresholds[:, None] - cumulative_bounds
    query, candidate = np.nonzero(
        partial_scores > np.take_along_axis(cutoffs, n_nonessential[:, None], axis=1)
    )
    score = partial_scores[query, candidate]
    n_remaining = n_nonessential[query]
    while len(query):
        done = n_remaining == 0
        yield query[done], candidate[done], score[done]
        n_remaining = n_remaining - 1
        term = term_order.take(query * n_terms + n_remaining)
        score += queries.take(query * n_terms + term) * segment.take(
            candidate * n_terms + term
        )
        competitive = np.flatnonzero(
            ~done & (score > cutoffs.take(query * (n_terms + 1) + n_remaining))
        )
        query = query[competitive]
        candidate = candidate[competitive]
        score = score[competitive]
        n_remaining = n_remaining[competitive]


def _exact_inner_products(queries: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Compute all inner products, using much faster floating-point math when it is exact."""
    if (np.abs(queries) @ np.abs(segment).max(axis=0)).max() < 2**53:
        return (queries.astype(float) @ segment.T.astype(float)).astype(np.int64)
    return queries @ segment.T


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    n_terms = max(
        pc.max(pc.list_value_length(t["vector"])).as_py() or 1 for t in (block, shard)
    )
    queries = _to_matrix(block["vector"], n_terms)
    vectors = _to_matrix(shard["vector"], n_terms)
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        results.append(
            _find_shard_top_k(
                query_ids[batch], queries[batch], candidate_ids, vectors, k
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _find_shard_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query's top `k` candidates within one shard.

    Candidates are sorted by ascending id, so a later one must strictly exceed the k-th best score.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries), _SCORE_SENTINEL)
    start = 0
    while start < len(candidate_ids):
        # Segments start small, since nothing can be pruned before there is a threshold.
        stop = start + min(max(start, 8 * k), _SEGMENT_ROWS)
        matches = [
            np.stack([query, candidate_ids[start + candidate], score])
            for query, candidate, score in max_score_search(
                queries, vectors[start:stop], thresholds
            )
        ]
        top_k = np.hstack([top_k, *matches])
        top_k, ranks = _top_k_per_query(top_k[:, query_ids[top_k[0]] != top_k[1]], k)
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        start = stop
    return np.stack([query_ids[top_k[0]], top_k[1], top_k[2]])


def _top_k_per_query(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, id, score) columns of each query's top `k` distinct ids, with ranks."""
    matches = matches[:, np.lexsort([-matches[2], matches[1], matches[0]])]
    matches = matches[:, run_offsets(matches[0], matches[1])[:-1]]
    matches = matches[:, np.lexsort([-matches[2], matches[0]])]
    sizes = np.diff(run_offsets(matches[0]))
    ranks = concat_ranges(np.ones_like(sizes), sizes)
    return matches[:, ranks <= k], ranks[ranks <= k]


def _to_matrix(vectors: pa.ChunkedArray, n_terms: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_terms), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(n_terms) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
