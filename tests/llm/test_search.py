import math
import random

import numpy as np

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, sample_source
from trackside.llm import jobs
from trackside.llm.corpus import read_corpus_table
from trackside.llm.search import max_score_search, quantize, top_inner_products
from trackside.sources.literals import literal_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k, query_stride=1):
    vectors = [
        (n, [math.floor(256 * x) for x in embedding]) for n, embedding, *_ in rows
    ]
    best_scores = {n: {} for n, _ in vectors if n % query_stride == 0}
    for query_id, query in (pair for pair in vectors if pair[0] in best_scores):
        for n, vector in (pair for pair in vectors if pair[0] != query_id):
            score = sum(a * b for a, b in zip(query, vector))
            best_scores[query_id][n] = max(score, best_scores[query_id].get(n, score))
    return [
        (query_id, rank, n, scores[n])
        for query_id, scores in best_scores.items()
        for rank, n in enumerate(sorted(scores, key=lambda n: (-scores[n], n))[:k], 1)
    ]


def search_all(spark, rows, k, **kwargs):
    vectors = quantize(
        with_conflicting_columns(literal_table(spark, rows, EMBEDDINGS_SCHEMA))
    )
    return top_inner_products(vectors, vectors, k, **kwargs).collect()


def test_job_matches_brute_force(spark):
    rows = read_corpus_table(spark, sample_source(), "embeddings").collect()
    actual = jobs.find_neighbours(spark, sample_source()).collect()
    assert_same_rows(actual, brute_force_top_k(rows, 5, 50))


def test_breaks_ties_by_smallest_id_across_segments_and_shards(spark):
    rng = random.Random(0)
    rows = [
        (n, [rng.choice([-1.0, 0.0, 1.0]) for _ in range(4)]) for n in range(-300, 300)
    ]
    actual = search_all(spark, rows, 3, shard_rows=200, block_rows=200)
    assert_same_rows(actual, brute_force_top_k(rows, 3))


def test_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.25]),
        (1, [0.5, -0.25]),
        (2, [-0.5, 0.1, 0.9]),
        (2, [0.7]),
        (3, []),
        (4, [0.0, 0.0]),
        (5, [1_000_000.01, -1_000_000.3]),
        (6, [1_000_001.01, 3.0]),
    ]
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (11, [1e30]),
    ]
    rows = [*valid_rows, *invalid_rows, (None, [1.0])]
    assert_same_rows(search_all(spark, rows, 9), brute_force_top_k(valid_rows, 9))


def test_no_candidates(spark):
    assert search_all(spark, [], 5) == search_all(spark, [(0, [1.0])], 5) == []


def test_pruning_returns_exactly_the_pairs_above_the_threshold():
    rng = np.random.default_rng(0)
    queries = rng.integers(-99, 99, (20, 16))
    segment = rng.integers(-99, 99, (300, 16))
    scores = queries @ segment.T
    thresholds = rng.integers(-5000, 40_000, 20)
    actual = [
        hit
        for batch in max_score_search(queries, segment, thresholds)
        for hit in zip(*batch)
    ]
    above_threshold = np.argwhere(scores > thresholds[:, None])
    assert sorted(actual) == [(q, c, scores[q, c]) for q, c in above_threshold]
