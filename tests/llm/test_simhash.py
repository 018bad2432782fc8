import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import split_words
from tests.support import assert_same_rows, sample_source
from trackside.llm import jobs
from trackside.llm.components import connected_components
from trackside.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from trackside.sources.literals import literal_table


def simhash(text):
    words = [word.lower() for word in split_words(text)]
    shingles = [
        words[n : n + 4] for n in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_dedup(rows):
    fingerprints = [(row.doc_id, simhash(row.text)) for row in rows]
    components = find_connected_components(
        close_pairs({fp for _, fp in fingerprints}, 4)
    )
    with_ids = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (n for n, other_fp in with_ids if other_fp in components.get(fp, {fp})),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_job_matches_brute_force(spark, sample_rows):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_near_dedup(sample_rows)
    ]
    assert_same_rows(
        jobs.find_near_duplicates(spark, sample_source()).collect(), expected
    )


def test_finds_and_drops_near_duplicates_in_edge_cases(odd_docs):
    rows = odd_docs.collect()
    actual = find_near_duplicates(odd_docs).collect()
    expected = brute_force_near_dedup(rows)
    assert_same_rows(
        [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual], expected
    )
    deduped = drop_near_duplicates(odd_docs).collect()
    assert all(row in rows for row in deduped)
    assert_same_rows(
        [row[:1] for row in deduped], zip([-2, 3, 9, 13, 14, 15, 16, 17, None])
    )


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(4, 4096), (4, 3), (1, 5), (0, 5), (7, 4096)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, tile_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(60):
        fp = rng.getrandbits(64)
        for _ in range(rng.choice([2, 2, 30])):
            fingerprints.add(fp - 2**63)
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            )
    fingerprints_df = literal_table(spark, zip(fingerprints), "fingerprint long")
    edges = find_spanning_edges(fingerprints_df, distance, tile_size).collect()
    assert find_connected_components(edges) == find_connected_components(
        close_pairs(fingerprints, distance)
    )


def test_connected_components_of_path_star_and_clique_over_multiple_iterations(spark):
    edges = [(n, n + 1) for n in range(80)]
    edges += [(1000, n) for n in range(900, 960)] + list(combinations(range(-12, 0), 2))
    actual = connected_components(
        literal_table(spark, edges, "a long, b long"), 40
    ).collect()
    assert len({row.component for row in actual}) == 3
    assert len(actual) == len(
        find_connected_components(edges)
    ) and find_connected_components(actual) == find_connected_components(edges)
