import hashlib
import random

import numpy as np
import pytest

from tests.llm.corpora import make_documents, random_text, split_words
from tests.support import assert_same_rows, sample_source
from trackside.llm import jobs
from trackside.llm.substring_dedup import (
    flag_probable_duplicates,
    remove_repeated_passages,
)


def brute_force_substring_dedup(rows, width):
    seen, result = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = b" ".join(words[start : start + width])
            if window in seen:
                removed_indices.update(range(start, start + width))
            seen.add(window)
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result.append(
            (
                doc_id,
                deduped_text.decode(),
                len(words),
                len(removed_indices),
                sorted(removed_indices),
            )
        )
    return result


def collect_with_word_indices(df):
    return [
        (*r[:4], [i for span in r.removed for i in range(*span)]) for r in df.collect()
    ]


def test_job_matches_brute_force(spark, sample_rows):
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(deduped_text.encode()).hexdigest())
        for doc_id, deduped_text, n_words, n_removed, _ in brute_force_substring_dedup(
            sample_rows, 20
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(
        jobs.remove_repeated_passages(spark, sample_source()).collect(), expected
    )


@pytest.mark.parametrize(("width", "blocks_per_shard"), [(1, 1), (5, 1), (5, 8)])
def test_removes_dense_overlapping_duplicates_across_blocks(
    spark, width, blocks_per_shard
):
    ids = random.Random(1).sample(range(-500, 500), 150)
    rows = [(doc_id, random_text(doc_id, doc_id % 40, vocabulary=5)) for doc_id in ids]
    result = remove_repeated_passages(
        make_documents(spark, rows), width, 400, blocks_per_shard
    )
    assert_same_rows(
        collect_with_word_indices(result), brute_force_substring_dedup(rows, width)
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    result = remove_repeated_passages(odd_docs)
    assert_same_rows(
        collect_with_word_indices(result),
        brute_force_substring_dedup(odd_docs.collect(), 20),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []


def test_sketch_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(2**32, size=100_000, dtype=np.uint32)
    flags = flag_probable_duplicates(np.concatenate([hashes, hashes[:1000]]))
    assert flags[:1000].all() and flags[-1000:].all()
    assert flags[1000:-1000].mean() < 0.01


def test_texts_are_scanned_once(spark):
    result = jobs.remove_repeated_passages(spark, sample_source())
    result.collect()
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
