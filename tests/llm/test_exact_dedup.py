import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents, random_text
from tests.support import assert_same_rows, sample_source
from trackside.llm import jobs
from trackside.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text[normalize_whitespace(text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_job_matches_brute_force(spark, sample_rows):
    actual = jobs.find_exact_duplicates(spark, sample_source()).collect()
    assert_same_rows(actual, brute_force_exact_dedup(sample_rows))


@pytest.mark.parametrize("chunk_bytes", [64, 2048])
def test_edge_cases_match_brute_force(odd_docs, chunk_bytes):
    actual = find_exact_duplicates(odd_docs, chunk_bytes).drop("key").collect()
    assert_same_rows(actual, brute_force_exact_dedup(odd_docs.collect()))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("long"))
    a, b = "a" * 32, "b" * 32
    rows = list(enumerate([a + b, b + a, a + b, a, a + a, b]))
    actual = (
        find_exact_duplicates(make_documents(spark, rows), chunk_bytes=8)
        .drop("key")
        .collect()
    )
    assert_same_rows(actual, brute_force_exact_dedup(rows))


def test_dedup_keeps_one_unchanged_row_per_text(odd_docs):
    rows = odd_docs.collect()
    deduped = drop_exact_duplicates(odd_docs).collect()
    assert all(row in rows for row in deduped)
    assert_same_rows(
        [row[:1] for row in deduped],
        [row[:1] for row in brute_force_exact_dedup(rows) if row[3]],
    )


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


@settings(deadline=None)
@given(st.lists(st.text("abcé \n\t", max_size=120), min_size=1, max_size=6))
def test_chunks_reconstruct_text_and_are_independent_of_batch(texts):
    for text, chunks in zip(
        texts, content_defined_chunks(pa.array(texts), 8), strict=True
    ):
        assert b"".join(chunks) == normalize_whitespace(text)
        assert [chunks] == list(content_defined_chunks(pa.array([text]), 8))


def test_insertion_changes_only_nearby_chunks():
    text = random_text(0, 5000)
    before, after = content_defined_chunks(pa.array([text, f"a new start {text}"]), 256)
    assert len(before) > 40 and len(set(after) - set(before)) <= 3
