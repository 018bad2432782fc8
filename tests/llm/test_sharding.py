import heapq
from collections import Counter, defaultdict
from zlib import crc32

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents
from tests.support import assert_same_rows, sample_source
from trackside.llm import jobs
from trackside.llm.sharding import assign_shards, deal, text_group_key, write_shards


def sequential_shard_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_valid_shard_assignments(assignments, n_shards):
    """Check (group, size, shard, slot) tuples for co-location, contiguous slots and load balance."""
    sizes = Counter()
    shards = defaultdict(set)
    slots = defaultdict(list)
    loads = [0] * n_shards
    for group, size, shard, slot in assignments:
        sizes[group] += size
        loads[shard] += size
        shards[group].add(shard)
        slots[shard].append(slot)
    assert all(len(shard_ids) == 1 for shard_ids in shards.values())
    assert all(
        sorted(slot_ids) == list(range(len(slot_ids))) for slot_ids in slots.values()
    )
    assert loads == sequential_shard_loads(sizes.values(), n_shards)


def shard_by_text(docs, n_shards):
    return assign_shards(
        docs, n_shards, group=text_group_key(), size=F.octet_length("text")
    )


def get_shard_assignments(rows):
    return [(r.text or "", len((r.text or "").encode()), r.shard, r.slot) for r in rows]


def test_job_shard_loads_match_sequential_scheduling(spark, sample_rows):
    texts = {row.doc_id: row.text.encode() for row in sample_rows}
    actual = jobs.assign_shards(spark, sample_source()).collect()
    expected = [
        (doc_id, len(text) + 16, crc32(text), "bytes") for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert_valid_shard_assignments(
        [(texts[r.doc_id], r.size, r.shard, r.slot) for r in actual], 40
    )


def test_handles_skewed_group_among_equal_sized_groups(spark):
    rows = [(n, "copy" if n % 3 == 0 else f"{n:05}") for n in range(3000)]
    actual = shard_by_text(make_documents(spark, rows), 7).collect()
    assert len(actual) == len(rows)
    assert_valid_shard_assignments(get_shard_assignments(actual), 7)


def test_edge_case_rows_are_sharded_and_written_unchanged(spark, odd_docs, tmp_path):
    write_shards(shard_by_text(odd_docs, 4), str(tmp_path / "shards"), rows_per_file=3)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_valid_shard_assignments(get_shard_assignments(written.collect()), 4)
    assert_same_rows(
        *(df.drop("shard", "slot").collect() for df in (written, odd_docs))
    )


def test_empty_input(no_docs):
    assert shard_by_text(no_docs, 4).collect() == []


@given(
    st.lists(st.integers(0, 200), min_size=1, max_size=6),
    st.integers(0, 9),
    st.integers(1, 90),
)
def test_bulk_assignment_matches_sequential_assignment(initial_loads, size, n_groups):
    bulk_heap, sequential_heap = (
        sorted((load, shard) for shard, load in enumerate(initial_loads))
        for _ in range(2)
    )
    groups_per_shard = Counter()
    for _ in range(n_groups):
        load, shard = heapq.heappop(sequential_heap)
        heapq.heappush(sequential_heap, (load + size, shard))
        groups_per_shard[shard] += 1
    assert deal(bulk_heap, size, n_groups) == groups_per_shard
    assert sorted(bulk_heap) == sorted(sequential_heap)
