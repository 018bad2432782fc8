"""Size-balanced sharding by longest-processing-time (LPT) scheduling of indivisible groups.

Groups are assigned, largest first, to the least loaded shard. Equal-sized groups are
interchangeable, so the heap-based scheduler iterates over a size histogram instead of individual
groups. For a total size T there are fewer than sqrt(2T) distinct sizes, and they stream through a
single task that holds only the shard loads. Each group then looks up its shard by its rank among
groups of the same size. The resulting loads are identical to scheduling each group individually.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column
from trackside.llm.corpus import nest_columns, doc_id, text, unnest_columns
from trackside.llm.groups import salt_bucket, window_prefix_sum, with_prefix_sum
from trackside.sources.scratch import checkpoint

_PLAN_SCHEMA = pa.schema(
    {"size": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)


def text_group_key() -> Column:
    """Return a hash key that groups identical texts, treating null as empty."""
    return F.unhex(F.sha2(text(), 256))


def assign_shards(
    docs: DataFrame, n_shards: int, *, group: ColumnOrName, size: ColumnOrName
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, its contiguous 0-based position within the shard.

    Rows with the same `group`, including null, get consecutive slots in one shard, as do duplicate
    rows. A null or negative `size` counts as 0. No shard exceeds the least loaded shard by more
    than the size of its own smallest group. Load ties go to the lowest shard id, and equal-sized
    groups are ordered by hash. `docs` is read twice and must not change between reads.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    salted_docs = nest_columns(
        docs,
        F.struct(as_column(group).alias("value")).alias("group"),
        F.greatest(as_column(size).cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(doc_id()).alias("draw"),
    ).withColumn("part", salt_bucket(docs.sparkSession, "draw"))
    partial_totals = checkpoint(
        salted_docs.groupBy("group", "part").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    groups = partial_totals.groupBy("group").agg(
        F.sum("size").alias("size"), F.sum("rows").alias("rows")
    )
    assignments = checkpoint(_assign_groups_to_shards(checkpoint(groups), n_shards))
    group_offsets = with_prefix_sum(
        assignments,
        "slot",
        F.col("rows"),
        "shard",
        F.xxhash64("shard", "group"),
        "group",
    )
    bucket_offsets = partial_totals.join(
        group_offsets.select("group", "shard", "slot"), "group"
    ).select(
        "group",
        "part",
        "shard",
        (F.col("slot") + window_prefix_sum("rows", ["group"], ["part"])).alias("slot"),
    )
    row_offset = (
        F.row_number().over(Window.partitionBy("group", "part").orderBy("draw")) - 1
    )
    sharded_docs = salted_docs.join(bucket_offsets, ["group", "part"]).withColumn(
        "slot", F.col("slot") + row_offset
    )
    return unnest_columns(sharded_docs, "shard", "slot")


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` as Parquet to a new directory, partitioned by shard.

    Each shard is written by multiple tasks, in chunks of `rows_per_file` consecutive slots.
    """
    repartitioned = sharded_docs.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    )
    writer = repartitioned.sortWithinPartitions("shard", "slot").write
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path, partitionBy="shard")


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    histogram = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    plan = histogram.mapInArrow(
        partial(_plan_shard_allocation, n_shards=n_shards),
        "size long, shards array<int>, ends array<long>",
    )
    ranked = with_prefix_sum(
        groups, "rank", F.lit(1), "size", F.xxhash64("group"), "group"
    )
    # Most groups may share one size, so replicate its plan row per rank bucket to avoid join skew.
    ranks_per_bucket = 64 * n_shards
    plan = plan.selectExpr(
        "*", f"explode(sequence(0, array_max(ends) div {ranks_per_bucket})) as stretch"
    )
    return (
        ranked.selectExpr("*", f"rank div {ranks_per_bucket} as stretch")
        .join(plan, ["size", "stretch"])
        .selectExpr(
            "group", "rows", "shards[size(filter(ends, e -> e <= rank))] as shard"
        )
    )


def _plan_shard_allocation(
    histogram: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the target shards for each group size, with each shard's exclusive end rank."""
    loads = [(0, shard) for shard in range(n_shards)]
    for batch in histogram:
        plan_rows = []
        for size, n_groups in zip(
            batch["size"].to_pylist(), batch["count"].to_pylist()
        ):
            allocation = deal(loads, size, n_groups)
            end_ranks = list(accumulate(allocation.values()))
            plan_rows.append(
                {"size": size, "shards": list(allocation), "ends": end_ranks}
            )
        yield pa.RecordBatch.from_pylist(plan_rows, _PLAN_SCHEMA)


def deal(loads: list[tuple[int, int]], size: int, n_groups: int) -> dict[int, int]:
    """Assign equal-sized groups to the least loaded shards and return the group count per shard.

    `loads` is a min-heap of (load, shard) and is updated in place.
    """
    if size == 0:
        return {loads[0][1]: n_groups}
    allocation = {}
    if n_groups > len(loads):
        # The first assignments raise the least loaded shards to a common load. Apply them in bulk.
        cumulative_loads = accumulate(sorted(load for load, _ in loads))
        target_load = min(
            (total + size * n_groups) // n
            for n, total in enumerate(cumulative_loads, 1)
        )
        allocation = {
            shard: (target_load - load) // size
            for load, shard in loads
            if target_load - load >= size
        }
        loads[:] = sorted(
            (load + size * allocation.get(shard, 0), shard) for load, shard in loads
        )
    for _ in range(n_groups - sum(allocation.values())):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        allocation[shard] = allocation.get(shard, 0) + 1
    return allocation
