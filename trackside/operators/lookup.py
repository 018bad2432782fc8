"""Skew-aware left joins between a large fact table and dimensions of any size.

A large share of services depart from a hub station, and many services have a null station. A
plain shuffle join would send each of those two groups to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.sources.literals import literal_table

# A key is skewed when it has more rows than an average shuffle partition divided by this value.
_SLICES_PER_PARTITION = 4


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], *, spread_by: Sequence[str]
) -> DataFrame:
    """Left join each dimension to the facts. `dimensions` maps join keys to dimension tables.

    Ids must be unique within a dimension, so every fact row appears exactly once. A dimension
    within the session's broadcast threshold is broadcast. A larger one uses a shuffle join, with
    null and skewed keys salted by a hash of the facts' `spread_by` columns.
    """
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    skewed_keys = find_skewed_keys(facts, shuffle_keys) if shuffle_keys else {}
    joined = facts
    for key, dimension in dimensions.items():
        if key in skewed_keys:
            joined = _salted_join(joined, dimension, key, skewed_keys[key], spread_by)
        else:
            joined = joined.join(F.broadcast(dimension), key, "left")
    return joined


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's file-based size estimate is within the broadcast threshold."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(size) <= threshold


def find_skewed_keys(facts: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Return each key column's skewed ids, with the number of salt buckets (`_salts`) for each.

    The row count is divided into equal slices, a few per shuffle partition. A skewed id exceeds
    one slice, so there are fewer skewed ids than slices regardless of table size.
    """
    spark = facts.sparkSession
    n_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    ids = facts.select(F.posexplode(F.array(*keys)).alias("position", "id"))
    counts = ids.groupBy("position", "id").count().persist()
    try:
        n_facts = (counts.agg(F.sum("count")).first()[0] or 0) / len(keys)
        n_salts = F.ceil(F.col("count") / max(1.0, n_facts / n_slices))
        skewed = (
            counts.withColumn("salts", n_salts)
            .filter("salts > 1 and id is not null")
            .collect()
        )
    finally:
        counts.unpersist()
    return {
        key: literal_table(
            spark,
            [(row.id, row.salts) for row in skewed if row.position == position],
            f"{key} bigint, _salts bigint",
        )
        for position, key in enumerate(keys)
    }


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    skewed: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    n_salts = F.coalesce("_salts", F.lit(1))
    # Salt with a hash rather than a random number so that task retries partition rows identically.
    salt_hash = F.xxhash64(*spread_by)
    salted = facts.join(F.broadcast(skewed), key, "left").withColumn(
        "_salt",
        F.when(F.col(key).isNull(), salt_hash).otherwise(F.pmod(salt_hash, n_salts)),
    )
    replicated = dimension.join(F.broadcast(skewed), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], "left")
        .drop("_salt")
    )
