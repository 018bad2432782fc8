import pytest
from pyspark.sql import functions as F

from trackside.operators.lookup import fits_broadcast, join_dimensions


@pytest.fixture
def facts(spark):
    """Return facts with skewed join keys: a third share a hot key, a third null, some unmatched."""
    station_expr = "case id % 3 when 0 then 7 when 1 then id % 1100 end as station"
    return spark.range(30_000).selectExpr("id", station_expr)


@pytest.fixture
def stations(spark):
    return spark.range(1_000).selectExpr("id as station", "-id as code")


def test_small_dimension_uses_broadcast_join_without_shuffle(facts, stations):
    joined_df = join_dimensions(facts, {"station": stations}, spread_by=["id"])
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_large_dimension_matches_left_join_without_partition_skew(
    facts, stations, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "100")
    setting("spark.sql.adaptive.enabled", "false")
    assert not fits_broadcast(stations)

    joined_df = join_dimensions(facts, {"station": stations}, spread_by=["id"])

    assert set(joined_df.collect()) == set(
        facts.join(stations, "station", "left").collect()
    )
    partition_sizes = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 30_000
    assert max(size for _, size in partition_sizes) < 0.22 * 30_000
