import pytest
from pyspark.sql import functions as F

from trackside.domain import SEED
from trackside.functions.hashes import row_hash
from trackside.operators import lottery


@pytest.mark.parametrize("copies_per_task", [4, 100])
def test_assigns_sort_keys_to_duplicates_in_one_scan(
    spark, setting, monkeypatch, copies_per_task
):
    monkeypatch.setattr(lottery, "_COPIES_PER_TASK", copies_per_task)
    # Disable exchange reuse, since Spark does not always reuse a shuffle across plan branches.
    setting("spark.sql.exchange.reuse", "false")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    numbered_df = spark.range(30).selectExpr(
        "nullif(id % 3, 0) as value", "id div 3 + 1 as copy"
    )
    df = numbered_df.select("value").mapInArrow(count_rows, "value bigint")

    actual = lottery.materialize_with_content_sort_keys(df, "test").collect()

    expected_key = F.xxhash64(F.lit(f"test/{SEED}"), row_hash(["value"]), "copy")
    assert set(actual) == set(numbered_df.select("value", expected_key).collect())
    assert len(actual) == rows_read.value == 30
