from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackside.operators import lottery
from trackside.operators.lottery import (
    DEFAULT_STRATUM,
    SORT_KEY,
    StratifiedSampler,
    uniform_sample,
    with_content_sort_keys,
    with_sort_keys,
)
from trackside.operators.splits import (
    class_quotas,
    random_split,
    split_sizes,
    stratified_fold,
    stratified_split,
)
from trackside.sources.literals import literal_table


def make_labelled_rows(spark, sizes, unlabelled=0):
    labels = [label for label, size in sizes.items() for _ in range(size)] + [
        None
    ] * unlabelled
    df = literal_table(spark, enumerate(labels), "id long, label string")
    return with_sort_keys(df, "test", "id")


def test_class_quotas_for_realistic_class_sizes():
    assert class_quotas({"a": 20835, "b": 2228, "c": 624}) == {
        "a": (14584, 3125, 3126),
        "b": (1559, 334, 335),
        "c": (437, 94, 93),
    }


@given(st.dictionaries(st.sampled_from("abc"), st.integers(10, 10**13), min_size=1))
def test_quotas_sum_to_class_and_split_totals(sizes):
    quotas = class_quotas(sizes)
    assert {label: sum(quota) for label, quota in quotas.items()} == sizes
    assert tuple(map(sum, zip(*quotas.values(), strict=True))) == split_sizes(
        sum(sizes.values())
    )
    assert all(abs(quotas[label][0] - 0.7 * size) < 2 for label, size in sizes.items())


@pytest.mark.parametrize("fetched", [0, 20_000])
def test_sampler_boundaries_match_full_sort(spark, monkeypatch, fetched):
    monkeypatch.setattr(lottery, "_MAX_TICKETS_FETCHED", fetched)
    df = with_sort_keys(spark.range(30_000), "test", "id")
    split_col = StratifiedSampler(df).deal({DEFAULT_STRATUM: [1, 0, 17_000, 1]}, "wxyz")
    assignments = [row[0] for row in df.orderBy(SORT_KEY).select(split_col).collect()]
    assert assignments == ["w"] + ["y"] * 17_000 + ["z"] + [None] * 12_998


def test_stratified_split_meets_quotas_regardless_of_row_order(spark):
    sizes = {"a": 700, "b": 83, "c": 21}
    df = make_labelled_rows(spark, sizes, unlabelled=50)

    def collect_assignments(input_df):
        split = stratified_split(input_df, "label")
        assert split.stratified
        return sorted(input_df.select("id", "label", split.column).collect())

    assignments = collect_assignments(df)
    assert assignments == collect_assignments(
        df.repartition(7).sortWithinPartitions(F.desc("id"))
    )
    counts = Counter((label, split) for _, label, split in assignments)
    assert counts[None, None] == 50
    for class_name, quota in class_quotas(sizes).items():
        assert (
            tuple(counts[class_name, split] for split in ("train", "val", "test"))
            == quota
        )


@pytest.mark.parametrize(
    "sizes", [{"a": 50, "b": 10, "c": 1}, {"a": 50, "b": 8, "c": 3}, {"a": 1}]
)
def test_unstratified_fallback_for_rare_class_preserves_split_sizes(spark, sizes):
    df = make_labelled_rows(spark, sizes, unlabelled=3)
    split = stratified_split(df, "label")
    counts = Counter(row[0] for row in df.select(split.column).collect())
    assert not split.stratified
    assert (counts["train"], counts["val"], counts["test"]) == split_sizes(
        sum(sizes.values())
    )


def test_duplicate_rows_are_split_independently(spark, monkeypatch):
    monkeypatch.setattr(lottery, "_COPIES_PER_TASK", 64)
    rows = (
        [("FR", None)] * 641 + [(None, "FR")] * 64 + [(str(n), "x") for n in range(295)]
    )
    keyed_df = with_content_sort_keys(
        literal_table(spark, rows, "a string, b string"), "test"
    )
    actual = keyed_df.select(
        "a", "b", SORT_KEY, random_split(keyed_df).alias("split")
    ).collect()
    assert Counter((row.a, row.b) for row in actual) == Counter(rows)
    assert len({row[SORT_KEY] for row in actual}) == 1000
    assert Counter(row.split for row in actual) == {
        "train": 700,
        "val": 150,
        "test": 150,
    }


def test_folds_are_balanced_and_shuffled(spark):
    df = make_labelled_rows(spark, {"a": 1003, "b": 104, "c": 3})
    folds = (
        df.withColumn("fold", stratified_fold(df, "label", 5))
        .toPandas()
        .sort_values("id")
    )
    for subset in (folds, *(group for _, group in folds.groupby("label"))):
        assert np.ptp(np.bincount(subset.fold, minlength=5)) <= 1
    step_frequencies = np.bincount(np.diff(folds.fold) % 5) / len(folds)
    assert step_frequencies == pytest.approx([0.2] * 5, abs=0.05)


def test_uniform_sample_has_exact_size_and_samples_duplicates_proportionally(spark):
    df = spark.range(9_000).select(F.greatest("id", F.lit(2_999)).alias("value"))
    sampled = [row.value for row in uniform_sample(df, 3_000).collect()]
    non_duplicates = [value for value in sampled if value != 2_999]
    assert len(sampled) == 3_000
    assert (
        len(set(non_duplicates)) == len(non_duplicates) == pytest.approx(2_000, abs=80)
    )
    resampled_df = uniform_sample(df.coalesce(1), 3_000)
    assert sorted(sampled) == sorted(row.value for row in resampled_df.collect())
    assert uniform_sample(df, 10_000).count() == 9_000
