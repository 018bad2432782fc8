import numpy as np
import pytest
from pyspark.sql import functions as F

from trackside.operators import quantiles
from trackside.operators.quantiles import exact_medians, exact_quantiles
from trackside.operators.statistics import correlation, histograms, with_z_scores
from trackside.sources.literals import literal_table

FRACTIONS = (0.0, 0.1, 0.25, 0.5, 0.99, 1.0)


def make_distributions():
    rng = np.random.default_rng(3)
    return {
        "spread": rng.normal(0, 1e6, 2001),
        "whole numbers": rng.integers(-3, 40, 1500).astype(float),
        "within one wide bucket": 100 + rng.random(500) * 1e-4,
        "neighbouring doubles": 1 + rng.integers(0, 300, 700) * np.spacing(1.0),
        "mostly one value": np.r_[np.full(900, 7.5), rng.random(100)],
        "zeros of both signs": np.array([0.0, -0.0, 0.0, -1e-320]),
        "single": np.array([42.0]),
        None: 5 + rng.random(40) * 1e-6,
    }


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_exact_quantiles_match_numpy(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(quantiles, "_MAX_BROADCAST_BUCKETS", broadcast_limit)
    groups = make_distributions()
    rows = [
        (key, float(x), -float(x)) for key, values in groups.items() for x in values
    ]
    rows += [(key, None, None) for key in groups]
    df = literal_table(spark, rows, "key string, x double, y double").repartition(5)

    actual = {
        row.key: row for row in exact_quantiles(df, ["key"], "xy", FRACTIONS).collect()
    }

    assert set(actual) == set(groups)
    for key, values in groups.items():
        assert actual[key].n_rows == len(values) + 1
        assert actual[key].x == pytest.approx(
            np.quantile(values, FRACTIONS), rel=3e-16, abs=1e-322
        )
        assert actual[key].y == pytest.approx(
            np.quantile(-values, FRACTIONS), rel=3e-16, abs=1e-322
        )


def test_all_null_group_has_null_median(spark):
    rows = [("a", 1), ("a", 2), ("a", 4), ("a", 5), ("a", None), ("b", None)]
    medians = exact_medians(
        literal_table(spark, rows, "key string, x int"), ["key"], {"m": "x"}
    )
    assert sorted(medians.collect()) == [("a", 5, 3.0), ("b", 1, None)]


def test_median_applies_frequency_weights(spark):
    weighted_rows = [(1.0, 3 * 10**9), (2.0, 1), (9.0, 3 * 10**9 + 1)]
    df = literal_table(spark, weighted_rows, "x double, n long")
    assert exact_medians(df, [], {"m": "x"}, "n").collect() == [(6 * 10**9 + 2, 5.5)]


def test_statistics_handle_constant_columns(spark):
    df = literal_table(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1), (None, None)], "x int, c double"
    )
    scored = with_z_scores(df, ["x", "c"]).collect()
    assert [row.x_z for row in scored[:3]] == pytest.approx([-1.224745, 0, 1.224745])
    assert [row.c_z for row in scored] == [0, 0, 0, None]
    assert df.agg(correlation("x", "c")).first()[0] is None
    bins = histograms(df, [("c", 3)]).orderBy("bin").collect()
    assert [row.n for row in bins] == [3, 0, 0]


def test_constant_columns_are_detected_despite_stddev_rounding_error(spark):
    constants = {f"c{n}": F.lit(n / 60) for n in range(1, 40)}
    df = spark.range(0, 47, 1, 4).withColumns(constants)
    assert any(df.agg(*map(F.stddev_pop, constants)).first())
    assert set(df.agg(*(correlation("id", name) for name in constants)).first()) == {
        None
    }
    z_scores_df = with_z_scores(df, list(constants)).drop(*df.columns)
    assert set(z_scores_df.first()) == {0}
