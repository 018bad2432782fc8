import pytest

from tests import brute_force
from trackside.domain import PROBABILITIES, TRAIN, VAL
from trackside.learning import linear, newton
from trackside.learning.candidates import LOGISTIC
from trackside.learning.samples import FOLD, build_fold_samples, build_full_sample
from trackside.plans.training_data import TrainingData


def test_converges_to_exact_optimum_in_few_passes_on_large_dataset(
    spark, odd_source, monkeypatch
):
    data = TrainingData.read(spark, odd_source)
    n_copies = 1_000
    passes = []
    replicated_df = data.rows(TRAIN).selectExpr(
        "*", f"explode(sequence(1, {n_copies}))"
    )
    original_sum = newton.sum_over_batches
    monkeypatch.setattr(
        newton, "sum_over_batches", lambda *a: passes.append(1) or original_sum(*a)
    )
    monkeypatch.setattr(linear, "LogisticRegression", None)

    c_values = (0.1, 10.0)
    param_sets = [{"c": c / n_copies} for c in c_values]
    models = LOGISTIC.fit_all(
        [build_full_sample(replicated_df, LOGISTIC.n_bins)], param_sets
    )

    assert 0 < len(passes) <= 20
    val_pdf = data.rows(VAL).toPandas().sort_values("row_id")
    for c, model in zip(c_values, models, strict=True):
        expected = brute_force.logistic_probabilities(
            data.rows(TRAIN).toPandas(), val_pdf, c
        )
        scored_pdf = model.predict(data.rows(VAL)).toPandas().sort_values("row_id")
        assert scored_pdf[list(PROBABILITIES)].to_numpy() == pytest.approx(
            expected, abs=1e-6
        )
        assert model.scorer.intercept.sum() == pytest.approx(0, abs=1e-6)


def test_later_folds_converge_to_same_optimum_in_fewer_passes(
    spark, odd_source, monkeypatch
):
    train_df = TrainingData.read(spark, odd_source).rows(TRAIN)
    passes = []
    replicated_df = train_df.selectExpr("*", "explode(sequence(1, 2000)) as copy")
    samples = build_fold_samples(
        replicated_df.selectExpr("*", f"pmod(hash(row_id, copy), 2) as {FOLD}"), 2, 0
    )
    original_sum = newton.sum_over_batches
    param_sets = [{"c": 0.001}]
    monkeypatch.setattr(
        newton, "sum_over_batches", lambda *a: passes.append(a[0]) or original_sum(*a)
    )

    [cold_start_model] = linear.fit_logistic(samples[1:2], param_sets)
    n_cold_start_passes = len(passes)
    _, warm_start_model = linear.fit_logistic(samples[:2], param_sets)

    assert sum(blocks is passes[-1] for blocks in passes) < n_cold_start_passes
    assert warm_start_model.coefficients == pytest.approx(
        cold_start_model.coefficients, abs=1e-6
    )
    assert warm_start_model.intercept == pytest.approx(
        cold_start_model.intercept, abs=1e-6
    )
