from trackside.domain import TRAIN
from trackside.learning import samples
from trackside.plans.training_data import TrainingData


def test_large_input_is_materialized_and_aggregated_only_once(
    spark, odd_source, monkeypatch
):
    train_df = TrainingData.read(spark, odd_source).rows(TRAIN)
    folds_df = train_df.selectExpr("*", f"int(row_id % 2) as {samples.FOLD}")
    expected = samples.build_fold_samples(folds_df, 2)[0]
    calls = []
    materialize = samples.materialize
    checkpoint = samples.checkpoint
    monkeypatch.setattr(
        samples, "materialize", lambda *a: calls.append("rows") or materialize(*a)
    )
    monkeypatch.setattr(
        samples, "checkpoint", lambda *a: calls.append("cells") or checkpoint(*a)
    )
    monkeypatch.setattr(samples, "_TOO_MANY_TO_COPY", 10)

    sample = samples.build_fold_samples(folds_df, 2)[0]

    assert sorted(sample.rows.collect()) == sorted(expected.rows.collect())
    assert sorted(sample.left_out.collect()) == sorted(expected.left_out.collect())
    assert sum(row.copies for row in sample.cells().collect()) == sample.n_rows
    holdout_counts = (
        sample.left_out_cells().groupBy(samples.FOLD).sum("copies").collect()
    )
    assert dict(holdout_counts) == {0: train_df.count() - sample.n_rows}
    assert calls == ["rows", "cells"]
