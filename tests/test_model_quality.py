"""Tests for minimum model quality, using sample tables large enough to measure it."""

import pytest

from tests import brute_force
from tests.support import TINY_SEARCH, assert_same_rows, sample_source
from trackside.domain import NOT_RELEVANT, POSSIBLE, TARGET
from trackside.plans import database_route, single_models
from trackside.sources.registry import read_models

SOURCE_SIZE = "sf0.01"


@pytest.mark.parametrize(
    "job",
    [
        single_models.train_logistic_regression,
        single_models.train_random_forest,
        single_models.train_boosted_depthwise,
        single_models.train_boosted_leafwise,
    ],
)
def test_model_meets_macro_f1_and_minority_recall_thresholds(spark, job):
    scored_pdf = job(spark, sample_source(SOURCE_SIZE)).toPandas()
    assert len(scored_pdf) >= 1000
    assert brute_force.macro_f1(scored_pdf[TARGET], scored_pdf.prediction) >= 0.55
    assert (
        scored_pdf.prediction[scored_pdf[TARGET] == POSSIBLE] == POSSIBLE
    ).mean() >= 0.4


def test_database_route_registers_one_model_separating_short_and_long_trips(
    spark, tmp_path
):
    source = sample_source(SOURCE_SIZE)
    initial_df, rerun_df = (
        database_route.imports_to_predictions(
            spark, source, str(tmp_path), candidates=TINY_SEARCH, n_folds=2
        )
        for _ in range(2)
    )
    assert_same_rows(initial_df.collect(), rerun_df.collect())
    models_before, models_after = (
        read_models(spark, path).toPandas() for path in (source, f"{tmp_path}/registry")
    )
    scored_pdf = initial_df.toPandas()
    assert len(models_after) == len(models_before) + 1 and set(scored_pdf.id_model) == {
        models_after.id_model.max()
    }
    predicted_short = scored_pdf.prediction == NOT_RELEVANT
    assert predicted_short[scored_pdf.duree_minutes < 60].mean() >= 0.7
    assert predicted_short[scored_pdf.duree_minutes > 300].mean() < 0.5
