import json
from dataclasses import replace

import pytest

from tests.odd_network import HEADER, START, linear_artifact
from tests.support import TINY_SEARCH, assert_same_rows, sample_source, write_source
from trackside.domain import NOT_RELEVANT
from trackside.errors import StorageError, UnusableDataError
from trackside.operators.splits import split_sizes
from trackside.plans import file_route, retraining, scoring, services
from trackside.plans.retraining import ChangeCheck
from trackside.sources.registry import ModelRegistry, Registration, read_models
from trackside.sources.versioned import VersionedFolder

EARLIER = START.replace(microsecond=0)
ENTRY = Registration("logistic_regression", "1.0", START, 10, "{}", linear_artifact())


@pytest.mark.parametrize(
    ("watermark", "trained", "due"),
    [
        (None, None, False),
        (None, START, False),
        (START, None, True),
        (START, START, False),
        (START, EARLIER, True),
        (EARLIER, START, False),
    ],
)
def test_retraining_is_due_only_after_strictly_newer_import(watermark, trained, due):
    assert ChangeCheck(watermark, trained).retrain is due


def test_missing_registry_triggers_retraining(spark, odd_source, tmp_path):
    check_df = retraining.retrain_change_check(
        spark, odd_source, str(tmp_path / "absent")
    )
    assert check_df.collect() == [(START, None, True)]


def test_register_is_idempotent_and_keeps_one_active_model(spark, tmp_path, setting):
    setting("spark.sql.session.timeZone", "Europe/Paris")
    second = replace(ENTRY, artifact=linear_artifact(2), n_rows_train=2**40)
    ids = [
        ModelRegistry(spark, tmp_path).register(entry)
        for entry in (ENTRY, second, second)
    ]
    assert ids == [1, 2, 2]
    models_df = (
        read_models(spark, tmp_path).orderBy("id_model").drop("created_at", "metrics")
    )
    assert models_df.collect() == [
        (1, "logistic_regression", "1.0", START, 10, ENTRY.artifact, False),
        (2, "logistic_regression", "1.0", START, 2**40, second.artifact, True),
    ]


def test_concurrent_registration_is_rejected(spark, tmp_path):
    first = ModelRegistry(spark, tmp_path)
    second = ModelRegistry(spark, tmp_path)
    first.register(ENTRY)
    with pytest.raises(StorageError):
        second.register(replace(ENTRY, model_name="random_forest"))
    assert read_models(spark, tmp_path).count() == 1


def test_nightly_job_registers_one_loadable_model_per_new_import(spark, tmp_path):
    source = sample_source()
    registry = str(tmp_path / "registry")

    def run_retraining():
        models_df = retraining.retrain_from_database(
            spark, source, str(tmp_path), candidates=TINY_SEARCH, n_folds=2
        )
        return sorted(models_df.collect())

    *previous, added = run_retraining()

    before = sorted(read_models(spark, source).select(*added.asDict()).collect())
    assert previous == [(*row[:-1], False) for row in before]
    assert (added.id_model, added.is_active) == (before[-1].id_model + 1, True)
    assert (
        added.trained_on_import_date
        == retraining.retrain_change_check(spark, source).first()[0]
    )
    n_labelled = (
        services.read_service_features(spark, source)
        .dropna(subset="distance_km")
        .count()
    )
    n_train, n_val, n_test = split_sizes(n_labelled)
    assert added.n_rows_train == n_train + n_val
    assert sum(map(sum, json.loads(added.metrics)["confusion_matrix"])) == n_test

    evaluation = scoring.evaluate_active_model(spark, source, registry).first()
    assert (evaluation.id_model, evaluation.n) == (added.id_model, n_labelled)
    assert evaluation.f1_macro > 0.5
    assert run_retraining() == [*previous, added]


def test_failed_run_leaves_registry_unchanged(spark, tmp_path):
    source = write_source(tmp_path / "empty")
    registry = str(tmp_path / "registry")
    ModelRegistry(spark, registry).register(ENTRY)
    assert (
        retraining.retrain_from_database(spark, source, registry=registry).count() == 1
    )
    with pytest.raises(UnusableDataError):
        retraining.retrain_from_database(spark, source, registry=registry, force=True)
    assert read_models(spark, registry).select("id_model", "is_active").collect() == [
        (1, True)
    ]


def test_file_pipeline_reruns_only_incomplete_or_stale_stages(
    spark, odd_source, tmp_path
):
    def run_pipeline(output, payloads=None, n_folds=2):
        options = {"candidates": TINY_SEARCH, "n_folds": n_folds}
        job = file_route.export_to_predictions
        return job(
            spark, odd_source, str(tmp_path / output), payloads, **options
        ).collect()

    with pytest.raises(StorageError):
        run_pipeline("stopped", payloads=str(tmp_path / "not there yet"))
    resumed = run_pipeline("stopped")

    assert (
        VersionedFolder(spark, tmp_path / "stopped/training/model").version.number == 1
    )
    assert_same_rows(resumed, run_pipeline("unbroken"))
    is_not_relevant = {
        row.duree_minutes: row.prediction == NOT_RELEVANT for row in resumed
    }
    assert [is_not_relevant[mins] for mins in (20, 55, 380, 450)] == [
        True,
        True,
        False,
        False,
    ]

    (tmp_path / "new.csv").write_text(f"{HEADER}\n77")
    for n_folds, expected_version in ((2, 1), (3, 2)):
        [scored] = run_pipeline("stopped", str(tmp_path / "new.csv"), n_folds)
        model_folder = VersionedFolder(spark, tmp_path / "stopped/training/model")
        assert (scored.duree_minutes, model_folder.version.number) == (
            77,
            expected_version,
        )
