"""End-to-end file pipeline: prepare features, label, train, and score the payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackside.learning.candidates import FULL_SEARCH, Candidate
from trackside.learning.search import N_FOLDS
from trackside.plans.feature_file import label_feature_file
from trackside.plans.model_selection import train_from_feature_file
from trackside.plans.scoring import (
    RECORD_KEY,
    check_and_quarantine_payloads,
    load_model,
)
from trackside.sources.payloads import get_accepted_records, read_deliveries
from trackside.sources.scratch import new_run_dir
from trackside.sources.stages import StageManifest, fingerprint
from trackside.sources.tables import read_services_file
from trackside.sources.versioned import VersionedTable, publish


def export_to_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    payloads: str | None = None,
    *,
    candidates: Sequence[Candidate] = FULL_SEARCH,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Train on the working file and score the payloads, which are read from `source` by default.

    Each stage publishes its result under `output` for the next stage to read. Rerunning with the
    same `output` skips stages already completed for the same data and search configuration, so it
    resumes an interrupted run and scores new payloads without retraining.
    """
    output = output or new_run_dir(spark, "file-route")
    features_dir, training_dir, predictions_dir = (
        f"{output}/{stage}" for stage in ("features", "training", "predictions")
    )

    def score() -> None:
        model = load_model(spark, f"{training_dir}/model")
        records = get_accepted_records(
            check_and_quarantine_payloads(spark, payloads or source, output)
        )
        scored = model.score(records, *RECORD_KEY, "duree_minutes").drop("id_model")
        publish(scored, predictions_dir, "csv")

    manifest = StageManifest(spark, output)
    source_hash = fingerprint(read_services_file(spark, source))
    search_config = [(c.name, c.settings(), c.n_bins) for c in candidates], n_folds
    label_stage = manifest.run(
        "label", (source_hash,), lambda: label_feature_file(spark, source, features_dir)
    )
    train_stage = manifest.run(
        "train",
        (label_stage, search_config),
        lambda: train_from_feature_file(
            spark, features_dir, training_dir, candidates, n_folds
        ),
    )
    manifest.run(
        "score",
        (train_stage, fingerprint(read_deliveries(spark, payloads or source))),
        score,
    )
    return VersionedTable(spark, predictions_dir).read().drop("file_name")
