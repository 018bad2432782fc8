"""Nightly job that trains and registers a new model when new data has been imported."""

import json
import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside import __version__
from trackside.learning.candidates import FULL_SEARCH, Candidate
from trackside.learning.search import N_FOLDS
from trackside.operators.corrections import is_accepted
from trackside.plans.model_selection import train_best_model
from trackside.plans.scoring import active_model_id
from trackside.plans.services import build_training_features, publish_training_table
from trackside.plans.training_data import TrainingData
from trackside.sources.literals import literal_table
from trackside.sources.registry import (
    ModelRegistry,
    Registration,
    read_database_registry,
    read_models,
    reported_row_count,
)
from trackside.sources.scratch import new_run_dir
from trackside.sources.tables import read_table

log = logging.getLogger(__name__)


class ChangeCheck(NamedTuple):
    """Timestamps of the latest accepted import and the latest import used to train any model."""

    import_watermark: datetime | None
    last_trained: datetime | None

    @property
    def retrain(self) -> bool:
        return (self.import_watermark or datetime.min) > (
            self.last_trained or datetime.min
        )


def import_watermark(imports: DataFrame) -> datetime | None:
    """Return the timestamp of the latest import accepted into the database."""
    return imports.filter(is_accepted()).agg(F.max("date_import")).first()[0]


def last_trained(models: DataFrame) -> datetime | None:
    """Return the timestamp of the latest import used to train any model, active or not."""
    return models.agg(F.max("trained_on_import_date")).first()[0]


def _check_for_new_imports(
    spark: SparkSession, source: str, models: DataFrame
) -> ChangeCheck:
    imports = read_table(spark, source, "historique_import")
    return ChangeCheck(import_watermark(imports), last_trained(models))


def retrain_change_check(
    spark: SparkSession, source: str, registry: str | None = None
) -> DataFrame:
    """Return one row indicating whether data has been imported since the last training run."""
    models = (
        read_models(spark, registry)
        if registry
        else read_database_registry(spark, source)
    )
    check = _check_for_new_imports(spark, source, models)
    return literal_table(
        spark,
        [(*check, check.retrain)],
        "import_watermark timestamp_ntz, last_trained timestamp_ntz, retrain boolean",
    )


def retrain_from_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    registry: str | None = None,
    *,
    force: bool = False,
    candidates: Sequence[Candidate] = FULL_SEARCH,
    n_folds: int = N_FOLDS,
    features: DataFrame | None = None,
) -> DataFrame:
    """Retrain if there are new imports or `force` is set, and return the registry.

    A missing registry is initialized from the source's models. Registration is atomic and runs
    last, so an interrupted run registers nothing and the next run starts from scratch.
    `features` overrides the `build_service_features` output for the source's services.
    """
    output = output or new_run_dir(spark, "retraining")
    model_registry = ModelRegistry(spark, registry or f"{output}/registry")
    model_registry.create_if_absent(read_models(spark, source))

    # Read the watermark first, so an import that arrives during training triggers another run.
    check = _check_for_new_imports(spark, source, model_registry.models())
    log.info("Newest import: %s; newest import trained on: %s", *check)
    if check.retrain or force:
        if features is None:
            table = build_training_features(spark, source, f"{output}/features")
        else:
            table = publish_training_table(features, f"{output}/features")
        best_model = train_best_model(
            TrainingData(table, "id_trajet"), output, candidates, n_folds
        )
        model_registry.register(
            Registration(
                model_name=best_model.name,
                library_version=__version__,
                trained_on_import_date=check.import_watermark,
                n_rows_train=best_model.n_rows_train,
                metrics=json.dumps(best_model.test_metrics),
                artifact=best_model.classifier.to_bytes(),
            )
        )
    models = model_registry.models().withColumn("n_rows_train", reported_row_count())
    return models.drop("created_at", "library_version", "artifact")


def model_registry_history(spark: SparkSession, source: str) -> DataFrame:
    """List registered models with their stored test metrics, flagging the one used for scoring."""
    models = read_database_registry(spark, source)
    metrics = F.try_parse_json("metrics")
    metric_columns = (
        F.try_variant_get(metrics, f"$.{name}", "double").alias(name)
        for name in ("accuracy", "f1_macro", "roc_auc_ovr_weighted")
    )
    cells = F.flatten(
        F.try_variant_get(metrics, "$.confusion_matrix", "array<array<bigint>>")
    )
    return models.select(
        "id_model",
        "model_name",
        reported_row_count(),
        *metric_columns,
        F.aggregate(cells, F.lit(0).cast("bigint"), lambda total, n: total + n).alias(
            "n_test"
        ),
        F.col("id_model").eqNullSafe(active_model_id(models)).alias("is_current"),
    )
