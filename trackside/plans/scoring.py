"""Batch scoring of payload files, feature tables and database services with the active model.

`model` is the path to a registry, a directory containing one as `model_artifact`, or a model saved
by training. It defaults to the source's registry.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import CLASSES, TARGET
from trackside.errors import ModelError
from trackside.learning.classifier import PREDICTION_COLUMNS, Classifier
from trackside.operators.metrics import compute_overall_metrics
from trackside.plans.services import read_service_features
from trackside.plans.training_data import identifiers, read_feature_rows
from trackside.sources import payloads
from trackside.sources.database import is_database
from trackside.sources.registry import read_models
from trackside.sources.scratch import materialize, new_run_dir
from trackside.sources.versioned import has_published_file, publish

RECORD_KEY = ("id_file", "file_name", "record_no")


class ServingModel(NamedTuple):
    """A classifier and its model id, if it was loaded from a registry."""

    id_model: int | None
    classifier: Classifier

    @property
    def id_column(self) -> Column:
        return F.lit(self.id_model).cast("bigint").alias("id_model")

    def score(self, df: DataFrame, *passthrough: str) -> DataFrame:
        """Return the passthrough columns, model id, prediction and probabilities for each row."""
        return self.classifier.predict(df).select(
            *passthrough, self.id_column, *PREDICTION_COLUMNS
        )


def active_model_id(models: DataFrame) -> int | None:
    """Return the highest id among active models, or None if no model is active."""
    return models.filter("is_active").agg(F.max("id_model")).first()[0]


def load_active_model(models: DataFrame) -> ServingModel:
    """Load the registry's active model. Raise if there is none or its artifact is incomplete."""
    id_model = active_model_id(models)
    if id_model is None:
        raise ModelError("the registry has no active model")
    [artifact] = models.filter(F.col("id_model") == id_model).select("artifact").first()
    if artifact is None:
        raise ModelError(
            f"model {id_model} has no artifact here; register one by retraining"
        )
    return _to_serving_model(id_model, Classifier.from_bytes(bytes(artifact)))


def load_model(spark: SparkSession, path: str) -> ServingModel:
    """Load the saved model at `path`, or the active model if `path` is a registry."""
    if not is_database(path) and has_published_file(spark, path):
        return _to_serving_model(None, Classifier.load(spark, path))
    return load_active_model(read_models(spark, path))


def _to_serving_model(id_model: int | None, classifier: Classifier) -> ServingModel:
    if not set(classifier.class_names) <= set(CLASSES):
        raise ModelError(
            f"the model predicts {classifier.class_names}, not the distance bands"
        )
    return ServingModel(id_model, classifier)


def check_and_quarantine_payloads(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Validate each payload file once, and write the rejected files with their rejection reasons."""
    validated = materialize(
        payloads.validate_files(payloads.read_deliveries(spark, source))
    )
    publish(payloads.get_rejected_files(validated), f"{output}/rejected", "csv")
    return validated


def validate_payload_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each payload file's validation status, rejection reason and record count."""
    validated = check_and_quarantine_payloads(
        spark, source, output or new_run_dir(spark, "payloads")
    )
    n_records = F.array_size("records").cast("bigint").alias("n_records")
    return validated.select("id_file", "status", "missing", n_records)


def read_payload_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read all accepted CSV and JSON files into one typed DataFrame of the six features."""
    validated = check_and_quarantine_payloads(
        spark, source, output or new_run_dir(spark, "payloads")
    )
    return payloads.get_accepted_records(validated).drop("file_name")


def score_payload_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score every record in the accepted files, and write the class and probabilities as CSV."""
    serving_model = load_model(spark, model or source)
    output = output or new_run_dir(spark, "payload-scores")
    records = payloads.get_accepted_records(
        check_and_quarantine_payloads(spark, source, output)
    )
    scored = publish(
        serving_model.score(records, *RECORD_KEY), f"{output}/predictions", "csv"
    )
    return scored.drop("file_name")


def score_feature_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write a prediction for every row of a feature table, regardless of split or label."""
    serving_model = load_model(spark, model or source)
    features = read_feature_rows(spark, source, labelled=False)
    output = output or new_run_dir(spark, "row-scores")
    return publish(serving_model.score(features, *identifiers(features)), output)


def score_unlabelled_services(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write the predicted distance band for valid services without usable station coordinates."""
    serving_model = load_model(spark, model or source)
    unlabelled = read_service_features(spark, source).filter(F.isnull("distance_km"))
    output = output or new_run_dir(spark, "service-scores")
    return publish(serving_model.score(unlabelled, "id_trajet"), output)


def evaluate_active_model(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Evaluate the active model on all labelled services currently in the database."""
    serving_model = load_model(spark, model or source)
    labelled = read_service_features(spark, source).filter(F.isnotnull("distance_km"))
    return compute_overall_metrics(serving_model.score(labelled, TARGET)).select(
        serving_model.id_column, "*"
    )


def active_model_importance(spark: SparkSession, source: str) -> DataFrame:
    """Return the active model's top encoded features by importance."""
    return load_model(spark, source).classifier.top_features(spark, decimals=6)
