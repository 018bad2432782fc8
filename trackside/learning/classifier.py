"""A fitted classifier with its preprocessing and class names, and its serialization formats.

Linear models are stored as UTF-8 JSON so that any service can use them for inference:

    {"class_names": [...], "intercept": [...],
     "numeric": {feature: {"median", "mean", "scale", "coef": [...]}},
     "categorical": {feature: {"mode", "coef": {country: [...]}}}}

Each list of numbers has one entry per class. Tree models are stored as NumPy archives. Neither
format executes code when loaded.
"""

import io
import json
import zipfile
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import (
    CATEGORICAL_FEATURES,
    CLASSES,
    NUMERIC_FEATURES,
    PROBABILITIES,
)
from trackside.errors import ModelError
from trackside.functions.classes import most_likely_class
from trackside.learning.grid import Grid
from trackside.learning.linear import LinearScorer
from trackside.learning.preparation import Encoding, Preparation, Scaling
from trackside.learning.trees import Trees, TreeScorer
from trackside.operators.reports import top_n
from trackside.sources.literals import literal_table
from trackside.sources.versioned import publish_file, read_published_file

PREDICTION_COLUMNS = ("prediction", *PROBABILITIES)
TOP_FEATURES = 20


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline that maps the six raw features to class probabilities."""

    class_names: tuple[str, ...]
    preparation: Preparation
    scorer: LinearScorer | TreeScorer

    def with_probabilities(
        self, df: DataFrame, columns_by_class: Mapping[str, str]
    ) -> DataFrame:
        """Score raw rows, adding a probability column for each class in `columns_by_class`."""
        prepared_df = self.preparation.apply(df)
        if isinstance(self.scorer, TreeScorer):
            prepared_df = self.scorer.grid.apply(prepared_df)
        return self.score_prepared(prepared_df, columns_by_class).select(
            *df.columns, *columns_by_class.values()
        )

    def score_prepared(
        self, df: DataFrame, columns_by_class: Mapping[str, str]
    ) -> DataFrame:
        """Add class probabilities to preprocessed rows. Classes unseen in training get 0."""
        output_columns = [
            columns_by_class.get(name, f"_class_{label}")
            for label, name in enumerate(self.class_names)
        ]
        unseen_class_columns = {
            column: F.lit(0.0)
            for column in columns_by_class.values()
            if column not in output_columns
        }
        return self.scorer.apply(df, self.preparation, output_columns).withColumns(
            unseen_class_columns
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely class as `prediction`, and one probability column per class."""
        scored_df = self.with_probabilities(
            df, dict(zip(CLASSES, PROBABILITIES, strict=True))
        )
        prediction = most_likely_class(PROBABILITIES, CLASSES).alias("prediction")
        return scored_df.select(*df.columns, prediction, *PROBABILITIES)

    def top_features(
        self, spark: SparkSession, decimals: int | None = None
    ) -> DataFrame:
        """Return the top encoded features, ranked by importance."""
        feature_names = self.preparation.encoded_names
        importances = self.scorer.importances(len(feature_names)).tolist()
        if decimals is not None:
            importances = [round(importance, decimals) for importance in importances]
        rows = zip(feature_names, importances, strict=True)
        importance_df = literal_table(spark, rows, "feature string, importance double")
        return top_n(importance_df, TOP_FEATURES, [F.desc("importance"), "feature"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a new version under `path`."""
        publish_file(spark, path, "model.bin", self.to_bytes())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load the latest version under `path`, or the model itself if `path` is a file."""
        return cls.from_bytes(read_published_file(spark, path))

    def to_bytes(self) -> bytes:
        return (
            _serialize_linear(self)
            if isinstance(self.scorer, LinearScorer)
            else _serialize_trees(self)
        )

    @classmethod
    def from_bytes(cls, artifact: bytes) -> "Classifier":
        """Deserialize a model, raising `ModelError` if the artifact is incomplete or invalid."""
        deserialize = (
            _deserialize_trees
            if zipfile.is_zipfile(io.BytesIO(artifact))
            else _deserialize_linear
        )
        try:
            return deserialize(artifact)
        except KeyError as error:
            raise ModelError(f"the model is incomplete: it lacks {error}") from error
        except (AttributeError, TypeError, ValueError, zipfile.BadZipFile) as error:
            raise ModelError(f"the artifact is not a usable model: {error}") from error


def _serialize_linear(model: Classifier) -> bytes:
    coefs_by_feature = model.scorer.by_feature(model.preparation)
    model_dict = {
        "class_names": model.class_names,
        "intercept": model.scorer.intercept.tolist(),
        "numeric": {
            name: {**asdict(scaling), "coef": coefs_by_feature[name][0].tolist()}
            for name, scaling in model.preparation.numeric.items()
        },
        "categorical": {
            name: {
                "mode": encoding.mode,
                "coef": dict(
                    zip(encoding.levels, coefs_by_feature[name].tolist(), strict=True)
                ),
            }
            for name, encoding in model.preparation.categorical.items()
        },
    }
    return json.dumps(model_dict).encode()


def _deserialize_linear(artifact: bytes) -> Classifier:
    model_dict = json.loads(artifact)
    class_names = tuple(model_dict["class_names"])
    numeric = {}
    categorical = {}
    weight_rows = [model_dict["intercept"]]
    for name in NUMERIC_FEATURES:
        entry = model_dict["numeric"][name]
        scaling_stats = [float(entry[key]) for key in ("median", "mean", "scale")]
        if not np.isfinite(scaling_stats).all() or entry["scale"] == 0:
            raise ValueError(f"{name} cannot be scaled")
        numeric[name] = Scaling(*scaling_stats)
        weight_rows.append(entry["coef"])
    for name in CATEGORICAL_FEATURES:
        entry = model_dict["categorical"][name]
        categorical[name] = Encoding(tuple(entry["coef"]), entry["mode"])
        weight_rows.extend(entry["coef"].values())
    weights = np.array(weight_rows, dtype=float)
    if (
        weights.shape[1:] != (max(1, len(class_names)),)
        or not np.isfinite(weights).all()
    ):
        raise ValueError("every intercept and coefficient needs one number per class")
    scorer = LinearScorer(weights[0], weights[1:])
    return Classifier(class_names, Preparation(numeric, categorical), scorer)


def _serialize_trees(model: Classifier) -> bytes:
    header = {
        "class_names": model.class_names,
        "preparation": asdict(model.preparation),
        "grid": asdict(model.scorer.grid),
        "boosted": model.scorer.boosted,
    }
    return model.scorer.trees.to_bytes(header=json.dumps(header))


def _deserialize_trees(artifact: bytes) -> Classifier:
    with np.load(io.BytesIO(artifact)) as archive:
        header = json.loads(archive["header"].item())
    scorer = TreeScorer(
        Trees.from_bytes(artifact), Grid(**header["grid"]), header["boosted"]
    )
    preparation = Preparation.from_dict(header["preparation"])
    return Classifier(tuple(header["class_names"]), preparation, scorer)
