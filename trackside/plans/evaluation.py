"""Evaluation metrics for previously trained models on their holdout sets.

`source` is the file of scored services or a directory that contains it as `scored_holdout`. Rows
with an unknown class or missing any of the three probabilities are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import CLASSES, PROBABILITIES, TARGET
from trackside.operators import metrics
from trackside.sources.tables import read_single_input

_MODEL_KEYS = ["id_model"]


def _read_holdout(spark: SparkSession, source: str) -> DataFrame:
    scored = read_single_input(spark, source, "scored_holdout")
    return scored.filter(F.col(TARGET).isin(*CLASSES)).dropna(
        subset=list(PROBABILITIES)
    )


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return each model's row counts by true and predicted class, including all nine cells."""
    return metrics.confusion_counts(_read_holdout(spark, source), _MODEL_KEYS)


def accuracy_and_macro_f1(spark: SparkSession, source: str) -> DataFrame:
    """Return each model's accuracy and macro-F1, which gives rare classes equal weight."""
    return metrics.accuracy_and_f1(_read_holdout(spark, source), _MODEL_KEYS)


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Return precision, recall, F1 and support per model and class, with macro/weighted means."""
    return metrics.class_report(_read_holdout(spark, source), _MODEL_KEYS)


def roc_auc_one_vs_rest(spark: SparkSession, source: str) -> DataFrame:
    """Return each model's exact one-vs-rest ROC AUC, per class and weighted by class size."""
    return metrics.roc_auc(_read_holdout(spark, source), _MODEL_KEYS)
