"""Toxicity filtering with a convolutional text classifier and per-language thresholds.

The score depends only on the text. Languages differ in how many labels they have, and therefore in
how high their toxic texts score, so the rejection threshold is calibrated per language.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.llm.batches import slice_text_batches
from trackside.llm.convolution import (
    ConvolutionalClassifier,
    HashedTexts,
    train_classifier,
)
from trackside.llm.corpus import nest_columns, doc_id, text, unnest_columns
from trackside.llm.examples import sample_labels, get_valid_labels, get_texts_by_id
from trackside.sources.scratch import checkpoint, materialize

DEFAULT_THRESHOLD = 0.7
EXAMPLES_PER_CLASS = 4000
MAX_EXAMPLE_BYTES = 32 << 20

_N_BINS = 100


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = EXAMPLES_PER_CLASS,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> ConvolutionalClassifier:
    """Train a classifier from `labels` (`doc_id`, `label`), where 1 marks a toxic document.

    The model is fitted on a random sample of full texts: at most `max_per_class` per label and
    `max_bytes` in total. Null and conflicting labels are ignored, and duplicate rows count once.
    Without examples of both labels, every text gets the same score.
    """
    return train_classifier(
        *_sample_training_examples(docs, labels, max_per_class, max_bytes)
    )


def toxicity_score(model: ConvolutionalClassifier) -> Column:
    """Score each row's full `text` between 0 and 1. Null is scored as an empty string."""

    def score_texts(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        scores = [
            model.probabilities(HashedTexts.of(batch["text"])) for batch in batches
        ]
        return pa.array(np.concatenate([[], *scores]))

    # Marked nondeterministic so the optimizer cannot inline it into a filter and evaluate it twice.
    return F.arrow_udf(score_texts, "double").asNondeterministic()(
        F.make_valid_utf8(text())
    )


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    min_examples: int = 20,
) -> DataFrame:
    """Find the `threshold` per `lang`, in steps of 0.01, that minimizes misclassified rows.

    `scored` has `doc_id`, `lang` and `score`, and all its labelled rows are used. Ties go to the
    threshold closest to the default. Languages with fewer than `min_examples` of either label are
    omitted. A null `lang` is treated as its own language.
    """
    score_bin = F.least(F.floor(F.col("score") * _N_BINS), F.lit(_N_BINS - 1)).alias(
        "bin"
    )
    counts = (
        scored.select(doc_id(), "lang", "score")
        .dropna(subset="score")
        .join(get_valid_labels(labels), "doc_id")
        .groupBy("lang", score_bin)
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    lang_window = Window.partitionBy("lang")
    minority_count = F.least(
        F.sum("toxic").over(lang_window), F.sum("clean").over(lang_window)
    )
    sort_key = F.struct("errors", F.abs(F.col("threshold") - default), "threshold")
    return materialize(
        counts.withColumn("examples", minority_count)
        .filter(F.col("examples") >= min_examples)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(_N_BINS - 1))))
        .groupBy("lang", (F.col("cut") / _N_BINS).alias("threshold"))
        .agg(F.expr("sum(if(bin >= cut, clean, toxic)) as errors"))
        .groupBy("lang")
        .agg(F.min_by("threshold", sort_key).alias("threshold"))
    )


def with_toxicity_flags(
    docs: DataFrame,
    score: Column,
    thresholds: DataFrame,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add the `threshold` for each row's `lang` and a `rejected` flag (score >= threshold)."""
    return unnest_columns(
        _apply_thresholds(docs, score, thresholds, default), "threshold", "rejected"
    )


def drop_toxic(
    docs: DataFrame,
    score: Column,
    thresholds: DataFrame,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Drop the rows that `with_toxicity_flags` rejects, leaving all columns unchanged."""
    return unnest_columns(
        _apply_thresholds(docs, score, thresholds, default).filter("not rejected")
    )


def _apply_thresholds(
    docs: DataFrame, score: Column, thresholds: DataFrame, default: float
) -> DataFrame:
    nested = nest_columns(docs, F.col("lang").alias("own_lang"), score.alias("score"))
    return (
        nested.join(thresholds, F.col("own_lang").eqNullSafe(F.col("lang")), "left")
        .fillna(default, "threshold")
        .withColumn(
            "rejected", F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
        )
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int, max_bytes: int
) -> tuple[HashedTexts, np.ndarray]:
    label_by_id = dict(sample_labels(docs, labels, max_per_class))
    sampled = checkpoint(get_texts_by_id(docs, set(label_by_id)))
    size_by_id = dict(sampled.select("doc_id", F.octet_length("text")).collect())
    remaining_bytes = [max_bytes // 2] * 2
    selected_ids = set()
    for id_, label in label_by_id.items():
        if size_by_id[id_] <= remaining_bytes[label]:
            remaining_bytes[label] -= size_by_id[id_]
            selected_ids.add(id_)
    examples = get_texts_by_id(sampled, selected_ids).orderBy("doc_id").toArrow()
    hashed = [
        HashedTexts.of(batch["text"])
        for batch in slice_text_batches(examples.to_batches())
    ]
    example_labels = [label_by_id[id_] for id_ in examples["doc_id"].to_pylist()]
    return HashedTexts.joined(hashed), np.array(example_labels)
