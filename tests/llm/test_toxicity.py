from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import TOXIC_WORDS, make_documents, random_text
from tests.support import assert_same_rows, sample_source
from trackside.llm import convolution, jobs
from trackside.llm.convolution import ConvolutionalClassifier, HashedTexts
from trackside.llm.corpus import read_corpus_table
from trackside.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity_model,
    toxicity_score,
    with_toxicity_flags,
)
from trackside.sources.literals import literal_table

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{random_text(n, 30)} {TOXIC_WORDS[n % 3] * (n % 2)} {random_text(-n, n)}"
        for n in range(200)
    ]
    labels = literal_table(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    return fit_toxicity_model(make_documents(spark, enumerate(texts)), labels)


def score_texts(model, *texts):
    return model.probabilities(HashedTexts.of(pa.array(texts)))


def test_job_is_accurate_on_held_out_documents(spark):
    source = sample_source("sf0.1")
    true_labels = {
        row.doc_id: row.toxic
        for row in read_corpus_table(spark, source, "labels").collect()
    }
    actual = jobs.score_toxicity(spark, source).collect()
    assert len(actual) == read_corpus_table(spark, source, "documents").count()
    assert all(r.held_out == (crc32(b"%d" % r.doc_id) % 3 == 1) for r in actual)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in actual)
    clean, toxic = (
        [r for r in actual if r.held_out and true_labels.get(r.doc_id) == label]
        for label in (0, 1)
    )
    for flag_col in ("predicted", "rejected"):
        assert np.mean([r[flag_col] for r in toxic]) > 0.85
        assert np.mean([r[flag_col] for r in clean]) < 0.02


def test_detects_uppercase_toxic_word_at_end_of_long_text(model):
    long_text = random_text("long", 2000)
    clean_score, toxic_score = score_texts(
        model, long_text, f"{long_text} {TOXIC_WORDS[0].upper()}!!"
    )
    assert clean_score < 0.3 and toxic_score > 0.7


@pytest.mark.parametrize("stretch", [1, 2, 5, 4096])
def test_score_is_independent_of_batching_and_chunk_size(model, monkeypatch, stretch):
    texts = [
        "",
        TOXIC_WORDS[0],
        "w1",
        f"{TOXIC_WORDS[1]} w2 w3",
        "",
        random_text(0, 40),
    ]
    unbatched_scores = [score_texts(model, text)[0] for text in texts]
    monkeypatch.setattr(convolution, "_STRETCH", stretch)
    assert score_texts(model, *texts) == pytest.approx(unbatched_scores, rel=1e-4)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.2, model.table.shape)
    embeddings[-1] = 0
    model_f64 = ConvolutionalClassifier(
        embeddings, model.filters.astype(float), model.output / 4
    )
    texts = HashedTexts.of(pa.array(["a b c d e", "", "f a"]))
    labels = np.array([1, 0, 0])
    filter_grads, output_grads, rows, row_grads = model_f64.gradients(texts, labels)

    def approx_gradient(weights, index):
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            weights[index] += step
            losses.append(
                -np.log(np.abs(1 - labels - model_f64.probabilities(texts))).mean()
            )
        return pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-6)

    assert all(
        output_grads[i] == approx_gradient(model_f64.output, i)
        for i in range(len(output_grads))
    )
    assert all(
        filter_grads[i] == approx_gradient(model_f64.filters, i)
        for i in zip(*model_f64.filters.nonzero())
    )
    assert all(
        row_grads[rows == row, 2].sum() == approx_gradient(embeddings, (row, 2))
        for row in set(rows)
    )


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {"en": (0.1, 0.95), "fr": (0.05, 0.405), None: (0.805, 0.99)}
    rows = [
        (lang, scores[n % 2], n % 2)
        for lang, scores in scores_by_lang.items()
        for n in range(40)
    ]
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0), ("rare", 0.7, 1)]
    scored_df = literal_table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, lang string, score double, label int",
    )
    thresholds = calibrate_thresholds(scored_df, scored_df)
    assert dict(thresholds.collect()) == {"en": 0.7, "fr": 0.4, None: 0.81}
    flagged_rows = with_toxicity_flags(scored_df, F.col("score"), thresholds).collect()
    assert [
        (row.lang, row.score) for row in flagged_rows if row.rejected != row.label
    ] == [("rare", 0.2)]


@pytest.mark.parametrize("max_bytes", [10_000, 1 << 30])
def test_handles_edge_case_rows_and_labels(spark, odd_docs, max_bytes):
    valid_labels = [(15, 1), (15, 1), (9, 0), (5, 0), (16, 0)]
    labels = literal_table(
        spark,
        [*valid_labels, (14, 0), (14, 1), (3, None), (None, 1), (77, 1)],
        LABELS_SCHEMA,
    )
    score = toxicity_score(fit_toxicity_model(odd_docs, labels, max_bytes=max_bytes))
    scored_df = odd_docs.withColumn("score", score)
    assert all(0 <= row.score <= 1 for row in scored_df.select("score").collect())
    non_toxic_rows = drop_toxic(
        odd_docs, score, calibrate_thresholds(scored_df, labels)
    ).collect()
    assert_same_rows(non_toxic_rows, odd_docs.filter(score < 0.7).collect())


def test_handles_empty_training_set(spark, no_docs):
    labels = literal_table(spark, [], LABELS_SCHEMA)
    untrained_model = fit_toxicity_model(no_docs, labels)
    assert score_texts(untrained_model, "", "text").tolist() == [0.5, 0.5]
    score = toxicity_score(untrained_model)
    thresholds = calibrate_thresholds(no_docs.withColumn("score", score), labels)
    assert drop_toxic(no_docs, score, thresholds).collect() == []


def test_filtering_on_score_evaluates_udf_once(odd_docs, model):
    filtered_df = odd_docs.withColumn("score", toxicity_score(model)).filter(
        "score < 0.5"
    )
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
