from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import make_documents, random_text
from tests.support import sample_source
from trackside.llm import jobs
from trackside.llm.corpus import read_corpus_table
from trackside.llm.quality import (
    fit_quality_ranker,
    build_preference_pairs,
    with_quantile_threshold,
)
from trackside.sources.literals import literal_table

LABELS_SCHEMA = "doc_id long, label int"


def collect_scores(docs, ranker):
    return docs.select("doc_id", ranker.score()).collect()


def test_job_is_accurate_on_holdout(spark):
    source = sample_source("sf0.01")
    labels = dict(
        read_corpus_table(spark, source, "labels").select("doc_id", "quality").collect()
    )
    actual = jobs.score_quality(spark, source).collect()
    assert len(actual) == read_corpus_table(spark, source, "documents").count()
    assert all(r.held_out == (crc32(b"%d" % r.doc_id) % 5 == 0) for r in actual)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in actual)
    holdout_rows = [r for r in actual if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in holdout_rows]) > 0.97
    assert np.mean([r.kept == labels[r.doc_id] for r in holdout_rows]) > 0.9


def test_ranker_generalizes_graded_preferences_to_unseen_texts(spark):
    def make_text(n):
        return random_text(n, 100 - 10 * (n % 10)) + " ###" * (10 * (n % 10))

    pairs = [(a, b) for a in range(60) for b in range(60) if a % 10 + 1 == b % 10]
    preferences = literal_table(
        spark, [*pairs, (None, 1), (999, 1)], "winner long, loser long"
    )
    ranker = fit_quality_ranker(
        make_documents(spark, [(n, make_text(n)) for n in range(60)]), preferences
    )
    unseen_docs = make_documents(spark, [(n, make_text(n)) for n in range(100, 110, 2)])
    scores = [score for _, score in sorted(collect_scores(unseen_docs, ranker))]
    assert scores == sorted(set(scores), reverse=True)


def test_handles_edge_case_documents_and_labels(spark, odd_docs):
    valid_labels = [(9, 1), (9, 1), (16, 1), (15, 0), (5, 0)]
    labels = literal_table(
        spark,
        [*valid_labels, (14, 0), (14, 1), (3, None), (None, 1), (77, 0)],
        LABELS_SCHEMA,
    )
    preferences = build_preference_pairs(odd_docs, labels)
    assert [set(doc_ids) for doc_ids in zip(*preferences.collect())] == [
        {9, 16},
        {5, 15},
    ]
    scores = collect_scores(odd_docs, fit_quality_ranker(odd_docs, preferences))
    assert len(scores) == odd_docs.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[5] == dict(scores)[3] < dict(scores)[16]


def test_preference_pairs_respect_per_class_limit(spark):
    docs = make_documents(spark, [(n, "text") for n in range(100)])
    labels = literal_table(spark, [(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    pairs = build_preference_pairs(docs, labels, per_class=5).collect()
    assert [len(set(doc_ids)) for doc_ids in zip(*pairs)] == [5, 5]


def test_empty_training_set(spark, no_docs):
    labels = literal_table(spark, [(1, 1)], LABELS_SCHEMA)
    ranker = fit_quality_ranker(no_docs, build_preference_pairs(no_docs, labels))
    assert collect_scores(make_documents(spark, [(1, "text")]), ranker) == [(1, 0.5)]
    assert (
        with_quantile_threshold(
            no_docs.withColumn("score", ranker.score()), 0.2
        ).collect()
        == []
    )


def test_keeps_scores_equal_to_quantile_threshold(spark):
    scores = enumerate([0.1, 0.4, 0.4, 0.4, 0.9, None])
    scored = literal_table(spark, scores, "doc_id int, score double")
    actual = sorted(with_quantile_threshold(scored, 0.5).collect())
    assert actual[0].threshold == pytest.approx(0.4)
    assert [row.kept for row in actual] == [False, True, True, True, True, False]
