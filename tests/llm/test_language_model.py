import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import make_documents, split_words
from tests.support import assert_same_rows, sample_source
from trackside.llm import jobs
from trackside.llm.language_model import score_documents, train_language_model
from trackside.llm.recurrent import (
    END_TOKEN,
    Network,
    UnrolledNetwork,
    log_probabilities,
)


def tokenize(text):
    return [*(word.lower() for word in split_words(text)), "end"]


def unigram_scores(rows, training_rows):
    counts = Counter(token for row in training_rows for token in tokenize(row.text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row.text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / total) for count in token_counts
        )
        yield row.doc_id, len(token_counts), sum(map(bool, token_counts)), base_score


@pytest.fixture
def network():
    template = Network.from_frequencies(np.ones((3, 4)), n_hidden=4)
    rng = np.random.default_rng(0)
    return Network(*(rng.normal(0, 0.7, param.shape) for param in template))


def test_job_counts_tokens_and_beats_unigram_baseline_on_holdout(spark, sample_rows):
    training = [row for row in sample_rows if crc32(b"%d" % row.doc_id) % 10]
    actual = jobs.score_likelihood(spark, sample_source()).collect()
    unigram_stats = [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in actual]
    assert_same_rows(unigram_stats, unigram_scores(sample_rows, training))
    assert {r.doc_id for r in actual if not r.held_out} == {
        row.doc_id for row in training
    }
    assert {r.train_tokens for r in actual} == {
        sum(r.n_tokens for r in actual if not r.held_out)
    }
    assert all(r.score < 0 for r in actual)
    assert sum(r.score - r.base_score for r in actual if r.held_out) > 0


def test_model_learns_word_order(spark):
    cycle = [f"step{n}" for n in range(12)] * 5
    model = train_language_model(
        make_documents(spark, enumerate([" ".join(cycle)] * 200)).coalesce(2)
    )
    shuffled = random.Random(0).sample(cycle, len(cycle))
    eval_docs = make_documents(spark, enumerate(map(" ".join, (cycle, shuffled))))
    ordered_row, shuffled_row = sorted(score_documents(eval_docs, model).collect())
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 3 * ordered_row.score


def test_scores_edge_cases_with_most_words_looked_up_by_join(odd_docs):
    training = odd_docs.filter("doc_id is null or doc_id != 13")
    model = train_language_model(training, n_rounds=2, frequent_words=10)
    actual = score_documents(odd_docs, model).collect()
    assert_same_rows(
        [r[:4] for r in actual], unigram_scores(odd_docs.collect(), training.collect())
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_empty_input(spark, no_docs):
    model = train_language_model(no_docs, n_rounds=1)
    assert score_documents(no_docs, model).collect() == []
    (row,) = score_documents(make_documents(spark, [(1, "two words")]), model).collect()
    assert row[:3] == (1, 3, 0) and row.base_score == pytest.approx(0) and row.score < 0


def test_batched_windowed_log_probabilities_match_sequential_gru(network):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    rng = np.random.default_rng(1)
    stream = []
    expected = []
    for length in [0, 70, 3, 0, 33, 16, *rng.integers(0, 9, 700)]:
        state, previous = np.zeros(4), END_TOKEN
        for token in [*rng.integers(1, 12, length), END_TOKEN]:
            x_proj = (
                network.input_weights @ network.embeddings[previous]
                + network.gate_biases[:, 0]
            )
            h_proj = network.state_weights @ state
            update, reset = (1 / (1 + np.exp(-x_proj[:8] - h_proj[:8]))).reshape(2, 4)
            state = update * state + (1 - update) * np.tanh(
                x_proj[8:] + reset * h_proj[8:]
            )
            c, member = divmod(token, 4)
            class_logits = network.class_weights @ state + network.class_biases[:, 0]
            member_logits = (
                network.member_weights[c] @ state + network.member_biases[c, :, 0]
            )
            expected.append(
                log_softmax(class_logits)[c] + log_softmax(member_logits)[member]
            )
            stream.append(previous := token)
    assert log_probabilities(network, np.array(stream)) == pytest.approx(
        expected, rel=1e-5
    )


def test_long_document_keeps_hidden_state_after_shorter_sequences_end(network):
    rng = np.random.default_rng(3)
    sequences = [
        np.append(rng.integers(1, 12, length), END_TOKEN)
        for length in (40, 20_000, 0, 3_000)
    ]
    stream = np.concatenate(sequences)
    fully_unrolled = UnrolledNetwork(
        network, np.roll(stream, 1)[:, None], network.blank_state(1)
    )
    expected = fully_unrolled.predict(stream[:, None], np.ones((len(stream), 1), bool))
    actual = log_probabilities(network, stream)[expected.order]
    np.testing.assert_allclose(actual, expected.log_probabilities, rtol=1e-5)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(0, 12, (2, 6, 5))
    state = rng.normal(size=(4, 5))
    token_mask = np.arange(30).reshape(6, 5) < 28
    inputs[3, 1] = END_TOKEN

    def loss(params):
        unrolled = UnrolledNetwork(network.with_values(params), inputs, state)
        return -unrolled.predict(targets, token_mask).log_probabilities.sum()

    params = network.flattened()
    numeric = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    analytic = (
        UnrolledNetwork(network, inputs, state)
        .gradients(targets, token_mask, 1)
        .flattened()
    )
    assert analytic == pytest.approx(numeric, abs=1e-6)
