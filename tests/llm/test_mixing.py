import math
from collections import Counter

import pytest

from tests.llm.corpora import make_documents, random_text, split_words
from tests.support import assert_same_rows, sample_source
from trackside.llm import jobs
from trackside.llm.mixing import choose_temperature, mix_sources, resample_sources

SOURCE_SIZES = [(100, 2), (1000, 1), (50_000, 1)]


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["web"] * 900 + ["news"] * 80 + [None] * 20
    return make_documents(
        spark, [(n, random_text(n, 5 + n % 11), "en", s) for n, s in enumerate(sources)]
    )


def test_temperature_search_reaches_target_entropy_or_epoch_limit():
    assert choose_temperature(
        SOURCE_SIZES, 5000, 0.8, 100
    ).relative_entropy == pytest.approx(0.8)
    capped = choose_temperature(SOURCE_SIZES, 5000, 0.8, 2)
    assert (
        capped.most_epochs(5000) == pytest.approx(2) and capped.relative_entropy < 0.8
    )
    assert choose_temperature(SOURCE_SIZES, 5000, 0.01, 2).exponent == 1
    assert choose_temperature(SOURCE_SIZES, 100, 1, 2).exponent == pytest.approx(
        0, abs=1e-6
    )
    with pytest.raises(ValueError, match="epochs"):
        choose_temperature(SOURCE_SIZES, 200_000, 0.8, 2)


def test_each_source_meets_token_quota_and_is_upsampled_evenly(skewed):
    settings = {
        "target_entropy": 0.8,
        "max_epochs": 9,
        "budget": 6000,
        "block_rows": 30,
    }
    sampled = mix_sources(skewed, **settings).collect()
    n_tokens, n_docs = Counter(), Counter()
    for row in skewed.collect():
        n_tokens[row.source] += len(split_words(row.text))
        n_docs[row.source] += 1
    weights = {row.source: row.weight for row in sampled}
    assert -sum(w * math.log(w, 3) for w in weights.values()) == pytest.approx(0.8)
    web_exponent, news_exponent = (
        math.log(weights[s] / weights[None], n_tokens[s] / n_tokens[None])
        for s in ("web", "news")
    )
    assert web_exponent == pytest.approx(news_exponent)

    for source, weight in weights.items():
        rows = sorted(
            (row for row in sampled if row.source == source),
            key=lambda row: row.position,
        )
        assert abs(sum(row.n_tokens for row in rows) - 6000 * weight) <= 8
        assert [row.epoch for row in rows] == [
            n // n_docs[source] for n in range(len(rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    upsampled_ids = [
        row.doc_id
        for row in sorted(sampled, key=lambda r: r.position)
        if row.source is None
    ]
    assert upsampled_ids[:20] != upsampled_ids[20:40] and sorted(
        upsampled_ids[:20]
    ) == sorted(upsampled_ids[20:40])


def test_sampling_depends_on_seed_but_not_partitioning(skewed, setting):
    def collect_sample(docs, seed):
        return sorted(
            mix_sources(docs, seed=seed).select("doc_id", "position").collect()
        )

    baseline = collect_sample(skewed, 0)
    setting("spark.sql.shuffle.partitions", "3")
    assert (
        baseline
        == collect_sample(skewed.repartition(5), 0)
        != collect_sample(skewed, 1)
    )


def test_sampling_with_null_ids_is_independent_of_row_order(spark):
    def collect_sample(rows):
        sampled = mix_sources(make_documents(spark, rows), budget=900, block_rows=8)
        return sorted(sampled.select("text", "position").collect())

    rows = [(None, random_text(n, n)) for n in range(1, 61)]
    assert collect_sample(rows) == collect_sample(rows[::-1]) != []


def test_sampling_plan_counts_words_once(odd_docs):
    plan = resample_sources(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_edge_case_rows_are_sampled_unchanged(odd_docs):
    rows = odd_docs.collect()
    proportional_sample = resample_sources(odd_docs, target_entropy=0).collect()
    assert_same_rows(
        proportional_sample, [row for row in rows if row.source is not None]
    )
    assert all(row in rows for row in resample_sources(odd_docs).collect())


def test_input_without_tokens_returns_no_rows(spark, no_docs):
    assert mix_sources(no_docs).collect() == []
    assert mix_sources(make_documents(spark, [(1, ""), (2, None)])).collect() == []


def test_job_preserves_corpus_size_without_python_udfs(spark, sample_rows):
    sampled = jobs.mix_sources(spark, sample_source())
    n_words = sum(len(split_words(row.text)) for row in sample_rows)
    assert sum(row.n_tokens for row in sampled.collect()) == pytest.approx(
        n_words, rel=0.05
    )
    plan = sampled._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
