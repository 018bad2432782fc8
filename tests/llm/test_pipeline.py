import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import TOXIC_WORDS, make_documents, random_text
from trackside.llm import jobs
from trackside.llm.corpus import in_fold
from trackside.sources.literals import literal_table

CLEAN, TOXIC = range(200), range(200, 260)
COPY, NEAR_COPY = 300, 301


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(n, random_text(n, 80), "en", "books" if n < 40 else "web") for n in CLEAN]
    rows += [
        (n, f"{random_text(n, 79)} {TOXIC_WORDS[n % 3]}", "en", "books") for n in TOXIC
    ]
    rows += [
        (COPY, random_text(1, 80).replace(" ", "\n "), "en", "books"),
        (NEAR_COPY, random_text(2, 80).upper(), "en", "books"),
    ]
    make_documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, n % 2, int(n in TOXIC)) for n in range(20, 250)]
    literal_table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_packed_output_reflects_every_stage(spark, source):
    chunks = corpus_pipeline.run(spark, source).collect()
    doc_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert set(doc_counts) <= set(CLEAN)
    assert (
        all(doc_counts[n] >= 1 for n in range(40))
        and sum(doc_counts[n] for n in range(40)) == 50
    )
    assert {doc_counts[n] for n in range(40, 200)} == {0, 1}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(
    spark, source, odd_docs, no_docs, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, odd_docs, source)
    input_rows = odd_docs.collect()
    output_rows = result.collect()
    assert output_rows and stage(spark, no_docs, source).collect() == []
    if name != "packing":
        assert result.dtypes == odd_docs.dtypes and all(
            row in input_rows for row in output_rows
        )


@pytest.mark.parametrize(
    ("job", "label", "holdout"),
    [
        (jobs.score_quality, "quality", jobs.QUALITY_HOLDOUT),
        (jobs.score_toxicity, "toxic", jobs.TOXICITY_HOLDOUT),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, source, tmp_path, job, label, holdout
):
    spark.read.parquet(f"{source}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.when(in_fold(*holdout), 1 - F.col(label)).otherwise(F.col(label))
    labels = spark.read.parquet(f"{source}/labels.parquet").withColumn(label, flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
        job(spark, source).collect()
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [("toxicity", 0), ("exact_dedup", 1), ("near_dedup", 1), ("mixing", 1)],
)
def test_stage_shuffles_documents_at_most_once(
    spark, source, setting, name, n_shuffles
):
    setting("spark.sql.autoBroadcastJoinThreshold", "2k")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    query_execution = dict(corpus_pipeline.STAGES)[name](
        spark, docs, source
    )._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
    assert len(re.findall(r"\) Exchange\nInput.*(box|text)#", plan)) == n_shuffles
