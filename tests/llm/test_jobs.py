import duckdb
import pytest

from tests.support import assert_same_rows, sample_source
from trackside.llm import jobs
from trackside.llm.__main__ import JOBS, main
from trackside.llm.corpus import read_corpus_table
from trackside.llm.sql_texts import get_corpus_sql

TABLES = ("documents", "labels", "embeddings")


@pytest.fixture(scope="module")
def empty_source(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        empty_df = read_corpus_table(spark, sample_source(), name).limit(0)
        empty_df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.remove_repeated_passages, "repeated_passages"),
        (jobs.find_exact_duplicates, "exact_duplicates"),
        (jobs.find_neighbours, "top_inner_products"),
    ],
)
def test_job_matches_reference_sql(spark, job, statement):
    source = sample_source("sf0.01")
    result = job(spark, source)
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{source}/{name}.parquet").create_view(name)
        expected = conn.sql(get_corpus_sql(statement))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS])
def test_cli_writes_empty_result_for_empty_tables(spark, empty_source, tmp_path, name):
    main([name, "--source", empty_source, "--output", f"{tmp_path}/result"])
    result = spark.read.parquet(f"{tmp_path}/result")
    assert result.isEmpty() and result.columns[0] in ("doc_id", "query_id")
