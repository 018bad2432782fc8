import pytest

from tests.llm.corpora import make_documents, edge_case_rows, with_conflicting_columns
from tests.support import sample_source
from trackside.llm.corpus import read_corpus_table
from trackside.sources.scratch import materialize


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(
        with_conflicting_columns(make_documents(spark, edge_case_rows())).repartition(3)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(make_documents(spark, []))


@pytest.fixture(scope="session")
def sample_rows(spark):
    return read_corpus_table(spark, sample_source(), "documents").collect()
