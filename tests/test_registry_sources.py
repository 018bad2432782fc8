"""Tests for folder and database model registries, using a stubbed JDBC reader."""

import re

import pytest

from tests.odd_network import START, model_row
from tests.support import assert_same_rows, write_source
from trackside.errors import MissingColumnsError, ModelError, StorageError
from trackside.plans import retraining, scoring
from trackside.sources import database
from trackside.sources.literals import literal_table
from trackside.sources.registry import read_database_registry

# Dummy URL; the tests never connect to it.
URL = "postgres://db.invalid/rail"


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "source",
        model_artifact=[
            model_row(1, n_rows_train=7),
            model_row(4, trained_on_import_date=START),
        ],
        historique_import=[{"id_import": 1, "date_import": START, "statut": "succes"}],
    )


@pytest.fixture
def tables(spark, source, monkeypatch):
    """Stub the JDBC reader and return its tables. Querying the artifact column fails."""
    names = "model_artifact", "historique_import"
    db_tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in names}
    db_tables[names[0]] = db_tables[names[0]].withColumnRenamed(
        "library_version", "kit_version"
    )

    def read_jdbc(spark, url, query=None, dbtable=None, **options):
        statement = query or f"SELECT * FROM {dbtable}"
        assert not re.search(r"\bartifact\b", statement)
        if table_match := re.search(r"to_regclass\('(\w+)'\)", statement):
            columns = (
                db_tables[table_match[1]].columns if table_match[1] in db_tables else []
            )
            return literal_table(spark, zip(columns), "name string")
        statement = re.sub(r"FROM (\w+)", r"FROM {\1}", statement).replace(
            " AS text", " AS string"
        )
        return spark.sql(statement, **db_tables)

    monkeypatch.setattr(database, "read_jdbc", read_jdbc)
    return db_tables


@pytest.mark.parametrize(
    "job",
    [
        read_database_registry,
        retraining.model_registry_history,
        retraining.retrain_change_check,
    ],
)
def test_database_and_folder_sources_return_same_results(spark, source, tables, job):
    database_df = job(spark, URL)
    folder_df = job(spark, source)
    assert database_df.dtypes == folder_df.dtypes and not folder_df.isEmpty()
    assert_same_rows(database_df.collect(), folder_df.collect())


def test_artifacts_are_not_loaded_from_database(spark, tables):
    with pytest.raises(ModelError, match="model 4 has no artifact"):
        scoring.load_model(spark, URL)


def test_error_lists_missing_metadata_columns(spark, tables):
    tables["model_artifact"] = tables["model_artifact"].drop("metrics", "kit_version")
    with pytest.raises(MissingColumnsError, match="library_version, metrics$"):
        read_database_registry(spark, URL)


def test_missing_registry_is_empty_but_missing_source_raises(spark, tables, tmp_path):
    del tables["model_artifact"]
    assert read_database_registry(spark, URL).isEmpty()
    assert read_database_registry(spark, str(tmp_path)).isEmpty()
    with pytest.raises(StorageError):
        read_database_registry(spark, str(tmp_path / "nowhere"))
