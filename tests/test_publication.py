import csv

import pytest

from tests.support import assert_same_rows
from trackside.errors import StorageError
from trackside.plans.feature_file import label_feature_file
from trackside.plans.publication import publish_plain_csv, publish_table
from trackside.sources.csv_files import publish_csv
from trackside.sources.literals import literal_table
from trackside.sources.versioned import publish

PAIRS_SCHEMA = "id bigint, text string"


def read_sorted_lines(path):
    files = (
        [path]
        if path.is_file()
        else [f for f in path.iterdir() if not f.name.startswith(".")]
    )
    rows = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as handle:
            header, *lines = csv.reader(handle)
        assert header == ["id", "text"]
        rows += lines
    assert files
    return sorted(rows)


@pytest.mark.parametrize("name", ["table.csv", "table"])
def test_output_path_contains_only_current_version(spark, tmp_path, name):
    store_path = str(tmp_path / "store")
    path = tmp_path / "new/parents" / name
    for rows in ([(1, "old")], [], [(2, ' a "b",\n\\c '), (2**62, None)]):
        publish(literal_table(spark, rows, PAIRS_SCHEMA), store_path)
        assert_same_rows(publish_table(spark, store_path, str(path)).collect(), rows)
        assert read_sorted_lines(path) == [
            [str(row_id), text or ""] for row_id, text in rows
        ]

    failing_df = spark.range(1).selectExpr(
        "id", "string(raise_error('disk full')) as text"
    )
    with pytest.raises(Exception, match="disk full"):
        publish_csv(failing_df, str(path), single_file=path.is_file())
    assert len(read_sorted_lines(path)) == 2


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(StorageError):
        publish_csv(
            literal_table(spark, [], PAIRS_SCHEMA), str(tmp_path), single_file=False
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_published_csv_matches_labelled_feature_file(spark, odd_source):
    expected_df = label_feature_file(spark, odd_source).replace("", None)
    published_df = publish_plain_csv(spark, odd_source)
    assert published_df.dtypes == expected_df.dtypes
    assert_same_rows(published_df.collect(), expected_df.collect())
