import csv
import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

from tests.support import assert_same_rows
from trackside.errors import MissingColumnsError, StorageError
from trackside.sources import database, scratch, versioned
from trackside.sources.literals import literal_table
from trackside.sources.schemas import (
    BIGINT,
    IMPORTS_SCHEMA,
    MODEL_INPUT_SCHEMA,
    TEXT,
    schema,
)
from trackside.sources.tables import read_file, read_table
from trackside.sources.versioned import VersionedTable, publish

PAIRS_SCHEMA = schema(id=BIGINT, text=TEXT)


def make_pairs(spark, *rows):
    return literal_table(spark, rows, PAIRS_SCHEMA)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random strings from characters that CSV readers treat specially.
    rng, special_chars = random.Random(5), ",\"\\\n\r #\t'é\N{BYTE ORDER MARK}a"
    texts = [
        "".join(rng.choices(special_chars, k=rng.randrange(5))) for _ in range(3_000)
    ]
    rows = [
        (text, n, rng.choice([*texts[:9], None]))
        for n, text in enumerate([*texts, None])
    ]
    df = literal_table(spark, rows, "first string, id bigint, last string")
    assert_same_rows(publish(df, str(tmp_path), "csv").collect(), rows)


def test_written_csv_is_readable_by_other_tools(spark, tmp_path):
    publish(make_pairs(spark, (1, 'a "b",\n\\c')).coalesce(1), str(tmp_path), "csv")
    with next(tmp_path.glob("v*/*.csv")).open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["id", "text"], ["1", 'a "b",\n\\c']]


def test_external_csv_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "features.CSV"
    path.write_bytes(
        b"code_pays_arr,note,is_nuit,heure_decimale,duree_minutes,code_pays_dep,"
        b'is_transfrontalier\r\n"","a,b","1.0",NaN,"106",FR,\r\n'
    )
    assert read_file(spark, path, MODEL_INPUT_SCHEMA).collect() == [
        (106.0, None, 1, None, "FR", None)
    ]


@pytest.mark.parametrize("kind", ["csv", "parquet", "versioned"])
def test_missing_columns_are_reported_in_sorted_order(spark, tmp_path, kind):
    path = str(tmp_path / "table")
    if kind == "versioned":
        publish(make_pairs(spark, (1, "a")), path)
    else:
        make_pairs(spark, (1, "a")).write.format(kind).option("header", True).save(path)
    with pytest.raises(MissingColumnsError) as exc_info:
        read_file(spark, path, schema(*PAIRS_SCHEMA, zone=TEXT, area=TEXT))
    assert exc_info.value.missing == ["area", "zone"]


def test_missing_table_raises_storage_error(spark, tmp_path):
    with pytest.raises(StorageError, match="has no table gare"):
        read_table(spark, tmp_path, "gare")


def test_replace_supports_self_overwrite_and_is_atomic(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, PAIRS_SCHEMA)
    assert table.read().count() == 0
    table.replace(make_pairs(spark, (1, "a")))
    table.replace(table.read().selectExpr("id + 1 as id", "text"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().selectExpr("id", "string(raise_error('disk full')) as text")
        )
    assert VersionedTable(spark, tmp_path).read().collect() == [(2, "a")]


def test_stale_writer_is_rejected(spark, tmp_path):
    first, second = (VersionedTable(spark, tmp_path, PAIRS_SCHEMA) for _ in range(2))
    first.replace(make_pairs(spark, (1, "first")))
    with pytest.raises(StorageError):
        second.replace(make_pairs(spark, (1, "second")))
    assert VersionedTable(spark, tmp_path).read().collect() == [(1, "first")]


def test_publish_does_not_overwrite_regular_file(spark, tmp_path):
    path = tmp_path / "mine.csv"
    path.write_text("id,text\n")
    with pytest.raises(StorageError):
        publish(make_pairs(spark), str(path))
    assert path.read_text() == "id,text\n"


def test_upsert_results_are_consistent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_PARTS", 3)
    table = VersionedTable(spark, tmp_path, PAIRS_SCHEMA, key="id")
    expected = {}
    for step in range(5):
        updates = {0: f"step {step}", step + 1: None}
        table.upsert(make_pairs(spark, *updates.items()))
        expected |= updates
        assert sorted(VersionedTable(spark, tmp_path).read().collect()) == sorted(
            expected.items()
        )
        assert len(table.paths) <= 3


def test_materialize_writes_to_session_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def session_without_checkpoint_folder(spark, warehouse, is_local):
    session = Mock(
        conf={"spark.sql.warehouse.dir": warehouse}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext._jsc.isLocal.return_value = is_local
    return session


def test_checkpoint_dir_falls_back_to_warehouse_in_local_mode(spark, tmp_path):
    session = session_without_checkpoint_folder(spark, str(tmp_path), is_local=True)
    checkpoint_dir = scratch.get_checkpoint_dir(session)
    assert Path(checkpoint_dir).parent == tmp_path and Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    assert spark.sparkContext._jsc.isLocal()


def test_cluster_without_shared_warehouse_requires_checkpoint_dir(spark, tmp_path):
    session = session_without_checkpoint_folder(spark, str(tmp_path), is_local=False)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with scratch.temporary_table(spark.range(3).coalesce(1)) as df:
        [file] = df.inputFiles()
        assert df.count() == 3
    assert not Path(file.removeprefix("file://")).parent.exists()


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    barrier = Barrier(8)

    def commit(writer_id):
        folder = versioned.VersionedFolder(spark, tmp_path)
        barrier.wait()
        with suppress(StorageError):
            folder.note(writer=writer_id)
            return writer_id

    with ThreadPoolExecutor(8) as pool:
        for version in range(1, 21):
            [successful_writer] = filter(None, pool.map(commit, range(1, 9)))
            latest = versioned.VersionedFolder(spark, tmp_path).version
            assert (latest.number, latest.notes["writer"]) == (
                version,
                successful_writer,
            )


def test_appends_limit_part_count_and_write_amplification(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, PAIRS_SCHEMA)
    for row_id in range(100):
        table.append(make_pairs(spark, (row_id, "a")))
        assert len(table.paths) <= 16
    stored_rows = VersionedTable(spark, tmp_path).read().collect()
    assert sorted(row.id for row in stored_rows) == list(range(100))
    assert spark.read.parquet(f"{tmp_path}/v*").count() < 500


def test_database_url_is_parsed_into_jdbc_options():
    # The host and credentials are dummy values.
    url = "postgres://ann:p%40ss@db.invalid:5432/rail?sslmode=require"
    assert database.is_database(url)
    assert database.connection_options(url) == {
        "url": "jdbc:postgresql://db.invalid:5432/rail?sslmode=require",
        "user": "ann",
        "password": "p@ss",
    }


def test_jdbc_partition_count_is_bounded():
    small, large = (
        database.scan_options("log", IMPORTS_SCHEMA, 1, high) for high in (10, 10**12)
    )
    assert small["dbtable"] == (
        "(SELECT id_import, date_import, CAST(statut AS text) AS statut FROM log) AS log"
    )
    assert (small["numPartitions"], large["numPartitions"]) == (
        "1",
        str(database.MAX_CONNECTIONS),
    )
