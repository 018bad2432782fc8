"""Tests for out-of-order imports, which succeed only after a later import has been applied."""

import pytest

from tests.odd_network import START, model_row
from tests.support import assert_same_rows, make_records, write_source, write_table
from trackside.plans.database_route import imports_to_predictions
from trackside.plans.imports import (
    merge_imported_services,
    refresh_features_incrementally,
)
from trackside.streaming.inputs import read_folder_stream
from trackside.streaming.services import ServiceUpsertStream, service_upsert_stream

SERVICE = {"duree_minutes": "50", "emission_co2_kg": 1.0}


def make_message(id_message, id_import, id_trajet):
    return {
        **SERVICE,
        "id_message": id_message,
        "id_import": id_import,
        "id_trajet": id_trajet,
    }


def write_import_log(source_dir, *statuses):
    rows = [
        (id_import, START, status) for id_import, status in enumerate(statuses, start=1)
    ]
    records = make_records("id_import date_import statut", rows)
    write_table(source_dir / "historique_import.parquet", "historique_import", records)


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (merge_imported_services, [1]),
        (refresh_features_incrementally, [1]),
        (imports_to_predictions, [1]),
        (service_upsert_stream, []),
    ],
)
def test_rerun_applies_late_import_and_matches_fresh_run(spark, tmp_path, job, stored):
    source = write_source(
        tmp_path / "source",
        trajet=[{**SERVICE, "id_trajet": 1}],
        trajet_feed=[
            make_message(1, 1, 2),
            make_message(2, 2, 3),
            make_message(3, 3, 4),
        ],
        model_artifact=[model_row(1, trained_on_import_date=START)],
    )
    write_import_log(tmp_path / "source", "en cours", "succes")
    initial_rows = job(spark, source, str(tmp_path / "output")).collect()
    assert sorted(row.id_trajet for row in initial_rows) == [*stored, 3]

    write_import_log(tmp_path / "source", "succès", "succes", "partiel")
    rerun_rows = job(spark, source, str(tmp_path / "output")).collect()
    assert sorted(row.id_trajet for row in rerun_rows) == [*stored, 2, 3, 4]
    assert_same_rows(rerun_rows, job(spark, source).collect())


def test_running_stream_applies_late_import_in_next_micro_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_import_log(tmp_path, "en cours", "succes")
    write_table(input_dir / "1.parquet", "trajet_feed", [make_message(1, 1, 2)])
    job = ServiceUpsertStream(spark, str(tmp_path), str(tmp_path / "output"))
    query = job.start(
        read_folder_stream(spark, str(input_dir), job.input_table), keep_running=True
    )
    try:
        query.processAllAvailable()
        assert (job.result().count(), job.pending.read().count()) == (0, 1)
        write_import_log(tmp_path, "succes", "succes")
        write_table(input_dir / "_arriving", "trajet_feed", [make_message(2, 2, 3)])
        (input_dir / "_arriving").rename(input_dir / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert (job.result().count(), job.pending.read().count()) == (2, 0)
