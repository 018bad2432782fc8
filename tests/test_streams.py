import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_network import HEADER, START, linear_artifact
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sample_source,
    write_table,
)
from trackside.plans.scoring import score_payload_files
from trackside.sources.registry import ModelRegistry, Registration
from trackside.sql_texts import load_duckdb_sql
from trackside.streaming.inputs import read_folder_stream
from trackside.streaming.retraining import RetrainSignalStream
from trackside.streaming.scoring import (
    ReloadingScoringStream,
    ScoringStream,
    score_payload_stream,
)
from trackside.streaming.services import (
    FeatureStream,
    FeedQualityStream,
    ServiceUpsertStream,
)


def interrupt_and_resume(job_class, spark, source, output):
    """Fail the job between writing and checkpointing its second batch; return the restarted job."""

    class FailingJob(job_class):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        FailingJob(spark, source, output).backfill(source)
    job = job_class(spark, source, output)
    job.backfill(source)
    assert job.table.notes["batch"] == 2
    return job


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        (FeatureStream, "service_features_stream"),
        (ServiceUpsertStream, "service_upsert_stream"),
        (FeedQualityStream, "daily_feed_quality_stream"),
        (RetrainSignalStream, "retrain_trigger_stream"),
    ],
)
def test_restart_processes_rows_exactly_once(
    spark, odd_source, tmp_path, job_class, statement
):
    job = interrupt_and_resume(job_class, spark, odd_source, str(tmp_path))
    assert_matches_sql(job.result(), load_duckdb_sql(statement), odd_source)


def test_file_redelivered_after_restart_is_scored_once(spark, odd_source, tmp_path):
    job = interrupt_and_resume(ScoringStream, spark, odd_source, str(tmp_path))
    expected = score_payload_files(spark, odd_source).collect()
    assert_same_rows(job.result().drop("file_name").collect(), expected)
    rejected_df = job.rejected.read().select("id_file", "status")
    assert sorted(rejected_df.collect()) == [(2, "unreadable"), (4, "bad_type")]


def test_streaming_scores_match_batch_scores(spark):
    stream_df = score_payload_stream(spark, sample_source())
    assert_same_rows(
        stream_df.collect(), score_payload_files(spark, sample_source()).collect()
    )


def register(spark, registry, artifact, trained_on=None):
    entry = Registration("logistic_regression", "1.0", trained_on, 10, "{}", artifact)
    ModelRegistry(spark, registry).register(entry)


def test_running_stream_reloads_new_models_and_skips_corrupt_artifacts(spark, tmp_path):
    registry = str(tmp_path / "registry")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    register(spark, registry, linear_artifact())
    job = ReloadingScoringStream(spark, registry, str(tmp_path / "scores"))
    query = job.start(
        read_folder_stream(spark, str(input_dir), job.input_table), keep_running=True
    )

    def ingest_file(id_file):
        row = {"id_file": id_file, "file_name": "a.csv", "content": f"{HEADER}\n400"}
        write_table(input_dir / "_arriving", "payload_file", [row])
        (input_dir / "_arriving").rename(input_dir / f"{id_file}.parquet")
        query.processAllAvailable()

    try:
        ingest_file(1)
        register(spark, registry, linear_artifact(slope=-1))
        ingest_file(2)
        register(spark, registry, b"made-up broken artifact")
        ingest_file(3)
    finally:
        query.stop()

    assert sorted(
        job.result().select("id_file", "id_model", "prediction").collect()
    ) == [
        (1, 1, "substitution_possible"),
        (2, 2, "non_pertinent"),
        (3, 2, "non_pertinent"),
    ]


def test_retrain_signal_clears_after_training_on_latest_import(spark, tmp_path):
    registry = str(tmp_path / "registry")
    input_dir = tmp_path / "inbox"

    def ingest_and_get_signal(id_import, date_import):
        row = {"id_import": id_import, "date_import": date_import, "statut": "Partiel"}
        write_table(input_dir / f"{id_import}.parquet", "historique_import", [row])
        job = RetrainSignalStream(spark, registry, str(tmp_path / "signal"))
        job.start(
            read_folder_stream(spark, str(input_dir), job.input_table)
        ).awaitTermination()
        return job.result().first()

    assert ingest_and_get_signal(1, START) == (START, None, 1, True)
    register(spark, registry, linear_artifact(), trained_on=START)
    assert ingest_and_get_signal(2, START.replace(day=1)) == (START, START, 0, False)


def test_backfill_reads_multi_file_table_in_place(spark, tmp_path):
    for day in range(1, 7):
        row = {
            "id_import": day,
            "date_import": START.replace(day=day),
            "statut": "succes",
        }
        write_table(
            tmp_path / f"historique_import/{day}.parquet", "historique_import", [row]
        )
    job = RetrainSignalStream(spark, str(tmp_path), str(tmp_path / "signal"))
    assert job.backfill(str(tmp_path)).first() == (START.replace(day=6), None, 6, True)
    assert job.table.notes["batch"] == 2
    assert not (tmp_path / "signal/inbox").exists()


def test_backfill_reads_partitioned_table_in_place_within_batch_byte_limit(
    spark, tmp_path
):
    for day in range(1, 9):
        row = {
            "id_import": day,
            "date_import": START.replace(day=day),
            "statut": "succes",
        }
        path = tmp_path / f"historique_import/day={day}/rows.parquet"
        write_table(path, "historique_import", [row])
    job = RetrainSignalStream(spark, str(tmp_path), str(tmp_path / "signal"))
    two_file_bytes = 2 * path.stat().st_size + 9
    assert (
        job.backfill(str(tmp_path), batch_bytes=two_file_bytes).first().n_pending == 8
    )
    assert job.table.notes["batch"] == 3
    assert not (tmp_path / "signal/inbox").exists()
