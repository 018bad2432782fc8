"""Streaming jobs that score incoming payload files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from trackside.domain import PROBABILITIES
from trackside.errors import ModelError
from trackside.plans.scoring import (
    RECORD_KEY,
    active_model_id,
    load_active_model,
    load_model,
)
from trackside.sources import payloads
from trackside.sources.registry import read_models
from trackside.sources.schemas import BIGINT, DOUBLE, INT, TEXT, schema
from trackside.sources.scratch import new_run_dir
from trackside.sources.versioned import VersionedTable
from trackside.streaming.job import StreamJob, has_batch

log = logging.getLogger(__name__)


class ScoringStream(StreamJob):
    """Appends predictions for accepted files and records the rest in the `rejected` table.

    The model is loaded once, when the job is initialized.
    """

    input_table = "payload_file"
    result_schema = schema(
        id_file=BIGINT,
        file_name=TEXT,
        record_no=INT,
        id_model=BIGINT,
        prediction=TEXT,
        **dict.fromkeys(PROBABILITIES, DOUBLE),
    )
    is_stateful = True

    def __init__(self, spark: SparkSession, model: str, output: str):
        super().__init__(spark, output)
        self.model = load_model(spark, model)
        self.rejected = VersionedTable(
            spark,
            f"{output}/rejected",
            schema(id_file=BIGINT, file_name=TEXT, status=TEXT, missing=TEXT),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return payloads.validate_files(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(self.rejected, batch_id):
            self.rejected.append(payloads.get_rejected_files(batch_df), batch=batch_id)
        predictions_df = self.model.score(
            payloads.get_accepted_records(batch_df), *RECORD_KEY
        )
        self.table.append(predictions_df, batch=batch_id)


class ReloadingScoringStream(ScoringStream):
    """A `ScoringStream` that hot-reloads newly registered models between micro-batches.

    Each file is scored by a single model, recorded in `id_model`. If the registry's active model
    fails to load, the job keeps using the current one.
    """

    def __init__(self, spark: SparkSession, registry: str, output: str):
        super().__init__(spark, registry, output)
        self._registry = registry

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        models = read_models(self.spark, self._registry)
        if active_model_id(models) != self.model.id_model:
            try:
                self.model = load_active_model(models)
                log.info(
                    "Scoring with model %d from batch %d on",
                    self.model.id_model,
                    batch_id,
                )
            except ModelError as error:
                log.error("Keeping model %s: %s", self.model.id_model, error)
        super().absorb(batch_df, batch_id)


def score_payload_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the source's payload files through `ScoringStream` and return the predictions."""
    output = output or new_run_dir(spark, "scoring-stream")
    return ScoringStream(spark, source, output).backfill(source).drop("file_name")
