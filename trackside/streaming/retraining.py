"""Streaming job that monitors the import log and signals when retraining is due."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.corrections import is_accepted
from trackside.plans.retraining import last_trained
from trackside.sources.registry import read_models
from trackside.sources.schemas import BIGINT, BOOLEAN, LOCAL_TIME, schema
from trackside.sources.scratch import new_run_dir
from trackside.sources.versioned import VersionedTable
from trackside.streaming.job import StreamJob, has_batch


class RetrainSignalStream(StreamJob):
    """Records, after each micro-batch, how many accepted imports no model has been trained on.

    Accepted import dates are stored and the registry is reread for each batch, so the signal
    clears once a newer model has been registered.
    """

    input_table = "historique_import"
    result_schema = schema(
        import_watermark=LOCAL_TIME,
        last_trained=LOCAL_TIME,
        n_pending=BIGINT,
        retrain=BOOLEAN,
    )

    def __init__(self, spark: SparkSession, registry: str, output: str):
        super().__init__(spark, output)
        self._registry = registry
        self._accepted = VersionedTable(
            spark, f"{output}/accepted", schema(date_import=LOCAL_TIME)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_accepted() & F.isnotnull("date_import"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(self._accepted, batch_id):
            self._accepted.append(batch_df, batch=batch_id)
        self.table.replace(self._signal(), batch=batch_id)

    def result(self) -> DataFrame:
        return self.table.read() if self.table.exists else self._signal()

    def _signal(self) -> DataFrame:
        training_cutoff = last_trained(read_models(self.spark, self._registry))
        # Build the literal from a string to avoid time zone conversion.
        cutoff_col = F.lit(training_cutoff and training_cutoff.isoformat()).cast(
            LOCAL_TIME
        )
        n_pending = F.count_if(
            F.isnull(cutoff_col) | (F.col("date_import") > cutoff_col)
        )
        return self._accepted.read().agg(
            F.max("date_import").alias("import_watermark"),
            cutoff_col.alias("last_trained"),
            n_pending.alias("n_pending"),
            (n_pending > 0).alias("retrain"),
        )


def retrain_trigger_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the source's import log through `RetrainSignalStream` and return the latest signal."""
    output = output or new_run_dir(spark, "retrain-signal")
    return RetrainSignalStream(spark, source, output).backfill(source)
