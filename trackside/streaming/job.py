"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trackside.sources.versioned import VersionedTable
from trackside.streaming.inputs import MAX_BATCH_BYTES, replay_table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_state_store_lock = Lock()


class StreamJob(ABC):
    """A streaming job that applies each micro-batch to the `result` table in its output directory.

    On restart, Spark replays the in-flight batch. To keep writes idempotent, a job commits the batch
    ID atomically with the batch's rows and skips batches that are already committed.
    """

    input_table: str
    result_schema: StructType
    result_key: str | None = None
    is_stateful = False

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.table = VersionedTable(
            spark, f"{output}/result", self.result_schema, key=self.result_key
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations that run in the streaming plan, such as stateful operators."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must end with a single `self.table` commit with `batch=batch_id`."""

    def result(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, *, keep_running: bool = False
    ) -> StreamingQuery:
        """Start or resume the query. It stops after the available data unless `keep_running` is set."""
        writer = (
            self.transform(stream_df)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.output}/checkpoint")
        )
        with _use_rocksdb_state_store(self.spark):
            return (
                writer if keep_running else writer.trigger(availableNow=True)
            ).start()

    def backfill(self, source: str, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Replay the source's input table through the job and return the result."""
        stream_df = replay_table(
            self.spark, source, self.input_table, f"{self.output}/inbox", batch_bytes
        )
        self.start(stream_df).awaitTermination()
        return self.result()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, skipping the write if it is already committed."""
        try:
            if self.is_stateful:
                # State is committed only when the whole batch is evaluated, so force that even for
                # a skipped batch. Persist it to avoid recomputation on each later action.
                batch_df.persist().count()
            if not has_batch(self.table, batch_id):
                self.absorb(batch_df, batch_id)
        finally:
            batch_df.unpersist()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is set.

    Deduplication state never expires, and Spark's default state store keeps all of it on the heap.
    """
    with _state_store_lock:
        is_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        if is_unset:
            spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def has_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the micro-batch has already been committed to the table."""
    return table.notes.get("batch", -1) >= batch_id
