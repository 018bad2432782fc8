"""Streaming sources for incoming Parquet files and for replaying stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from trackside.sources.locations import Location
from trackside.sources.schemas import TABLE_SCHEMAS
from trackside.sources.tables import (
    find_table_path,
    is_columnar,
    read_table,
    nullify_non_finite,
)
from trackside.sources.versioned import VersionedFolder

REPLAY_BATCHES = 3

# Maximum input size per micro-batch. A file larger than this gets its own batch.
MAX_BATCH_BYTES = 8 << 30


def read_folder_stream(
    spark: SparkSession, path: str, table_name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream incoming Parquet files from a directory using the named table's schema."""
    return _read_parquet_stream(spark, path, table_name, maxBytesPerTrigger=batch_bytes)


def replay_table(
    spark: SparkSession,
    source: str,
    table_name: str,
    staging_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay a stored table in size-limited micro-batches, targeting `REPLAY_BATCHES` if small.

    A Parquet directory, partitioned or not, is streamed in place. Other tables, and small tables
    with too few files, are first staged as Parquet in `staging_dir`. Staging happens only once, so
    a restarted job sees the same files.
    """
    path = find_table_path(spark, source, table_name)
    staged = VersionedFolder(spark, staging_dir)
    if not staged.exists and not _can_stream(spark, source, table_name, batch_bytes):
        df = read_table(spark, source, table_name)
        with staged.new_version() as part_dir:
            rows_per_batch = math.ceil(df.count() / REPLAY_BATCHES)
            df.write.option("maxRecordsPerFile", rows_per_batch).parquet(part_dir)
    if staged.exists:
        [path] = staged.paths
    if Location(spark, path).total_bytes() > batch_bytes:
        return read_folder_stream(spark, path, table_name, batch_bytes)
    files_per_batch = math.ceil(_count_files(spark, path, table_name) / REPLAY_BATCHES)
    return _read_parquet_stream(
        spark, path, table_name, maxFilesPerTrigger=files_per_batch
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, **options: int
) -> DataFrame:
    stream_df = (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**options)
        .parquet(path)
    )
    return nullify_non_finite(stream_df.select(*TABLE_SCHEMAS[table_name].names))


def _can_stream(
    spark: SparkSession, source: str, table_name: str, batch_bytes: int
) -> bool:
    path = find_table_path(spark, source, table_name)
    if path is None or not is_columnar(spark, source, table_name):
        return False
    folder = VersionedFolder(spark, path)
    if folder.exists or folder.location.is_file():
        return False
    is_large = folder.location.total_bytes() > batch_bytes
    return is_large or _count_files(spark, path, table_name) >= REPLAY_BATCHES


def _count_files(spark: SparkSession, path: str, table_name: str) -> int:
    """Count the input files in the JVM to avoid transferring their names to Python."""
    return len(
        spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)._jdf.inputFiles()
    )
