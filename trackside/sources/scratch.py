"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

What is stored there outlives any executor, so a job never has to go back beyond it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trackside.errors import StorageError
from trackside.sources.locations import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, fall back to a temporary directory in the warehouse that lasts until the
    application ends. The warehouse must then be accessible to every executor.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or current_dir
    if checkpoint_dir is None:
        warehouse = Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
        if warehouse.is_local and not sc._jsc.isLocal():
            raise StorageError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = _create_temp_dir(spark, warehouse.path)
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique default output path for a job run."""
    return f"{get_checkpoint_dir(spark)}/{job_name}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for aggregates read in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so later scans can prune columns and partitions."""
    return _materialize_parquet(rows, temporary_path(rows.sparkSession), *partition_by)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame as Parquet and delete the files when the context exits."""
    spark = rows.sparkSession
    parent = Location(spark, _create_temp_dir(spark, get_checkpoint_dir(spark)))
    with parent.working_folder() as temp_dir:
        yield _materialize_parquet(rows, f"{temp_dir.path}/rows")


def temporary_path(spark: SparkSession) -> str:
    """Return a unique temporary path on shared storage, valid until the application ends."""
    return f"{_create_temp_dir(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"


def _materialize_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _create_temp_dir(spark: SparkSession, parent: str) -> str:
    return Location(spark, parent).new_temporary_folder("scratch").path
