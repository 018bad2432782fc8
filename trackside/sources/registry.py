"""Model registry table, written by training jobs and read by scoring jobs."""

import hashlib
import logging
import re
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trackside.errors import StorageError
from trackside.sources.database import (
    database_columns,
    is_database,
    read_database_table,
)
from trackside.sources.literals import literal_table
from trackside.sources.locations import Location
from trackside.sources.schemas import (
    MODEL_METADATA_SCHEMA,
    REGISTRY_SCHEMA,
    require_columns,
)
from trackside.sources.tables import get_file_columns, find_table_path, read_file
from trackside.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_TABLE = "model_artifact"


@dataclass(frozen=True)
class Registration:
    """A model to register. `metrics` is JSON, and `artifact` is the serialized scoring model."""

    model_name: str
    library_version: str
    trained_on_import_date: datetime | None
    n_rows_train: int
    metrics: str
    artifact: bytes

    @property
    def fingerprint(self) -> str:
        *metadata, artifact = astuple(self)
        return hashlib.sha256(repr(metadata).encode() + artifact).hexdigest()


class ModelRegistry:
    """A registry backed by a versioned table, read from the snapshot taken when it was opened."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = VersionedTable(spark, path, REGISTRY_SCHEMA, key="id_model")

    @property
    def exists(self) -> bool:
        return self._table.exists

    def models(self) -> DataFrame:
        """Return one row per model, or an empty DataFrame if the registry does not exist yet."""
        return self._table.read()

    def create_if_absent(self, models_df: DataFrame) -> None:
        """Initialize the registry with the given models, unless it already exists."""
        if not self.exists:
            self._table.replace(models_df)

    def register(self, entry: Registration) -> int:
        """Atomically register a model as the only active one and return its ID.

        Retrying the latest registration is idempotent: a job interrupted before it saw the commit
        result gets the same ID without adding a duplicate.
        """
        if self._table.notes.get("fingerprint") == entry.fingerprint:
            return self._table.notes["id_model"]
        models_df = self.models()
        id_model = (models_df.agg(F.max("id_model")).first()[0] or 0) + 1
        new_row = (
            id_model,
            datetime.now(UTC),
            entry.model_name,
            entry.library_version,
            entry.trained_on_import_date,
            entry.n_rows_train,
            entry.metrics,
            entry.artifact,
            True,
        )
        deactivated_df = models_df.filter("is_active").withColumn(
            "is_active", F.lit(False)
        )
        changes_df = deactivated_df.unionByName(
            literal_table(self._spark, [new_row], REGISTRY_SCHEMA)
        )
        self._table.upsert(changes_df, fingerprint=entry.fingerprint, id_model=id_model)
        log.info("Registered %s as model %d", entry.model_name, id_model)
        return id_model


def read_models(spark: SparkSession, source: str) -> DataFrame:
    """Read the `model_artifact` table from a source, or the registry located at `source`.

    A missing registry yields an empty DataFrame. Models read from a database have null artifacts,
    because other software wrote those in its own format.
    """
    if is_database(source):
        metadata_df = _read_model_table(spark, source, MODEL_METADATA_SCHEMA)
        return metadata_df.withColumn("artifact", F.lit(None).cast("binary")).select(
            *REGISTRY_SCHEMA.names
        )
    return _read_model_table(spark, source, REGISTRY_SCHEMA)


def read_database_registry(spark: SparkSession, source: str) -> DataFrame:
    """Read registered model metadata from a database or a directory of tables.

    Artifacts are never fetched. A missing registry yields an empty DataFrame, but an unreachable
    source raises. The version column may have any name ending in `_version`, if only one matches.
    """
    if not is_database(source) and not Location(spark, source).exists():
        raise StorageError(f"{source} does not exist")
    return _read_model_table(spark, source, MODEL_METADATA_SCHEMA)


def reported_row_count() -> Column:
    """Cast `n_rows_train` to the 32-bit integer used in reports, or null on overflow."""
    return F.col("n_rows_train").try_cast("int").alias("n_rows_train")


def _read_model_table(
    spark: SparkSession, source: str, wanted: StructType
) -> DataFrame:
    if is_database(source):
        if not (source_columns := database_columns(spark, source, _TABLE)):
            return literal_table(spark, [], wanted)
        df = read_database_table(
            spark, source, _TABLE, _resolve_source_schema(wanted, source_columns)
        )
    elif path := find_table_path(spark, source, _TABLE):
        df = read_file(
            spark, path, _resolve_source_schema(wanted, get_file_columns(spark, path))
        )
    else:
        df = ModelRegistry(spark, source).models().select(*wanted.names)
    return df.toDF(*wanted.names)


def _resolve_source_schema(wanted: StructType, source_columns: list[str]) -> StructType:
    """Return the schema with the source's version column name. Raise if a column is missing."""
    version_columns = [
        name for name in source_columns if re.fullmatch(r"\w*_version", name)
    ]
    column_mapping = (
        {"library_version": version_columns[0]} if len(version_columns) == 1 else {}
    )
    source_schema = StructType(
        [StructField(column_mapping.get(c.name, c.name), c.dataType) for c in wanted]
    )
    require_columns(source_columns, source_schema.names)
    return source_schema
