"""Readers that load tables and files with their declared schemas.

A source is a database URL or a directory that stores each table as `<name>.parquet`, `<name>.csv`
or `<name>`. All readers replace NaN and infinite values with null.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackside.errors import StorageError
from trackside.functions.numbers import finite_or_null
from trackside.sources.csv_files import read_csv_header, read_csv
from trackside.sources.database import is_database, read_database_table
from trackside.sources.locations import Location
from trackside.sources.schemas import DOUBLE, TABLE_SCHEMAS, require_columns
from trackside.sources.versioned import VersionedTable


def find_table_path(spark: SparkSession, source: str, name: str) -> str | None:
    """Return the table's path, or None if it is missing or the source is a database."""
    if is_database(source):
        return None
    paths = (
        f"{str(source).rstrip('/')}/{name}{suffix}"
        for suffix in (".parquet", ".csv", "")
    )
    return next((path for path in paths if Location(spark, path).exists()), None)


def read_table(
    spark: SparkSession, source: str, name: str, where: Column | None = None
) -> DataFrame:
    """Read a source table by name. See `nullify_non_finite` for how `where` is applied."""
    if is_database(source):
        return nullify_non_finite(
            read_database_table(spark, source, name, TABLE_SCHEMAS[name]), where
        )
    path = find_table_path(spark, source, name)
    if path is None:
        raise StorageError(f"{source} has no table {name}")
    return read_file(spark, path, TABLE_SCHEMAS[name], where=where)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from one source, in the order given."""
    return [read_table(spark, source, name) for name in names]


def read_single_input(
    spark: SparkSession,
    source: str,
    name: str,
    optional_columns: Collection[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Read a job's only input: the named table, falling back to `source` as a file path."""
    if is_database(source):
        return read_table(spark, source, name, where)
    path = find_table_path(spark, source, name) or source
    return read_file(spark, path, TABLE_SCHEMAS[name], optional_columns, where)


def read_services_file(
    spark: SparkSession, source: str, where: Column | None = None
) -> DataFrame:
    """Read the denormalized services export used by analysts."""
    return read_single_input(spark, source, "service_export", where=where)


def read_file(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_columns: Collection[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Read the schema's columns from a CSV or Parquet file or directory, or a versioned table.

    Raises `MissingColumnsError` for missing columns that are not in `optional_columns`.
    """
    file_columns = get_file_columns(spark, path)
    require_columns(file_columns, set(schema.names) - set(optional_columns))
    read_schema = StructType(
        [column for column in schema if column.name in file_columns]
    )
    table = VersionedTable(spark, path)
    if table.exists:
        df = table.read().select(*read_schema.names)
    elif _contains_csv(table.location):
        df = read_csv(spark, [table.location.path], read_schema)
    else:
        df = (
            spark.read.schema(read_schema)
            .parquet(table.location.path)
            .select(*read_schema.names)
        )
    return nullify_non_finite(df, where)


def get_file_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names available to `read_file` at `path`."""
    table = VersionedTable(spark, path)
    if table.exists:
        return table.schema.names
    if not table.location.exists():
        raise StorageError(f"{path} does not exist")
    if _contains_csv(table.location):
        return read_csv_header(spark, [table.location.path])
    return spark.read.parquet(table.location.path).columns


def nullify_non_finite(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Replace NaN and infinite values with null in all double columns.

    The replacement blocks predicate pushdown on those columns, so `where` is applied both before
    it, to reach the scan, and after it. The predicate must not evaluate to true for null values.
    """
    cleaned_columns = {
        c.name: finite_or_null(c.name) for c in df.schema if c.dataType == DOUBLE
    }
    if where is None:
        return df.withColumns(cleaned_columns)
    return df.filter(where).withColumns(cleaned_columns).filter(where)


def is_columnar(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether a job's single input is Parquet, and therefore cheap to scan repeatedly."""
    if is_database(source):
        return False
    table = VersionedTable(spark, find_table_path(spark, source, name) or source)
    return table.file_format != "csv" and not _contains_csv(table.location)


def _contains_csv(location: Location) -> bool:
    if location.is_file():
        return location.path.lower().endswith((".csv", ".csv.gz"))
    return location.count("*.{csv,CSV,csv.gz}") > 0
