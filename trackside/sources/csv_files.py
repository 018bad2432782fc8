"""Read and write UTF-8 CSV with a header, in a dialect compatible with spreadsheets and pandas."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trackside.errors import StorageError
from trackside.sources.locations import Location
from trackside.sources.schemas import DOUBLE, INT, TEXT, require_columns

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
_RECORDS_PER_FILE = 1_000_000

# Unicode noncharacters, used as the reader's `nullValue` so that `""` is not parsed as null.
_SENTINEL = "﷐﷑"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(path)


def publish_csv(df: DataFrame, path: str, *, single_file: bool) -> None:
    """Replace `path` with a single CSV file or a flat directory of CSV files.

    Output is staged and then renamed, so `path` never holds partial or mixed results. Any previous
    output is archived in the hidden sibling directory `.<name>.versions`.
    """
    target = Location(df.sparkSession, path)
    if target.count("*") > target.count("{*.csv,_SUCCESS,.*}"):
        raise StorageError(f"{path} holds other things than CSV files")
    versions_dir = target.beside("versions")
    version_id = uuid4().hex
    staging = versions_dir / f"new-{version_id}"
    writer = (df.repartition(1) if single_file else df).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=0 if single_file else _RECORDS_PER_FILE
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).csv(
        staging.path
    )
    if single_file:
        [staging] = staging.matching("*.csv")
    if target.exists():
        target.move_to(versions_dir / f"earlier-{version_id}")
    staging.move_to(target)


def read_csv_header(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(list(paths)).columns


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    *,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read the schema's columns by name, ignoring column order and extra columns.

    A missing column raises immediately, and a type mismatch fails the read. Empty fields are null;
    with `keep_empty_text`, a quoted empty field is an empty string, matching `write_csv`.
    """
    header = read_csv_header(spark, paths)
    require_columns(header, schema.names)

    # Read integers as doubles, since tools without nullable integers write a flag as 1.0.
    read_types = {
        field.name: DOUBLE if field.dataType == INT else field.dataType
        for field in schema
    }
    file_schema = StructType(
        [StructField(name, read_types.get(name, TEXT)) for name in header]
    )
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
        list(paths),
        file_schema,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=_SENTINEL if keep_empty_text else "",
    )
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
