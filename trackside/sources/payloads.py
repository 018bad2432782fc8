"""Parse and validate scoring payloads: CSV or JSON files with records of the six features.

Each file is accepted or rejected as a whole, and an invalid file never blocks the others. Spark's
CSV and JSON readers cannot validate per file, so each file is loaded as a single value and then
parsed, validated and cast with built-in functions.
"""

from functools import reduce
from itertools import islice
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from trackside.errors import StorageError
from trackside.functions.literals import string_array_literal
from trackside.functions.numbers import decimal_number
from trackside.operators.redeliveries import deduplicate_by_key
from trackside.sources.literals import literal_table
from trackside.sources.locations import Location
from trackside.sources.tables import find_table_path, read_table

STATUS_OK = "ok"

_SCHEME_AND_HOST_PATTERN = r"^[^/:]+:(//[^/]*)?"

# A field is quoted only if it starts with a quote. Possessive quantifiers prevent a stack overflow
# on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,\r\n]*+'
_CSV_FILE_PATTERN = rf"\A(?:{_FIELD_PATTERN}[,\r\n])*+\z"
_CSV_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)[\r\n]"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Appended to JSON to detect trailing content, which Spark ignores after the first complete value.
_EOF_MARKER = "end of file"


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read the `payload_file` table under `source`, falling back to the raw files at that path.

    Files that are empty or not valid UTF-8 have null content.
    """
    if find_table_path(spark, source, "payload_file"):
        return read_table(spark, source, "payload_file")
    if not Location(spark, source).exists():
        raise StorageError(f"{source} does not exist")
    files_df = spark.read.format("binaryFile").load(str(source))
    all_files_df = files_df.unionByName(
        _find_empty_files(files_df), allowMissingColumns=True
    )
    return all_files_df.withColumn(
        "path", F.regexp_replace("path", _SCHEME_AND_HOST_PATTERN, "")
    ).select(
        F.xxhash64("path").alias("id_file"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, `missing` features and, if `ok`, its `records`.

    The first matching status applies: `bad_type` (neither .csv nor .json), `unreadable`,
    `missing_columns`, `bad_value` (a numeric feature that is neither empty nor a number) or `ok`.
    """
    content = F.col("content")
    file_name = F.lower("file_name")
    is_csv = file_name.endswith(".csv")
    is_json = file_name.endswith(".json")
    deduplicated_df = deduplicate_by_key(
        files_df.select("id_file", "file_name", "content"), "id_file"
    )
    parsed_df = _with_parsed_json(
        _with_parsed_csv(deduplicated_df, F.when(is_csv, content)),
        F.when(is_json, content),
    )
    parsed_df = parsed_df.withColumn("file", F.coalesce("csv", "json"))

    def has_bad_value(record: Column) -> Column:
        values = (record[name] for name in NUMERIC_FEATURES)
        return reduce(
            or_, ((F.trim(v) != "") & decimal_number(v).isNull() for v in values)
        )

    missing_columns = F.array_except(string_array_literal(FEATURES), "file.columns")
    status = (
        F.when(~is_csv & ~is_json, "bad_type")
        .when(F.isnull("file") | ~content.rlike(r"(?U)\S"), "unreadable")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .when(F.exists("file.records", has_bad_value), "bad_value")
        .otherwise(STATUS_OK)
    )
    return parsed_df.withColumn("status", status).select(
        "id_file",
        "file_name",
        "status",
        F.when(
            F.col("status") == "missing_columns", F.array_join(missing_columns, ",")
        ).alias("missing"),
        F.when(F.col("status") == STATUS_OK, F.col("file.records")).alias("records"),
    )


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Explode the accepted files into typed records, numbered from 1 within each file."""
    records_df = validated_df.select(
        "id_file", "file_name", F.posexplode("records").alias("at", "record")
    )
    record = F.col("record")
    return records_df.select(
        "id_file",
        "file_name",
        (F.col("at") + 1).alias("record_no"),
        *(record[name].try_cast("double").alias(name) for name in NUMERIC_FEATURES),
        *(
            F.nullif(record[name], F.lit("")).alias(name)
            for name in CATEGORICAL_FEATURES
        ),
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the rejection reason."""
    return validated_df.filter(F.col("status") != STATUS_OK).select(
        "id_file", "file_name", "status", "missing"
    )


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but returns no rows for, so they can be rejected.

    The listing stays in the JVM and is iterated only if some files are missing from the scan.
    """
    spark = files_df.sparkSession
    input_files = files_df._jdf.inputFiles()
    empty_paths = (
        path
        for path in map(unquote, input_files)
        if Location(spark, path).total_bytes() == 0
    )
    return literal_table(
        spark,
        zip(islice(empty_paths, len(input_files) - files_df.count())),
        "path string",
    )


def _parsed_file_struct(columns: Column, records: Column) -> Column:
    return F.struct(columns.alias("columns"), records.alias("records"))


def _with_parsed_csv(files_df: DataFrame, content: Column) -> DataFrame:
    """Add a `csv` struct of the header and each record's features as strings; null if malformed."""

    def unquote_field(field: Column) -> Column:
        stripped = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
        unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    def split_fields(line: Column) -> Column:
        raw_fields = F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
        )
        has_quotes = line.contains('"')
        return F.when(has_quotes, F.transform(raw_fields, unquote_field)).otherwise(
            F.split(line, ",")
        )

    def extract_features(fields: Column) -> Column:
        return F.struct(
            *(
                F.get(fields, F.col("places")[i]).alias(name)
                for i, name in enumerate(FEATURES)
            )
        )

    text = F.concat(
        F.regexp_replace(content, "\\A\N{BYTE ORDER MARK}", ""), F.lit("\n")
    )
    lines = F.array_remove(F.regexp_extract_all("text", F.lit(_CSV_RECORD_PATTERN)), "")
    header = F.get("lines", 0)
    body = F.slice("lines", 2, F.size("lines"))
    feature_indices = F.array(
        *((F.array_position(header, name) - 1).cast("int") for name in FEATURES)
    )
    has_no_extra_fields = F.forall(
        "lines", lambda fields: F.size(fields) <= F.size(header)
    )
    return (
        files_df.withColumn("text", text)
        .withColumn(
            "lines",
            F.when(
                F.col("text").rlike(_CSV_FILE_PATTERN), F.transform(lines, split_fields)
            ),
        )
        .withColumn("places", feature_indices)
        .withColumn(
            "csv",
            F.when(
                has_no_extra_fields,
                _parsed_file_struct(header, F.transform(body, extract_features)),
            ),
        )
    )


def _with_parsed_json(files_df: DataFrame, content: Column) -> DataFrame:
    """Add a `json` struct of all keys and each object's features as strings; null if malformed."""

    def extract_features(record: Column) -> Column:
        return F.struct(*(record[name].alias(name) for name in FEATURES))

    content_with_marker = F.concat(F.lit("["), content, F.lit(f',"{_EOF_MARKER}"]'))
    trailing_values = F.slice(
        F.from_json(content_with_marker, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    json_array = F.when(content.rlike(r"\A\s*\["), content).otherwise(
        F.concat(F.lit("["), content, F.lit("]"))
    )
    objects = F.from_json(
        json_array, "array<map<string, string>>", _STRICT_JSON_OPTIONS
    )
    keys = F.flatten(F.transform("objects", F.map_keys))
    parsed = _parsed_file_struct(keys, F.transform("objects", extract_features))
    return files_df.withColumn(
        "objects",
        F.when(trailing_values == string_array_literal([_EOF_MARKER]), objects),
    ).withColumn("json", F.when(F.forall("objects", F.isnotnull), parsed))
