"""Read tables from the railway database over JDBC, partitioned by ID range for parallelism."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.sources.schemas import TEXT

# Each partition opens a connection, so cap the partition count to avoid overloading the database.
MAX_CONNECTIONS = 64
_IDS_PER_CONNECTION = 250_000
_FETCH_SIZE = 10_000

_POSTGRES_PREFIXES = ("postgres://", "postgresql://")


def is_database(source: str) -> bool:
    """Return whether the source is a database URL rather than a directory."""
    return str(source).startswith(("jdbc:", *_POSTGRES_PREFIXES))


def connection_options(url: str) -> dict[str, str]:
    """Build Spark JDBC options from a JDBC URL or a `postgres://user:password@host/name` URL.

    Credentials in the latter are moved to separate options, which Spark redacts in plans and logs.
    """
    if not url.startswith(_POSTGRES_PREFIXES):
        return {"url": url}
    parts = urlsplit(url)
    sanitized_url = parts._replace(
        scheme="postgresql", netloc=parts.netloc.rpartition("@")[2]
    )
    credentials = {"user": parts.username, "password": parts.password}
    auth_options = {
        name: unquote(value) for name, value in credentials.items() if value
    }
    return {"url": f"jdbc:{sanitized_url.geturl()}", **auth_options}


def scan_options(
    table: str, schema: StructType, lower_bound: int, upper_bound: int
) -> dict[str, str]:
    """Build JDBC options to read the schema's columns, partitioned by the given ID bounds.

    Text columns are cast in the database, so times and numbers keep the database's formatting.
    """
    columns = ", ".join(
        (
            f"CAST({field.name} AS text) AS {field.name}"
            if field.dataType == TEXT
            else field.name
        )
        for field in schema
    )
    n_partitions = min(
        MAX_CONNECTIONS, (upper_bound - lower_bound) // _IDS_PER_CONNECTION + 1
    )
    return {
        "dbtable": f"(SELECT {columns} FROM {table}) AS {table}",
        "partitionColumn": schema.names[0],
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(n_partitions),
        "fetchsize": str(_FETCH_SIZE),
        "preferTimestampNTZ": "true",
    }


def read_database_table(
    spark: SparkSession, url: str, table: str, schema: StructType
) -> DataFrame:
    """Read a database table with the given schema. The JDBC driver must be on the classpath."""
    partition_column = schema.names[0]
    bounds_query = f"SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table}"
    bounds = read_jdbc(spark, url, query=bounds_query).first()
    df = read_jdbc(
        spark, url, **scan_options(table, schema, bounds[0] or 0, bounds[1] or 0)
    )
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def database_columns(spark: SparkSession, url: str, table: str) -> list[str]:
    """Return a table's column names, or an empty list if the table does not exist.

    The catalog lists tables regardless of read privileges, so a restricted table is not mistaken
    for a missing one.
    """
    columns_query = (
        "SELECT CAST(attname AS text) AS name FROM pg_attribute"
        f" WHERE attrelid = to_regclass('{table}') AND attnum > 0 AND NOT attisdropped"
    )
    return [row.name for row in read_jdbc(spark, url, query=columns_query).collect()]


def read_jdbc(spark: SparkSession, url: str, **options: str) -> DataFrame:
    return (
        spark.read.format("jdbc").options(**connection_options(url), **options).load()
    )
