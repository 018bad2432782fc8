"""Export the current version of a stored table as plain CSV for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from trackside.errors import StorageError
from trackside.plans.feature_file import add_labels, prepare_clustering_features
from trackside.sources.csv_files import publish_csv, read_csv
from trackside.sources.scratch import new_run_dir
from trackside.sources.versioned import VersionedTable


def publish_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish a stored feature or prediction table as plain CSV, and read it back.

    If `output` ends in `.csv`, a single task writes one file. Otherwise, the output is a flat
    directory of CSV files, which scales to any table size.
    """
    table = VersionedTable(spark, source)
    if not table.schema.names:
        raise StorageError(f"no table has been stored at {source}")
    publish_csv(table.read(), output, single_file=str(output).lower().endswith(".csv"))
    return read_csv(spark, [str(output)], table.schema)


def publish_plain_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Prepare the feature file in `store` and publish it, then add labels and republish it."""
    store = store or new_run_dir(spark, "feature-file")
    output = output or f"{new_run_dir(spark, 'publication')}/features"
    prepare_clustering_features(spark, source, store)
    publish_table(spark, store, output)
    add_labels(spark, store)
    return publish_table(spark, store, output)
