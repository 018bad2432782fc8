"""Corpus table helpers and the key used to join results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` Parquet table from the `source` directory."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Build a non-null `key` that sorts by ID. Its `draw` hash separates texts sharing an ID."""
    return F.struct(
        F.coalesce(doc_id(), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(doc_id(), text()).alias("draw"),
    ).alias("key")


def as_doc_id(key_id: Column) -> Column:
    """Convert a key's `id` back to a nullable `doc_id`."""
    return F.nullif(key_id, F.lit(_MAX_ID))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False for null IDs."""
    return (F.crc32(doc_id().cast("string")) % n_folds).eqNullSafe(fold)


def nest_columns(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with `working_cols`."""
    return df.select(F.struct("*").alias("box"), *working_cols)


def unnest_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the nested input columns, followed by the working columns in `added_cols`."""
    input_cols = [
        name
        for name in df.schema["box"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("box")[name].alias(name) for name in input_cols), *added_cols
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `key` in `keys`, shuffling the texts only once."""
    # Only an inner join on top-level columns produces a partitioning that the window can reuse.
    keyed = nest_columns(docs, document_key()).select("box", "key.*")
    matched = keyed.join(keys.select("key.*").distinct(), ["id", "draw"])
    row_number = F.row_number().over(Window.partitionBy("id", "draw").orderBy("id"))
    return unnest_columns(matched.withColumn("turn", row_number).filter("turn = 1"))
