"""Sample a bounded set of labelled documents for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.hashes import hash_to_fraction
from trackside.llm.corpus import doc_id, text
from trackside.sources.literals import literal_table
from trackside.sources.scratch import checkpoint


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping null, invalid and conflicting labels."""
    return (
        labels.filter(F.col("label").cast("double").isin(0, 1) & doc_id().isNotNull())
        .groupBy(doc_id())
        .agg(F.avg(F.col("label").cast("int")).alias("mean"))
        .filter("mean in (0, 1)")
        .select("doc_id", F.col("mean").cast("int").alias("label"))
    )


def sample_labels(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> list[tuple[int, int]]:
    """Sample up to `per_class` (doc_id, label) pairs per class by hash, from the IDs in `docs`."""
    matched = get_valid_labels(labels).join(docs.select(doc_id()).distinct(), "doc_id")
    matched = checkpoint(matched.withColumn("lot", F.xxhash64("doc_id")))
    samples = []
    for label, class_size in matched.groupBy("label").count().collect():
        # Prefilter by hash to sort only about twice the sample size, regardless of the label count.
        is_candidate = hash_to_fraction("lot") <= (2 * per_class + 100) / class_size
        samples += (
            matched.filter((F.col("label") == label) & is_candidate)
            .orderBy("lot")
            .head(per_class)
        )
    return [(row.doc_id, row.label) for row in sorted(samples, key=lambda row: row.lot)]


def get_texts_by_id(docs: DataFrame, ids: set[int]) -> DataFrame:
    """Return one `text` per ID for a bounded set of IDs. Of several, keep the one sorting first."""
    ids_df = literal_table(docs.sparkSession, zip(ids), "doc_id long")
    matched = docs.select(doc_id(), text()).join(
        F.broadcast(ids_df), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return matched.withColumn("turn", row_number).filter("turn = 1").drop("turn")
