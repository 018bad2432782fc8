"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory.
Every stage except the last returns rows from its input and preserves the input schema. Null and
empty texts are treated as regular documents, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from trackside.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from trackside.llm.corpus import read_corpus_table
from trackside.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    The model and thresholds are fitted on the labelled documents in `sf_dir`. Duplicate rows are
    kept or dropped together. Null languages and those with few labels use the default threshold.
    """
    labels = jobs.training_labels(spark, sf_dir, "toxic", jobs.TOXICITY_HOLDOUT)
    corpus = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    score = toxicity.toxicity_score(toxicity.fit_toxicity_model(corpus, labels))
    labelled = corpus.join(labels, "doc_id", "left_semi").withColumn("score", score)
    return toxicity.drop_toxic(
        docs, score, toxicity.calibrate_thresholds(labelled, labels)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest doc_id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash connected component, keeping one row with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the corpus by downsampling large sources and upsampling small ones."""
    return mixing.resample_sources(
        docs, target_entropy=jobs.TARGET_ENTROPY, max_epochs=jobs.MAX_EPOCHS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split and pack all rows, including duplicates, into sequences with the input's source mix."""
    return packing.pack_documents(docs, jobs.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
