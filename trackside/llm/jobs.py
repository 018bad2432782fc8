"""Jobs that run each operator with its production settings on a directory of corpus tables.

Jobs output results for every row, with digests in place of texts and token IDs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm import (
    exact_dedup,
    language_model,
    mixing,
    packing,
    quality,
    search,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from trackside.llm.corpus import doc_id, in_fold, read_corpus_table, text
from trackside.llm.examples import get_valid_labels
from trackside.llm.tokens import Vocabulary
from trackside.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUERY_SPACING = 50
N_NEIGHBOURS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# Balance the sources as evenly as possible without repeating more than a quarter of any source.
TARGET_ENTROPY = 1.0
MAX_EPOCHS = 1.25

# The holdout split for each model, as (fold, number of folds).
QUALITY_HOLDOUT = (0, 5)
TOXICITY_HOLDOUT = (1, 3)
LANGUAGE_MODEL_HOLDOUT = (0, 10)


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's quality `score` and two flags derived from it.

    `predicted` compares the score with a fixed threshold. `kept` uses the score quantile that
    matches the fraction of low-quality documents in the training labels.
    """
    docs = read_corpus_table(spark, source, "documents")
    labels = training_labels(spark, source, "quality", QUALITY_HOLDOUT)
    ranker = quality.fit_quality_ranker(
        docs, quality.build_preference_pairs(docs, labels)
    )
    scored = materialize(docs.select(doc_id(), ranker.score().alias("score")))
    low_quality_fraction = (
        get_valid_labels(labels).agg(F.avg(1 - F.col("label"))).first()[0] or 0.0
    )
    return quality.with_quantile_threshold(scored, low_quality_fraction).select(
        *_prediction_columns(QUALITY_HOLDOUT, QUALITY_THRESHOLD), "threshold", "kept"
    )


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's total and removed word counts and its deduplicated text's digest."""
    docs = read_corpus_table(spark, source, "documents")
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = read_corpus_table(spark, source, "documents")
    return exact_dedup.find_exact_duplicates(docs).drop("key")


def assign_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    metadata = read_corpus_table(spark, source, "documents").select(
        doc_id(),
        (F.octet_length(text()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text()).alias("text_crc32"),
        sharding.text_group_key().alias("digest"),
    )
    sharded = sharding.assign_shards(
        materialize(metadata), N_SHARDS, group="digest", size="size"
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID among its near duplicates."""
    groups = simhash.find_near_duplicates(read_corpus_table(spark, source, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's toxicity `score` and two flags derived from it.

    `predicted` compares the score with the default threshold. `rejected` uses the threshold
    calibrated for the document's language.
    """
    docs = read_corpus_table(spark, source, "documents")
    labels = training_labels(spark, source, "toxic", TOXICITY_HOLDOUT)
    score = toxicity.toxicity_score(toxicity.fit_toxicity_model(docs, labels))
    scored = materialize(docs.select(doc_id(), "lang", score.alias("score")))
    thresholds = toxicity.calibrate_thresholds(scored, labels)
    flagged = toxicity.with_toxicity_flags(scored, F.col("score"), thresholds)
    return flagged.select(
        *_prediction_columns(TOXICITY_HOLDOUT, toxicity.DEFAULT_THRESHOLD),
        "threshold",
        "rejected"
    )


def mix_sources(spark: SparkSession, source: str) -> DataFrame:
    """Build a training schedule matching the corpus word count, one row per document sample."""
    docs = read_corpus_table(spark, source, "documents")
    word_counts = materialize(
        docs.select(doc_id(), "source", mixing.word_count().alias("words"))
    )
    sampled = mixing.mix_sources(
        word_counts,
        target_entropy=TARGET_ENTROPY,
        max_epochs=MAX_EPOCHS,
        tokens="words",
    )
    return sampled.drop("words")


def score_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent model and its unigram base."""
    docs = read_corpus_table(spark, source, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def find_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = materialize(
        search.quantize(read_corpus_table(spark, source, "embeddings"))
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return search.top_inner_products(queries, vectors, N_NEIGHBOURS)


def pack_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into sequences and return each segment's position and token ID checksum."""
    segments = packing.pack_documents(
        read_corpus_table(spark, source, "documents"), vocabulary()
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "copy",
    )


def training_labels(
    spark: SparkSession, source: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    """Read `label_col` from the `labels` table as `label`, excluding held-out documents."""
    labels = read_corpus_table(spark, source, "labels").filter(~in_fold(*holdout))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the production tokenizer from `folder`, defaulting to $TOKENIZER_DIR."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID
    )


def _prediction_columns(holdout: tuple[int, int], threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [doc_id(), in_fold(*holdout).alias("held_out"), F.col("score"), predicted]
