"""Document quality scoring with a Bradley-Terry model trained on preference pairs.

A document's strength (logit) is linear in its text features, and the log-odds that one document is
preferred to another is the difference of their strengths. Training therefore minimizes a logistic
loss on feature differences. The corpus is then filtered at a quantile of the scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.batches import from_blobs, run_offsets, slice_text_batches, to_blobs
from trackside.llm.corpus import text
from trackside.llm.examples import sample_labels, get_texts_by_id
from trackside.llm.optimizers import Adam, sigmoid
from trackside.llm.words import TokenizedTexts
from trackside.operators.quantiles import exact_quantiles
from trackside.sources.literals import literal_table

EXAMPLES_PER_CLASS = 4096
MAX_PAIRS = 32_768

_WORD_BUCKETS = 128
_MAX_WORD_LENGTH = 20
_L2_PENALTY = 0.01
_TRAINING_STEPS = 200


@dataclass(frozen=True)
class QualityRanker:
    """Feature weights and `par`, the logit threshold that best separates winners from losers."""

    weights: np.ndarray
    par: float

    def score(self) -> Column:
        """Return the probability that `text` is preferred to a document whose logit is `par`.

        Null text is treated as empty.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            logits = [
                (extract_text_features(s["text"]) * self.weights).sum(axis=1)
                for s in slices
            ]
            return pa.array(sigmoid(np.concatenate([[], *logits]) - self.par))

        return F.arrow_udf(score_texts, "double")(text())


def build_preference_pairs(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = EXAMPLES_PER_CLASS,
    pairs_per_doc: int = 8,
) -> DataFrame:
    """Build (`winner`, `loser`) id pairs, where the winner has `label` 1 and the loser has 0.

    Pairs come from a random sample of at most `per_class` documents per label, and each sampled
    document appears in at least `pairs_per_doc` pairs. Null and conflicting labels are ignored.
    """
    sampled = sample_labels(docs, labels, per_class)
    losers, winners = (
        [id_ for id_, label in sampled if label == target] for target in (0, 1)
    )
    n_pairs = (
        pairs_per_doc * max(len(winners), len(losers)) if winners and losers else 0
    )
    rng = np.random.default_rng(0)
    id_columns = (
        rng.permutation(np.resize(ids, n_pairs)).tolist() for ids in (winners, losers)
    )
    return literal_table(docs.sparkSession, zip(*id_columns), "winner long, loser long")


def fit_quality_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Fit a ranker on a random sample of at most `max_pairs` (`winner`, `loser`) id pairs.

    Pairs with a null or unknown id are ignored, and duplicate pairs count each time. With no pairs,
    every text scores 0.5. Only the sample's fixed-width features are collected to the driver.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = pairs.orderBy(F.xxhash64("winner", "loser")).head(max_pairs)
    featurized = (
        get_texts_by_id(docs, {id_ for pair in pairs for id_ in pair})
        .mapInArrow(_featurize_batches, "doc_id long, features binary")
        .toArrow()
        .sort_by("doc_id")
    )
    row_by_id = {id_: row for row, id_ in enumerate(featurized["doc_id"].to_pylist())}
    pairs = [
        (row_by_id[a], row_by_id[b])
        for a, b in pairs
        if a in row_by_id and b in row_by_id
    ]
    if not pairs:
        return QualityRanker(np.zeros(1), 0.0)
    features = from_blobs(featurized["features"], np.float32)[0].reshape(
        len(featurized), -1
    )
    return _fit_bradley_terry(features, *np.transpose(pairs))


def with_quantile_threshold(scored: DataFrame, drop_fraction: float) -> DataFrame:
    """Add `threshold`, the exact `drop_fraction` quantile of `score`, and a `kept` flag.

    `kept` is true for scores at or above the threshold and false for null scores. `scored` is read
    several times, so it should be materialized first.
    """
    cutoff = (
        exact_quantiles(scored.select("score"), [], ["score"], [drop_fraction])
        .first()
        .score[0]
    )
    threshold = F.lit(cutoff).cast("double")
    meets_threshold = F.coalesce(F.col("score") >= threshold, F.lit(False))
    return scored.withColumns({"threshold": threshold, "kept": meets_threshold})


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    Features are histograms of bytes, word lengths and hashed words, followed by measures of lexical
    diversity, repetition and length.
    """
    words, n_texts = TokenizedTexts(texts), len(texts)
    text_bytes, offsets = from_blobs(texts, np.uint8)
    hashes = (words.hashes() >> np.uint64(32)).view(np.int64)
    text_idx = words.text_numbers

    def sqrt_histogram(
        row_idx: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(row_idx * n_bins + bins, minlength=n_texts * n_bins)
        counts = counts.reshape(n_texts, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    text_word_keys = (text_idx << 32) | hashes
    sorted_keys = np.sort(text_word_keys)
    n_distinct = np.bincount(
        sorted_keys[run_offsets(sorted_keys)[:-1]] >> 32, minlength=n_texts
    )
    n_words = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            sqrt_histogram(
                np.repeat(np.arange(n_texts), np.diff(offsets)), text_bytes, 256
            ),
            sqrt_histogram(
                text_idx,
                np.minimum(words.lengths, _MAX_WORD_LENGTH) - 1,
                _MAX_WORD_LENGTH,
            ),
            sqrt_histogram(text_idx, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
            n_distinct / n_words,
            words.sums(np.diff(text_word_keys, prepend=-1) == 0) / n_words,
            np.log(n_words) / 10,
            1 / np.sqrt(n_words),
        ]
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features = extract_text_features(batch["text"]).astype(np.float32)
        blobs = to_blobs(features, np.arange(len(batch) + 1) * features.shape[1])
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": blobs})


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> QualityRanker:
    # The added constant keeps standardization from amplifying features with near-zero variance.
    means = features.mean(axis=0)
    scales = features.std(axis=0) + 0.05
    standardized = (features - means) / scales
    weights = np.zeros(features.shape[1], np.float32)
    optimizer = Adam([weights], learning_rate=0.02)
    for _ in range(_TRAINING_STEPS):
        logits = standardized @ weights
        pair_errors = sigmoid(logits[losers] - logits[winners]) / len(winners)
        d_logits = np.bincount(losers, pair_errors, len(standardized))
        d_logits -= np.bincount(winners, pair_errors, len(standardized))
        optimizer.step(
            [d_logits.astype(np.float32) @ standardized + _L2_PENALTY * weights]
        )

    weights = weights.astype(float) / scales
    logits = features @ weights
    # Bisect for the threshold at which expected false negatives equal expected false positives.
    low, high = logits.min(), logits.max()
    for _ in range(50):
        threshold = (low + high) / 2
        too_low = (
            sigmoid(threshold - logits[winners]).sum()
            < sigmoid(logits[losers] - threshold).sum()
        )
        low, high = (threshold, high) if too_low else (low, threshold)
    return QualityRanker(weights, float(threshold))
