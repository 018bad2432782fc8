"""Document scoring with a GRU language model and a unigram baseline.

A text is tokenized into ASCII-lowercased words followed by one end token. The network predicts each
token's symbol: frequent words have dedicated symbols, and the rest are hashed by suffix into shared
ones. P(word | symbol) comes from smoothed counts, so token probabilities are properly normalized.

Both the counts and the network are fitted on every training document. Training uses parameter
averaging: in each round, all partitions start from the same network, train on a subset of their
documents, and the results are averaged. The vocabulary stays a DataFrame: only the most frequent
words are shipped to the tasks, and the rest, none of which can be a hot key, are looked up by a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.batches import sizes_to_offsets, slice_text_batches
from trackside.llm.corpus import doc_id, text
from trackside.llm.optimizers import Adam
from trackside.llm.recurrent import END_TOKEN, Network, log_probabilities, train_epoch
from trackside.llm.words import TokenizedTexts, mix64
from trackside.sources.scratch import materialize

SMOOTHING = 0.1
N_HIDDEN = 16
N_ROUNDS = 4
FREQUENT_WORDS = 1 << 18

_N_CLASSES, _N_MEMBERS = 32, 32
_N_SYMBOLS = _N_CLASSES * _N_MEMBERS
_N_DEDICATED_SYMBOLS = _N_SYMBOLS // 2
_SUFFIX_BYTES = 2
_LEARNING_RATE = 0.02

# Longer words are never shipped to the tasks, which bounds the size of the frequent-word table.
_MAX_FREQUENT_WORD_LENGTH = 64
# The network needs many documents per batch for good throughput.
_STREAM_BYTES = 4 << 20


class SymbolEncoder:
    """Maps the most frequent words to dedicated symbols and all others to shared suffix symbols."""

    _SLOT_SHIFT = np.uint64(48)

    def __init__(self, top_words: pa.Array):
        hashes = TokenizedTexts(top_words[: _N_DEDICATED_SYMBOLS - 1]).hashes()
        # On a hash slot collision, keep the more frequent word.
        slots, ranks = np.unique(hashes >> self._SLOT_SHIFT, return_index=True)
        self._hashes = np.zeros(1 << 16, np.uint64)
        self._symbols = np.full(1 << 16, _N_DEDICATED_SYMBOLS, np.int16)
        self._hashes[slots], self._symbols[slots] = hashes[ranks], END_TOKEN + 1 + ranks

    def symbols(self, words: TokenizedTexts) -> np.ndarray:
        hashes = words.hashes()
        slots = (hashes >> self._SLOT_SHIFT).view(np.int64)
        suffix_hashes = mix64(words.suffixes(_SUFFIX_BYTES)).astype(np.int16)
        suffix_symbols = _N_DEDICATED_SYMBOLS + suffix_hashes % (
            _N_SYMBOLS - _N_DEDICATED_SYMBOLS
        )
        return np.where(
            self._hashes[slots] == hashes, self._symbols[slots], suffix_symbols
        )

    def stream(self, words: TokenizedTexts) -> np.ndarray:
        """Encode all texts as one symbol stream, with an end token after each text."""
        return np.insert(self.symbols(words), words.bounds[1:], END_TOKEN)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model and its corpus statistics.

    `vocabulary` holds each training `word` and its count `n`; `masses` holds the smoothed counts
    summed by symbol.
    """

    vocabulary: DataFrame
    frequent: pa.Table
    n_documents: int
    n_tokens: int
    n_distinct: int
    alphabet: SymbolEncoder
    masses: np.ndarray
    network: Network


def train_language_model(
    docs: DataFrame,
    n_hidden: int = N_HIDDEN,
    n_rounds: int = N_ROUNDS,
    frequent_words: int = FREQUENT_WORDS,
) -> LanguageModel:
    """Count tokens and train the network for one epoch over all documents.

    A null or empty text yields only the end token, and duplicate rows count each time. With no
    documents, every token is out of vocabulary. The network depends on how `docs` is partitioned;
    the counts do not. `frequent_words` caps the lookup table shipped to each task and only affects
    performance.
    """
    texts = docs.select(doc_id(), text())
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, n long"
    )
    vocabulary = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    short_words = vocabulary.filter(F.length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    top_words = (
        short_words.orderBy(F.desc("n"), "word").limit(_N_DEDICATED_SYMBOLS).toArrow()
    )
    encoder = SymbolEncoder(top_words["word"])
    n_documents = docs.count()
    token_counts, distinct_counts = _symbol_totals(vocabulary, encoder)
    token_counts[END_TOKEN], distinct_counts[END_TOKEN] = n_documents, n_documents > 0
    # Reserve one extra pseudocount per symbol for out-of-vocabulary words.
    masses = token_counts + SMOOTHING * (distinct_counts + 1)

    network = Network.from_frequencies(masses.reshape(_N_CLASSES, _N_MEMBERS), n_hidden)
    for round_idx in range(n_rounds):
        shard = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n_rounds)) == round_idx)
        learning_rate = _LEARNING_RATE * (1 - round_idx / n_rounds)
        network = _train_round(shard.select("text"), encoder, network, learning_rate)
    totals = n_documents, int(token_counts.sum()), int(distinct_counts.sum())
    frequent_vocab = _most_frequent_words(short_words, frequent_words)
    return LanguageModel(vocabulary, frequent_vocab, *totals, encoder, masses, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each text, with one output row per row of `docs`.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (smoothed unigram
    baseline) and `score` (full model). A null or empty text yields only the end token.
    """
    scorer = _Scorer(
        model.frequent, model.n_documents, model.alphabet, model.masses, model.network
    )
    partial_scores = materialize(
        docs.select(doc_id(), text())
        .mapInArrow(scorer.score, _Scorer.SCHEMA)
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_word_scores = (
        partial_scores.select("row", F.explode("rare_words").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(_log_gain(F.col("n"))).alias("rare_gain"),
        )
    )
    log_counts = (
        F.col("n_tokens") * math.log10(SMOOTHING) + F.col("gain") + F.col("rare_gain")
    )
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return (
        partial_scores.join(rare_word_scores, "row", "left")
        .fillna(0, ["rare_known", "rare_gain"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("rare_known")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_factor")).alias("score"),
        )
    )


def _log_gain(count: Column) -> Column:
    """Return the log10 ratio of a word's smoothed count to that of an out-of-vocabulary word."""
    return F.log10(1 + count / SMOOTHING)


def _tokenize(batch: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(batch["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _STREAM_BYTES):
        encoded = _tokenize(batch).as_array().dictionary_encode()
        counts = np.bincount(encoded.indices.to_numpy())
        yield pa.record_batch({"word": encoded.dictionary, "n": counts})


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect all words above the lowest count threshold that leaves at most `limit` of them.

    The threshold comes from a histogram of counts, which avoids sorting the vocabulary.
    """
    histogram = (
        vocabulary.groupBy("n").count().orderBy(F.desc("n")).limit(limit + 1).toArrow()
    )
    over_limit = histogram.filter(np.cumsum(histogram["count"].to_numpy()) > limit)
    return vocabulary.filter(
        F.col("n") > (pc.max(over_limit["n"]).as_py() or 0)
    ).toArrow()


def _symbol_totals(vocabulary: DataFrame, encoder: SymbolEncoder) -> np.ndarray:
    """Count the training tokens and distinct words for each symbol."""

    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(encoder.symbols(TokenizedTexts(words)))

    by_symbol = vocabulary.groupBy(F.arrow_udf(encode_words, "short")("word"))
    totals = np.zeros((2, _N_SYMBOLS), np.int64)
    for symbol, *counts in by_symbol.agg(F.sum("n"), F.count("*")).collect():
        totals[:, symbol] = counts
    return totals


def _train_round(
    texts: DataFrame, encoder: SymbolEncoder, network: Network, learning_rate: float
) -> Network:
    """Train a copy of the network per partition and average them, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = network.with_values(network.flattened())
        optimizer = Adam(replica, learning_rate)
        n_tokens = 0
        for batch in slice_text_batches(batches, _STREAM_BYTES):
            stream = encoder.stream(_tokenize(batch))
            train_epoch(replica, optimizer, stream)
            n_tokens += len(stream)
        if n_tokens:
            yield pa.record_batch(
                {"values": [replica.flattened()], "weight": [float(n_tokens)]}
            )

    means = (
        texts.mapInArrow(train_partition, "values array<float>, weight double")
        .select(F.posexplode("values").alias("index", "value"), "weight")
        .groupBy("index")
        .agg(F.expr("sum(value * weight) / sum(weight) as mean"))
        .toArrow()
    )
    return (
        network.with_values(means.sort_by("index")["mean"].to_numpy())
        if means
        else network
    )


@dataclass(frozen=True)
class _Scorer:
    """Computes the map-side part of each document's score, before the vocabulary join.

    A token's probability is its smoothed count times a factor: its symbol's probability divided by
    the symbol's mass. `gain` covers the end token and the frequent words.
    """

    frequent: pa.Table
    n_documents: int
    alphabet: SymbolEncoder
    masses: np.ndarray
    network: Network

    SCHEMA = """
        doc_id long, n_tokens long, n_known long, gain double, log_factor double,
        rare_words array<binary>
    """

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last entry (index -1) is a sentinel for words missing from the frequent-word table.
        gains = np.log10(1 + np.append(self.frequent["n"].to_numpy(), 0) / SMOOTHING)
        end_gain = math.log10(1 + self.n_documents / SMOOTHING)
        log_masses = np.log(self.masses)
        for batch in slice_text_batches(batches, _STREAM_BYTES):
            words = _tokenize(batch)
            flat_words = words.as_array()
            vocab_idx = (
                pc.index_in(flat_words, self.frequent["word"]).fill_null(-1).to_numpy()
            )
            rare_idx = np.flatnonzero(vocab_idx < 0)
            rare_offsets = np.searchsorted(rare_idx, words.bounds)
            stream = self.alphabet.stream(words)
            log_factors = log_probabilities(self.network, stream) - log_masses[stream]
            log_factors = np.add.reduceat(
                log_factors, sizes_to_offsets(words.counts + 1)[:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts + 1,
                    "n_known": words.counts
                    - np.diff(rare_offsets)
                    + (self.n_documents > 0),
                    "gain": words.sums(gains[vocab_idx]) + end_gain,
                    "log_factor": log_factors / math.log(10),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets, flat_words.take(rare_idx)
                    ),
                }
            )
