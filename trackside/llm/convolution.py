"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

Each word embedding is the sum of three rows of a shared table: two indexed by the word's hash, to
reduce collisions, and one by its prefix, which its inflected forms share. Filters of several widths
are convolved with the embeddings and max-pooled over the whole text. A logistic output layer takes
the pooled features and the text length, since longer texts have higher maxima by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackside.llm.batches import sizes_to_offsets, concat_ranges
from trackside.llm.optimizers import Adam, sigmoid
from trackside.llm.words import PUNCTUATION, TokenizedTexts, mix64

WIDTHS = (1, 2, 3)
N_FILTERS = 8
DIMENSIONS = 8
TABLE_BITS = 19
N_STEPS = 600
MAX_TRAINING_WORDS = 40_000_000

_STEM_BYTES = 6
_TYPICAL_WORDS = 256
_LONG_TEXT_WORDS = 4096
_STRETCH = 4096
_PADDING_INDEX = 1 << TABLE_BITS
_TEXTS_PER_LABEL = 8
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.3

# Log-count ratios use the prior for additive smoothing. Only the excess over the noise is kept.
_PRIOR = 1.0
_NOISE = 1.0


class HashedTexts(NamedTuple):
    """Right-padded texts as embedding indices `rows` (3, n_positions) with offsets `bounds`.

    Padding keeps filters from crossing text boundaries and gives empty texts a position to pool.
    """

    rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        tokens = TokenizedTexts(pc.utf8_lower(texts), PUNCTUATION)
        hashes = tokens.hashes()
        stem_hashes = mix64(tokens.prefixes(_STEM_BYTES))
        indices = np.stack([hashes, hashes << np.uint64(32), stem_hashes]) >> np.uint64(
            64 - TABLE_BITS
        )
        pad_width = max(WIDTHS)
        rows = np.insert(
            indices.astype(np.int32),
            tokens.bounds[1:].repeat(pad_width),
            _PADDING_INDEX,
            axis=1,
        )
        return cls(rows, tokens.bounds + pad_width * np.arange(len(tokens.bounds)))

    @classmethod
    def joined(cls, batches: list["HashedTexts"]) -> "HashedTexts":
        rows = np.hstack(
            [np.empty((3, 0), np.int32), *(batch.rows for batch in batches)]
        )
        return cls(
            rows,
            sizes_to_offsets(
                [size for batch in batches for size in np.diff(batch.bounds)]
            ),
        )

    def select(self, indices: np.ndarray) -> "HashedTexts":
        sizes = np.diff(self.bounds)[indices]
        return HashedTexts(
            self.rows[:, concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )


@dataclass(frozen=True)
class ConvolutionalClassifier:
    """A CNN with an embedding `table`, `filters` (filter, offset, dimension) and `output` layer."""

    table: np.ndarray
    filters: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: HashedTexts) -> np.ndarray:
        """Predict each text's probability of label 1, convolving in chunks to bound memory use."""
        maxima = np.zeros((len(texts.bounds) - 1, len(self.filters)))
        for start in range(0, texts.bounds[-1], _STRETCH):
            _, activations = self._convolve(
                texts.rows[:, start : start + _STRETCH + max(WIDTHS)]
            )
            first, last = np.searchsorted(
                texts.bounds[:-1], [start + 1, start + _STRETCH]
            )
            text_slice = slice(first - 1, last)
            starts = np.maximum(texts.bounds[text_slice] - start, 0)
            chunk_maxima = np.maximum.reduceat(
                activations[:, :_STRETCH], starts, axis=1
            )
            maxima[text_slice] = np.maximum(maxima[text_slice], chunk_maxima.T)
        return sigmoid((_output_layer_inputs(maxima, texts) * self.output).sum(axis=1))

    def gradients(
        self,
        texts: HashedTexts,
        labels: np.ndarray,
        loo_correction: np.ndarray | int = 0,
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of the mean logistic loss.

        Returns the filter gradients, output gradients, embedding row indices and row gradients.
        The leave-one-out term `loo_correction` is subtracted from the embedding at each position.
        """
        windows, activations = self._convolve(texts.rows, loo_correction)
        starts = texts.bounds[:-1]
        pooled = _output_layer_inputs(
            np.maximum.reduceat(activations, starts, axis=1).T, texts
        )
        logit_grads = (sigmoid(pooled @ self.output) - labels) / len(labels)
        # Gradients flow only through the argmax position of each text and filter.
        max_positions = np.stack(
            [segment.argmax(axis=1) for segment in np.hsplit(activations, starts[1:])]
        )
        max_positions += starts[:, None]
        pooled_grads = logit_grads[:, None] * self.output[: len(self.filters)]
        filter_grads = np.einsum("tf,wtf->fw", pooled_grads, windows[:, max_positions])
        filter_grads = filter_grads.reshape(self.filters.shape)
        rows = texts.rows.take(
            max_positions[:, :, None] + np.arange(max(WIDTHS)), axis=1, mode="clip"
        )
        word_grads = pooled_grads[:, :, None, None] * self.filters
        row_grads = np.broadcast_to(word_grads, (*rows.shape, DIMENSIONS))
        is_word = (rows != _PADDING_INDEX) & (rows[..., :1] != _PADDING_INDEX)
        return (
            filter_grads * _filter_mask(),
            logit_grads @ pooled,
            rows[is_word],
            row_grads[is_word],
        )

    def _convolve(
        self, rows: np.ndarray, loo_correction: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding window starting at each position and its filter activations.

        Activations are zero at padding. Every text ends in padding, so max pooling applies a ReLU.
        """
        embeddings = sum(
            (self.table.take(indices, axis=0) for indices in rows), -loo_correction
        )
        windows = np.zeros((max(WIDTHS), DIMENSIONS, len(embeddings)), self.table.dtype)
        windows[0] = embeddings.T
        for offset in range(1, max(WIDTHS)):
            windows[offset, :, :-offset] = windows[0, :, offset:]
        windows = windows.reshape(-1, len(embeddings))
        windows[:, rows[0] == _PADDING_INDEX] = 0
        return windows, self.filters.reshape(len(self.filters), -1) @ windows


def _output_layer_inputs(maxima: np.ndarray, texts: HashedTexts) -> np.ndarray:
    log_length = np.log(np.diff(texts.bounds) / _TYPICAL_WORDS)
    return np.column_stack([maxima, log_length, np.ones(len(maxima))])


def train_classifier(
    texts: HashedTexts, labels: np.ndarray, n_steps: int = N_STEPS, seed: int = 0
) -> ConvolutionalClassifier:
    """Fit all parameters by stochastic gradient descent on class-balanced minibatches.

    Max pooling passes gradients only to the highest-scoring words, so random initialization rarely
    finds the few that matter in a long text. Embeddings are initialized from naive Bayes log-count
    ratios instead (Li et al., 2017). Each training text's own contribution to the ratios is left
    out, since unseen texts contribute nothing either. If either class is missing, the model
    predicts the smoothed label mean for every text.
    """
    rng = np.random.default_rng(seed)
    n_filters = N_FILTERS * len(WIDTHS)
    filters = rng.normal(0, 0.05, (n_filters, max(WIDTHS), DIMENSIONS))
    filters[np.arange(n_filters), 0, np.arange(n_filters) % DIMENSIONS] += 1
    filters = (filters * _filter_mask()).astype(np.float32)
    output = np.zeros(n_filters + 2)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        output[-1] = np.log((len(class_indices[1]) + 1) / (len(class_indices[0]) + 1))
        zero_embeddings = np.zeros((_PADDING_INDEX + 1, DIMENSIONS), np.float32)
        return ConvolutionalClassifier(zero_embeddings, filters, output)

    log_odds = _LogOddsEstimator(texts, class_indices)
    output[:n_filters], output[-1] = 0.3, -2
    model = ConvolutionalClassifier(log_odds.table(), filters, output)
    optimizer = Adam([filters, output], _LEARNING_RATE)
    lr_schedule = np.linspace(1, 0, n_steps, endpoint=False).tolist()
    for lr_scale, batch_indices in zip(
        lr_schedule, _minibatches(np.diff(texts.bounds), class_indices, rng)
    ):
        batch = texts.select(batch_indices)
        loo_correction = log_odds.own(batch, labels[batch_indices])
        *dense_grads, rows, row_grads = model.gradients(
            batch, labels[batch_indices], loo_correction
        )
        optimizer.step(dense_grads, lr_scale)
        # Keep the length weight non-positive, so length may offset the maxima but is not a signal.
        output[-2] = min(output[-2], 0)
        np.subtract.at(
            model.table,
            rows,
            lr_scale * _EMBEDDING_LEARNING_RATE * row_grads.astype(np.float32),
        )
    return model


def _minibatches(
    sizes: np.ndarray, class_indices: list[np.ndarray], rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Sample both classes until `MAX_TRAINING_WORDS` is reached, downweighting very long texts."""
    weights = np.minimum(1, _LONG_TEXT_WORDS / sizes)
    n_words = 0
    while n_words < MAX_TRAINING_WORDS:
        samples = [
            rng.choice(idx, _TEXTS_PER_LABEL, p=weights[idx] / weights[idx].sum())
            for idx in class_indices
        ]
        batch_indices = np.concatenate(samples)
        # Deduplicate very long texts within the batch to limit memory use.
        is_long = weights[batch_indices] < 1
        batch_indices = np.concatenate(
            [batch_indices[~is_long], np.unique(batch_indices[is_long])]
        )
        yield batch_indices
        n_words += sizes[batch_indices].sum()


class _LogOddsEstimator:
    """Estimate each embedding row's log-count ratio of label 1 to label 0, shrunk towards zero.

    Each row's score occupies one dimension, so the pooled maxima capture several distinct words.
    """

    def __init__(self, texts: HashedTexts, class_indices: list[np.ndarray]):
        neg_counts, pos_counts = (
            self._texts_using(texts, indices) for indices in class_indices
        )
        class_ratio = neg_counts.sum() / pos_counts.sum()

        def compute_scores(
            pos_counts: np.ndarray, neg_counts: np.ndarray
        ) -> np.ndarray:
            expected = neg_counts.clip(min=0) / class_ratio
            log_ratio = np.log((pos_counts.clip(min=0) + _PRIOR) / (expected + _PRIOR))
            log_ratio[_PADDING_INDEX] = 0
            return (log_ratio - _NOISE).clip(min=0).astype(np.float32)

        self._strengths = compute_scores(pos_counts, neg_counts)
        self._own = self._strengths - [
            compute_scores(pos_counts, neg_counts - 1),
            compute_scores(pos_counts - 1, neg_counts),
        ]

    @staticmethod
    def _texts_using(texts: HashedTexts, side: np.ndarray) -> np.ndarray:
        doc_freqs = np.zeros(_PADDING_INDEX + 1)
        for text_idx in side:
            doc_freqs[
                texts.rows[:, texts.bounds[text_idx] : texts.bounds[text_idx + 1]]
            ] += 1
        return doc_freqs

    def table(self) -> np.ndarray:
        rows = np.arange(_PADDING_INDEX + 1)
        table = np.zeros((len(rows), DIMENSIONS), np.float32)
        table[rows, rows % DIMENSIONS] = self._strengths
        return table

    def own(self, texts: HashedTexts, labels: np.ndarray) -> np.ndarray:
        """Return each position's leave-one-out correction: its own text's part of the embedding."""
        labels = labels.repeat(np.diff(texts.bounds))
        correction = np.zeros((len(labels), DIMENSIONS), np.float32)
        for rows in texts.rows:
            correction[np.arange(len(rows)), rows % DIMENSIONS] += self._own[
                labels, rows
            ]
        return correction


def _filter_mask() -> np.ndarray:
    """Return a mask of the offsets each filter covers, to keep weights beyond its width at zero."""
    return (np.arange(max(WIDTHS)) < np.repeat(WIDTHS, N_FILTERS)[:, None])[:, :, None]
