"""A GRU network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The network predicts symbols, numbered so that every class has the same number of members. A stream
of documents is split into lanes (the batch dimension), which are processed in parallel one window of
time steps at a time. The hidden state carries over between windows and is reset at the start of each
document; gradients are truncated at window boundaries.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from trackside.llm.batches import sizes_to_offsets
from trackside.llm.optimizers import Adam

# End-of-document symbol, also used as the input when predicting a document's first word.
END_TOKEN = 0

WINDOW_STEPS = 16
MAX_LANES = 512

# Short streams use fewer lanes so that they still get this many optimizer updates.
_MIN_UPDATES = 32


class Network(NamedTuple):
    """Model parameters. Gates are stacked in the order update, reset, candidate."""

    embeddings: np.ndarray
    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray
    member_weights: np.ndarray
    member_biases: np.ndarray

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, n_hidden: int, seed: int = 0
    ) -> "Network":
        """Initialize a network to predict `frequencies`, of shape (n_classes, n_members)."""
        n_classes, n_members = frequencies.shape
        embedding_dim = max(1, n_hidden // 2)
        rng = np.random.default_rng(seed)
        # Spread the update gate biases so that units start with timescales of 2 to about 50 steps.
        gate_biases = np.concatenate(
            [np.linspace(0, 4, n_hidden), np.zeros(2 * n_hidden)]
        )
        parameters = (
            rng.normal(0, 0.1, (frequencies.size, embedding_dim)),
            rng.normal(0, embedding_dim**-0.5, (3 * n_hidden, embedding_dim)),
            rng.normal(0, 0.3 * n_hidden**-0.5, (3 * n_hidden, n_hidden)),
            gate_biases[:, None],
            np.zeros((n_classes, n_hidden)),
            np.log(frequencies.sum(axis=1, keepdims=True) / frequencies.sum()),
            np.zeros((n_classes, n_members, n_hidden)),
            np.log(frequencies / frequencies.sum(axis=1, keepdims=True))[:, :, None],
        )
        return cls(*(values.astype(np.float32) for values in parameters))

    def flattened(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self])

    def with_values(self, flat_params: np.ndarray) -> "Network":
        """Return a network of the same shape with parameters copied from `flat_params`."""
        parts = np.split(
            flat_params, sizes_to_offsets([values.size for values in self])[1:-1]
        )
        return Network(
            *(new.reshape(old.shape).astype(old.dtype) for new, old in zip(parts, self))
        )

    def blank_state(self, n_lanes: int) -> np.ndarray:
        return np.zeros(
            (self.state_weights.shape[1], n_lanes), self.state_weights.dtype
        )


def log_probabilities(network: Network, stream: np.ndarray) -> np.ndarray:
    """Return each symbol's natural log probability given the preceding symbols in its document.

    Documents are never split across lanes, so some lanes finish later than others. Windows grow as
    lanes finish, which keeps the input and output layers working on full batches.
    """
    document_starts = np.concatenate([[0], np.flatnonzero(stream == END_TOKEN) + 1])
    even_splits = np.linspace(0, len(stream), MAX_LANES + 1)
    lane_offsets = np.unique(
        document_starts[np.searchsorted(document_starts, even_splits)]
    )
    log_probs = np.empty(len(stream), np.float32)
    state = network.blank_state(len(lane_offsets))
    for positions, mask in _iter_bptt_windows(lane_offsets, WINDOW_STEPS * MAX_LANES):
        unrolled = UnrolledNetwork(
            network, stream[positions - 1], state[:, : positions.shape[1]]
        )
        prediction = unrolled.predict(stream[positions], mask)
        log_probs[positions.ravel()[prediction.order]] = prediction.log_probabilities
        state = unrolled.states[-1]
    return log_probs


def train_epoch(network: Network, optimizer: Adam, stream: np.ndarray) -> None:
    """Run one pass of truncated backpropagation through time, updating after every window."""
    n_lanes = np.clip(len(stream) // (WINDOW_STEPS * _MIN_UPDATES), 1, MAX_LANES)
    state = network.blank_state(n_lanes)
    for positions, mask in _iter_bptt_windows(
        np.arange(n_lanes + 1) * len(stream) // n_lanes
    ):
        unrolled = UnrolledNetwork(
            network, stream[positions - 1], state[:, : positions.shape[1]]
        )
        optimizer.step(
            unrolled.gradients(stream[positions], mask, WINDOW_STEPS * int(n_lanes))
        )
        state = unrolled.states[-1]


def _iter_bptt_windows(
    lane_offsets: np.ndarray, n_positions: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield stream positions of shape (step, lane) and a mask that is false for padding.

    Lanes are sorted longest first, so finished lanes are dropped from the right. A window has
    `WINDOW_STEPS` steps, or more if needed to cover about `n_positions` positions.
    """
    longest_first = np.argsort(-np.diff(lane_offsets), kind="stable")
    starts = lane_offsets[:-1][longest_first]
    ends = lane_offsets[1:][longest_first]
    while n_lanes := np.count_nonzero(starts < ends):
        n_steps = max(WINDOW_STEPS, min(n_positions // n_lanes, ends[0] - starts[0]))
        positions = starts[:n_lanes] + np.arange(n_steps)[:, None]
        yield np.minimum(positions, ends[:n_lanes] - 1), positions < ends[:n_lanes]
        starts = starts + n_steps


class UnrolledNetwork:
    """The network's forward pass over one window. Arrays are indexed by (step, unit, lane)."""

    def __init__(self, network: Network, inputs: np.ndarray, state: np.ndarray):
        n = len(state)
        self._network, self._inputs = network, inputs
        self._embedded = network.embeddings.take(inputs, axis=0)
        self._continues = (inputs != END_TOKEN).astype(state.dtype)
        self._gates = network.input_weights @ self._embedded.mT
        self._gates += network.gate_biases
        self._recalled = np.empty_like(self._gates)
        self._before, self.states = np.empty(
            (2, len(inputs), *state.shape), state.dtype
        )
        # With few lanes, converting a Python scalar on each call costs more than the arithmetic.
        half = np.array(0.5, state.dtype)
        steps = zip(
            self._gates, self._continues, self._before, self._recalled, self.states
        )
        for gates, state_mask, prev_state, state_proj, next_state in steps:
            np.multiply(state, state_mask, out=prev_state)
            np.matmul(network.state_weights, prev_state, out=state_proj)
            sigmoid_gates = gates[: 2 * n]
            candidate = gates[2 * n :]
            sigmoid_gates += state_proj[: 2 * n]
            sigmoid_gates *= half
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= half
            sigmoid_gates += half
            candidate += sigmoid_gates[n:] * state_proj[2 * n :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, sigmoid_gates[:n] * (prev_state - candidate), out=next_state
            )

    def predict(self, targets: np.ndarray, mask: np.ndarray) -> "_Prediction":
        return _Prediction(self._network, self.states, targets, mask)

    def gradients(self, targets: np.ndarray, mask: np.ndarray, divisor: int) -> Network:
        """Backpropagate the negative log-likelihood, divided by `divisor`, through the window."""
        network, n = self._network, self.states.shape[1]
        d_states, *d_output_params = self.predict(targets, mask).gradients()
        d_gates, d_state_proj = np.empty((2, *self._gates.shape), self._gates.dtype)
        d_carry = 0
        for step in reversed(range(len(targets))):
            update, reset, candidate = self._gates[step].reshape(3, n, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, n, -1)
            d_state = d_states[step] + d_carry
            d_skip = d_state * update
            d_tanh = d_state - d_skip
            np.multiply(d_tanh, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_tanh * update, self._before[step] - candidate, out=d_update)
            d_candidate_proj = np.multiply(
                d_candidate, reset, out=d_state_proj[step, 2 * n :]
            )
            np.multiply(
                d_candidate_proj * self._recalled[step, 2 * n :], 1 - reset, out=d_reset
            )
            d_state_proj[step, : 2 * n] = d_gates[step, : 2 * n]
            d_carry = (
                d_skip + network.state_weights.T @ d_state_proj[step]
            ) * self._continues[step]

        symbols = self._inputs.ravel().astype(np.intp)
        n_symbols = len(network.embeddings)
        d_embedded = (network.input_weights.T @ d_gates).swapaxes(0, 1)
        d_params = (
            np.transpose(
                [np.bincount(symbols, unit.ravel(), n_symbols) for unit in d_embedded]
            ),
            (d_gates @ self._embedded).sum(axis=0),
            (d_state_proj @ self._before.mT).sum(axis=0),
            d_gates.sum(axis=0).sum(axis=1, keepdims=True),
            *d_output_params,
        )
        return Network(*(values / divisor for values in d_params))


class _Prediction:
    """Class and member softmaxes for a window's non-padding targets, sorted by class via `order`."""

    def __init__(
        self,
        network: Network,
        states: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
    ):
        n_classes, n_members, n_hidden = network.member_weights.shape
        classes = np.where(mask, targets // n_members, n_classes).ravel()
        class_offsets = sizes_to_offsets(
            np.bincount(classes, minlength=n_classes)[:n_classes]
        )
        self.order = np.argsort(classes, kind="stable")[: class_offsets[-1]]
        spans = enumerate(pairwise(class_offsets.tolist()))
        self._spans = [
            (c, slice(start, stop)) for c, (start, stop) in spans if start < stop
        ]
        self._network = network
        self._shape = states.mT.shape
        self._hidden = states.mT.reshape(-1, n_hidden).take(self.order, axis=0)

        member_logits = np.empty((n_members, len(self.order)), states.dtype)
        for c, span in self._spans:
            logits = network.member_weights[c] @ self._hidden[span].T
            np.add(logits, network.member_biases[c], out=member_logits[:, span])
        class_logits = network.class_weights @ self._hidden.T
        class_logits += network.class_biases
        self._of_class = _Softmax(class_logits, classes[self.order])
        self._of_member = _Softmax(
            member_logits, targets.ravel()[self.order] % n_members
        )
        self.log_probabilities = self._of_class.log_chosen + self._of_member.log_chosen

    def gradients(self) -> tuple[np.ndarray, ...]:
        """Return gradients for the hidden states, then the class and member weights and biases."""
        network = self._network
        d_class_logits = self._of_class.errors()
        d_member_logits = self._of_member.errors()
        d_hidden = d_class_logits.T @ network.class_weights
        d_member_weights = np.zeros_like(network.member_weights)
        d_member_biases = np.zeros_like(network.member_biases)
        for c, span in self._spans:
            d_logits = d_member_logits[:, span]
            d_hidden[span] += d_logits.T @ network.member_weights[c]
            d_member_weights[c] = d_logits @ self._hidden[span]
            d_member_biases[c, :, 0] = d_logits.sum(axis=1)
        d_states = np.zeros(self._shape, d_hidden.dtype)
        d_states.reshape(-1, self._shape[-1])[self.order] = d_hidden
        d_class_params = d_class_logits @ self._hidden, d_class_logits.sum(
            axis=1, keepdims=True
        )
        return d_states.mT.copy(), *d_class_params, d_member_weights, d_member_biases


class _Softmax:
    """Column-wise softmax that overwrites `logits`. `chosen` holds each column's target row."""

    def __init__(self, logits: np.ndarray, chosen: np.ndarray):
        self._chosen = chosen.astype(np.intp) * len(chosen) + np.arange(len(chosen))
        logits -= logits.max(axis=0)
        target_logits = logits.take(self._chosen)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)
        self.log_chosen = target_logits - np.log(self._totals)

    def errors(self) -> np.ndarray:
        d_logits = self._odds * (1 / self._totals)
        d_logits.ravel()[self._chosen] -= 1
        return d_logits
