"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackside.llm.batches import sizes_to_offsets, from_blobs, concat_ranges, to_blobs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte lookup tables marking word separators: whitespace only, or ASCII punctuation as well.
WHITE_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
PUNCTUATION = bytes(byte < 128 and not bytes([byte]).isalnum() for byte in range(256))

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = values * GOLDEN_RATIO
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO
    values ^= values >> np.uint64(29)
    return values


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    Text `t` has `counts[t]` words, at indices `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        data, text_offsets = from_blobs(padded, np.uint8)
        self._data = data.tobytes()
        self._is_gap = np.frombuffer(self._data.translate(separators), bool)
        boundaries = np.flatnonzero(np.diff(self._is_gap, prepend=True))
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self.lengths = self._ends - self._starts
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.bincount(self.text_numbers, values, len(self.counts)).astype(float)

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` (at most eight) of each word as a uint64."""
        prefix_lengths = np.minimum(self.lengths, n_bytes)
        return (
            sliding_uint64_view(self._data)[self._starts] & _LOW_BYTES[prefix_lengths]
        )

    def suffixes(self, n_bytes: int) -> np.ndarray:
        """Return the last `n_bytes` (at most eight) of each word as a uint64."""
        suffix_lengths = np.minimum(self.lengths, n_bytes)
        return (
            sliding_uint64_view(self._data)[self._ends - suffix_lengths]
            & _LOW_BYTES[suffix_lengths]
        )

    def hashes(self) -> np.ndarray:
        """Hash each word's length and its first and last eight bytes.

        Distinct words can collide, so use this for feature hashing, not as a unique identifier.
        """
        prefix_hashes = (
            mix64(self.prefixes(8)) + self.lengths.view(np.uint64) * GOLDEN_RATIO
        )
        return mix64(prefix_hashes ^ self.suffixes(8))

    def as_array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self._data, np.uint8)[~self._is_gap]
        return to_blobs(word_bytes, sizes_to_offsets(self.lengths))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of `width` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words of each [start, stop) range. Ranges must be non-empty."""
        data, offsets = self._single_spaced
        return map(
            data.__getitem__,
            map(slice, offsets[starts].data, (offsets[stops] - 1).data),
        )

    @cached_property
    def _single_spaced(self) -> tuple[bytes, np.ndarray]:
        keep_mask = ~self._is_gap
        keep_mask[self._ends] = True
        data = np.frombuffer(self._data, np.uint8)[keep_mask]
        offsets = sizes_to_offsets(self.lengths + 1)
        data[offsets[1:] - 1] = ord(" ")
        return data.tobytes(), offsets
