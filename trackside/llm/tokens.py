"""Text tokenization using a pretrained `tokenizers` file."""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, compress, pairwise, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from trackside.llm.batches import (
    sizes_to_offsets,
    from_blobs,
    slice_text_batches,
    to_blobs,
)
from trackside.llm.words import TokenizedTexts

# Each task caches token ids for the first words it encounters, up to this many bytes of words.
_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 128
_SLICE_BYTES = 4 << 20

# Probe texts that detect whether whitespace acts only as a word separator, and whether closing
# punctuation is encoded independently of the preceding word.
_PROBE_TEXTS = (
    b"The  cat's hat, it's said,\n\nsold\tfor 12.50 (e.g. in the U.S.)! Why? So: a; b.",
    " a\r\nb\x0bc\x0cd € y \N{COMBINING ACUTE ACCENT}z ".encode(),
)
_CLOSING_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))

# Latin, Greek and Cyrillic letters. Unicode composition never merges two of these into one.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


class Vocabulary:
    """A tokenizer definition, read once on the driver and serialized with the tasks.

    Token ids are stored as `dtype`, the narrowest little-endian unsigned type that fits them.
    """

    def __init__(self, path: str, end_id: int):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        self.end_id = end_id
        tokenizer = self.load()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")

        def is_separable(spaced_texts: Iterable[bytes]) -> bool:
            return all(
                _encode(tokenizer, original)
                == sum((_encode(tokenizer, w) for w in spaced.split()), [])
                for original, spaced in zip(_PROBE_TEXTS, spaced_texts, strict=True)
            )

        self.ignores_spacing = is_separable(_PROBE_TEXTS)
        self.parts_marks = is_separable(
            _separate_punctuation(pa.array(_PROBE_TEXTS)).to_pylist()
        )
        self.spellings = _spellings(tokenizer) if self.ignores_spacing else {}

    def load(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def tokenize(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the non-null `text` with token `ids`, ending in `end_id`, and their count `n_ids`."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids, offsets = from_blobs(encoder.encode(batch["text"]), vocabulary.dtype)
            ids = np.insert(ids, offsets[1:], vocabulary.end_id)
            offsets = offsets + np.arange(len(offsets))
            yield (
                batch.append_column("ids", to_blobs(ids, offsets))
                .append_column("n_ids", pa.array(np.diff(offsets)))
                .drop_columns("text")
            )

    schema = (
        rows.drop("text").schema.toNullable().add("ids", "binary").add("n_ids", "long")
    )
    return rows.mapInArrow(encode_batches, schema)


def _encode(tokenizer: Tokenizer, text: bytes) -> list[int]:
    texts = [text.decode(errors="replace")]
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table for letters that normalize independently and never split a word.

    Words made of these letters can be translated and passed directly to the model. The table is
    empty if probes show context-dependent preprocessing, or if such a word could contain an added
    token.
    """

    def preprocess(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is None:
            return [text]
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def matches_translation(word: str) -> bool:
        return preprocess(word) == [word.translate(char_map)]

    char_map = {ord(letter): "".join(preprocess(letter)) for letter in _LETTERS}
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_added_words = any(token.content.isalpha() for token in added_tokens)
    bigrams = map("".join, product(ascii_letters, repeat=2))
    if (
        has_added_words
        or _has_multichar_replacement(tokenizer)
        or not all(map(matches_translation, bigrams))
    ):
        return {}
    return {
        ord(c): char_map[ord(c)]
        for c in _LETTERS
        if matches_translation(f"{c}a{c * 3}A{c}")
    }


def _has_multichar_replacement(tokenizer: Tokenizer) -> bool:
    """Return whether the normalizer has a pattern that might match multiple letters."""

    def has_replacement(step: dict) -> bool:
        patterns = step.get("pattern", {}).values()
        return any(p != r"\s+" for p in patterns) or any(
            map(has_replacement, step.get("normalizers", []))
        )

    return has_replacement(json.loads(tokenizer.to_str())["normalizer"] or {})


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each closing punctuation mark that follows an ASCII letter."""
    data, offsets = from_blobs(texts, np.uint8)
    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_CLOSING_PUNCTUATION), bool)
    )
    positions = positions[(data[positions - 1] | 0x20) - ord("a") < 26]
    return to_blobs(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    )


class _Encoder:
    """Per-task encoder that tokenizes each distinct word only once if whitespace is ignored."""

    _DIVIDER = b" ~ "

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.load()
        self._dtype = vocabulary.dtype
        self._by_word = vocabulary.ignores_spacing
        self._parts_marks = vocabulary.parts_marks
        self._divider_ids = self._ids(self._DIVIDER)
        self._spellings = vocabulary.spellings
        self._is_plain = re.compile(
            f"[ {''.join(map(chr, self._spellings))}]+"
        ).fullmatch
        self._words = self._pieces = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            raw_texts = texts.cast(pa.binary()).to_pylist()
            return pa.array(
                [self._ids(text).tobytes() for text in raw_texts], pa.binary()
            )
        words = TokenizedTexts(
            _separate_punctuation(texts) if self._parts_marks else texts
        )
        # Put cached words first so that their dictionary indices stay stable.
        cached_words = self._words
        encoded = pa.concat_arrays(
            [cached_words, words.as_array().cast(cached_words.type)]
        ).dictionary_encode()
        new_words = encoded.dictionary[len(cached_words) :].to_numpy(
            zero_copy_only=False
        )
        token_lookup = pa.concat_arrays(
            [self._pieces, self._pieces_of(new_words).cast(cached_words.type)]
        )
        if encoded.dictionary.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._pieces = encoded.dictionary, token_lookup
        ids_per_word = token_lookup.take(encoded.indices[len(cached_words) :]).cast(
            pa.binary()
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.bounds, ids_per_word), b"")

    def _pieces_of(self, words: np.ndarray) -> pa.Array:
        """Return the token ids for each word.

        Words covered by the translation table take a fast path that skips the normalizer and
        pre-tokenizer, which are the most expensive steps.
        """
        texts = [word.decode(errors="replace") for word in words]
        is_fast_path = np.fromiter(
            map(bool, map(self._is_plain, texts)), bool, len(texts)
        )
        tokenize_word = self._tokenizer.model.tokenize
        ids = []
        sizes = []
        for text in compress(texts, is_fast_path.tolist()):
            tokens = tokenize_word(text.translate(self._spellings))
            ids += [token.id for token in tokens]
            sizes.append(len(tokens))
        fast_path_ids = to_blobs(
            np.array(ids, self._dtype), sizes_to_offsets(np.array(sizes, np.int64))
        )
        fallback_ids = map(
            self._ids_of_each, batched(words[~is_fast_path], _WORDS_PER_CALL)
        )
        all_ids = pa.concat_arrays(
            [fast_path_ids, pa.array(chain.from_iterable(fallback_ids), pa.binary())]
        )
        positions = np.where(
            is_fast_path,
            np.cumsum(is_fast_path),
            len(fast_path_ids) + np.cumsum(~is_fast_path),
        )
        return all_ids.take(positions - 1)

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(_encode(self._tokenizer, text), self._dtype)

    def _ids_of_each(self, words: tuple[bytes, ...]) -> list[bytes]:
        """Encode words in one call if the delimiter token is unambiguous, otherwise one by one."""
        if len(self._divider_ids) == 1:
            ids = self._ids(self._DIVIDER.join(words) + self._DIVIDER)
            end_offsets = np.flatnonzero(ids == self._divider_ids[0]) * ids.itemsize
            if len(end_offsets) == len(words):
                data, delimiter_size = ids.tobytes(), ids.itemsize
                return [
                    data[a + delimiter_size : b]
                    for a, b in pairwise([-delimiter_size, *end_offsets.tolist()])
                ]
        return [self._ids(word).tobytes() for word in words]
