import os
from collections import Counter, defaultdict
from fractions import Fraction
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from tests.llm.corpora import make_documents, random_text
from tests.support import sample_source
from trackside.llm import jobs, tokens
from trackside.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from trackside.llm.tokens import Vocabulary


def tokenizer_path(filename=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_token_ids(rows, tokenizer_file=jobs.TOKENIZER_FILE):
    encode = Tokenizer.from_file(tokenizer_path(tokenizer_file)).encode
    return [
        (r.doc_id, (*encode(r.text or "", add_special_tokens=False).ids, 2))
        for r in rows
    ]


def assert_contiguous_packing(chunks, seq_length):
    """Assert that chunks have no gaps or overlaps and never cross a sequence boundary."""
    position = 0
    for chunk in sorted(chunks, key=lambda c: (c.sequence_id, c.offset)):
        assert chunk.sequence_id * seq_length + chunk.offset == position
        assert 0 < chunk.length <= seq_length - chunk.offset
        position += chunk.length


def unpack_documents(chunks):
    ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda c: c.start):
        assert len(ids_by_doc[chunk.doc_id, chunk["copy"]]) == chunk.start
        ids_by_doc[chunk.doc_id, chunk["copy"]] += np.frombuffer(
            chunk.ids, "<u4"
        ).tolist()
    return Counter((doc_id, tuple(ids)) for (doc_id, _), ids in ids_by_doc.items())


def source_mix_per_batch(chunks):
    token_counts = defaultdict(Counter)
    for chunk in chunks:
        token_counts[chunk.sequence_id][chunk.source] += chunk.length
    return [token_counts[n] for n in range(len(token_counts))]


def test_job_packs_each_token_once_and_preserves_source_mix(spark, sample_rows):
    ids_by_doc = dict(expected_token_ids(sample_rows))
    chunks = jobs.pack_sequences(spark, sample_source()).collect()
    assert_contiguous_packing(chunks, 4096)
    n_packed = Counter()
    for chunk in sorted(chunks, key=lambda c: c.start):
        token_ids = np.array(ids_by_doc[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            n_packed[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        n_packed[chunk.doc_id] += chunk.length
    assert n_packed == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }

    totals = sum(source_mix_per_batch(chunks), Counter())
    for mix in source_mix_per_batch(chunks)[:-1]:
        assert all(
            abs(mix[s] - 4096 * n / totals.total()) < len(totals)
            for s, n in totals.items()
        )


def test_target_proportions_hold_until_source_is_exhausted(spark):
    docs = make_documents(
        spark, [(n, random_text(n, 40), "en", "abc"[n % 3]) for n in range(90)]
    )
    targets = {"a": 0.6, "b": 0.3, "c": 0.1}
    chunks = pack_documents(
        docs, jobs.vocabulary(), window=128, proportions=targets
    ).collect()
    assert_contiguous_packing(chunks, 128)
    assert unpack_documents(chunks) == Counter(expected_token_ids(docs.collect()))
    mixes, cumulative = source_mix_per_batch(chunks), Counter()
    n_with_all_sources = sum("a" in mix for mix in mixes) - 1
    for mix in mixes[:n_with_all_sources]:
        cumulative += mix
        assert all(
            abs(cumulative[s] - share * cumulative.total()) < 3
            for s, share in targets.items()
        )
    assert abs(mixes[n_with_all_sources + 2]["b"] - 96) <= 2 and list(mixes[-1]) == [
        "c"
    ]


def test_schedule_matches_sequential_deficit_round_robin():
    quanta = [Fraction(45, 8), Fraction(15, 4), Fraction(5, 8)]
    deficits, expected = [0, 0, 0], []
    for _ in range(40):
        for queue, quantum in enumerate(quanta):
            served, deficits[queue] = divmod(deficits[queue] + quantum, 1)
            expected += [queue] * served
    schedule = DeficitRoundRobin([1000] * 3, [9 / 16, 6 / 16, 1 / 16], window=10)
    turns = schedule.turns(np.arange(3), np.zeros(3, int), np.full(3, 1000))
    actual = [
        queue
        for queue, _, n in sorted(zip(*turns), key=lambda t: t[1])
        for _ in range(n)
    ]
    assert actual[: len(expected)] == expected and len(actual) == 3000


def test_edge_cases_round_trip_and_assemble_into_sequences(odd_docs):
    packed = pack_documents(odd_docs, jobs.vocabulary())
    chunks = packed.collect()
    assert_contiguous_packing(chunks, 4096)
    assert unpack_documents(chunks) == Counter(expected_token_ids(odd_docs.collect()))

    sequences = sorted(assemble_sequences(packed, pad_id=7).collect())
    stream = b"".join(
        c.ids for c in sorted(chunks, key=lambda c: (c.sequence_id, c.offset))
    )
    padding = np.full(-len(stream) // 4 % 4096, 7, "<u4").tobytes()
    assert b"".join(row.ids for row in sequences) == stream + padding


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_supports_whitespace_sensitive_and_insensitive_tokenizers(spark, name, by_word):
    vocabulary = Vocabulary(tokenizer_path(name), end_id=2)
    assert vocabulary.ignores_spacing == by_word
    texts = ["It's  ΟΔΟΣ é ́x\n\n~ a~b   \u0085", " ", "don't 12,5"]
    docs = make_documents(
        spark, [(n, texts[n % 3], "en", f"host{n}") for n in range(400)]
    )
    chunks = pack_documents(docs, vocabulary, window=16).collect()
    assert_contiguous_packing(chunks, 16)
    assert unpack_documents(chunks) == Counter(expected_token_ids(docs.collect(), name))


def test_alphabetic_words_bypass_full_tokenizer(monkeypatch):
    vocabulary = jobs.vocabulary()
    text = "Railway CamelCase Été Straße ΟΔΟΣ поезд"
    encoder = tokens._Encoder(vocabulary)
    monkeypatch.setattr(
        tokens, "_encode", lambda *_: pytest.fail("the whole tokenizer ran")
    )
    [actual] = encoder.encode(pa.array([text])).to_pylist()
    expected = vocabulary.load().encode(text, add_special_tokens=False).ids
    assert np.frombuffer(actual, vocabulary.dtype).tolist() == expected


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: tokenizer.add_tokens(["ilw"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("ilw", "x")
        ),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFKD()),
    ],
)
def test_encoder_matches_full_tokenizer_for_each_character(tmp_path, change):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    path = str(tmp_path / "tokenizer.json")
    change(tokenizer)
    tokenizer.save(path)
    # These words are synthetic test data.
    texts = [
        f"{c} {c}é{c} x{c}{c}Y railway a<|endoftext|>b" for c in map(chr, range(0x600))
    ]
    vocabulary = Vocabulary(path, end_id=2)
    actual = tokens._Encoder(vocabulary).encode(pa.array(texts)).to_pylist()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, vocabulary.dtype).tolist() for ids in actual] == expected


def test_empty_input(no_docs):
    assert pack_documents(no_docs, jobs.vocabulary()).collect() == []
