"""Test token encoding, packing and storage against the underlying tokenizer and Python lists."""

import json
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightloom.llm import packing, tokenization
from freightloom.llm.token_store import Shard, TokenStore
from freightloom.llm.tokenization import (
    DEFAULT_VOCABULARY,
    TOKEN_DTYPE,
    Encoder,
    CachedWordEncoder,
)
from freightloom.llm.wavelet_matrix import WaveletMatrix
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import values

ROWS = [
    (doc_id, generate_text(doc_id, 7 * doc_id)) for doc_id in range(60, 0, -1)
] + EDGE_CASE_ROWS
EDGE_CASE_FRAGMENTS = [
    *"aAJIİΣß,.'s9 \n\ť̇́ \x1c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def unpacked(ids):
    return np.frombuffer(ids, TOKEN_DTYPE).tolist()


@pytest.fixture(scope="module")
def word_encoder(vocabularies):
    return CachedWordEncoder((vocabularies / DEFAULT_VOCABULARY).read_text("utf-8"))


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_cached_word_encoder_matches_full_text_tokenization(
    word_encoder, plain_ids, texts
):
    ids, sizes = word_encoder.documents([text.encode() for text in texts], end_id=1)
    expected = [plain_ids(text) + [1] for text in texts]
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_cache_eviction_does_not_affect_token_ids(word_encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 2000)
    for _, text in ROWS:
        ids, _ = word_encoder.documents([(text or "").encode()], end_id=1)
        assert ids.tolist() == plain_ids(text) + [1]


def test_whitespace_preserving_tokenizer_encodes_full_texts(vocabularies):
    tokenizer_json = (vocabularies / "byte_bpe_50k.json").read_text("utf-8")
    assert not CachedWordEncoder.suits(json.loads(tokenizer_json))
    ids, sizes = Encoder(tokenizer_json).documents([b"Hello world", b""], end_id=50256)
    assert (ids.tolist(), sizes.tolist()) == ([15496, 995, 50256, 50256], [3, 1])


@pytest.mark.parametrize("max_length", [64, 2048])
def test_chunks_follow_binary_decomposition_of_document_length(
    spark, plain_ids, max_length
):
    expected = []
    for doc_id, text in ROWS:
        ids, start = plain_ids(text) + [1], 0
        while start < len(ids):
            length = min(max_length, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (doc_id, start, length, len(ids), ids[start : start + length])
            )
            start += length
    chunks = sorted(
        packing.split_into_chunks(documents(spark, ROWS), max_length).collect()
    )
    assert_same_rows(
        [(c.doc_id, c.start, c.length, c.doc_tokens, unpacked(c.ids)) for c in chunks],
        expected,
    )
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)
    assert [2**chunk.bucket for chunk in chunks] == sorted(
        chunk.length for chunk in chunks
    )


def test_write_buckets_groups_chunks_by_length(spark, tmp_path):
    chunks_df = packing.split_into_chunks(
        documents(spark, [(1, "a " * 10), (2, None)]), max_length=4
    )
    packing.write_buckets(chunks_df, str(tmp_path / "out"))
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert values(stored_df, "bucket", "length") == [
        (0, 1),
        (0, 1),
        (1, 2),
        (2, 4),
        (2, 4),
    ]


def test_packing_accepts_empty_input_and_requires_power_of_two_max_length(spark):
    assert packing.split_into_chunks(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.split_into_chunks(documents(spark, []), max_length=1000)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("largest", [1, 5, 300, 70_000])
def test_wavelet_matrix_queries_match_source_sequence(size, largest):
    sequence = np.random.default_rng(size).integers(0, largest, size)
    matrix = WaveletMatrix.of(sequence)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == sequence.tolist()
    )
    for value in (*sequence[:5].tolist(), 0, largest, 1 << 20, -1):
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(sequence == value).tolist()
        )
        assert (
            matrix.count(value, size // 3, size + 9)
            == (sequence[size // 3 :] == value).sum()
        )


def test_token_store_round_trip_counts_and_lookups(
    spark, tmp_path, plain_ids, many_tasks
):
    TokenStore.write(documents(spark, ROWS), str(tmp_path), shard_tokens=3000)
    store = TokenStore(spark, str(tmp_path))
    stored = sorted(store.documents().collect(), key=lambda row: row.start)
    assert_same_rows(
        [(row.doc_id, unpacked(row.ids)) for row in stored],
        [(doc_id, plain_ids(text) + [2]) for doc_id, text in ROWS],
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(i for i, _ in ROWS if i),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    token_records = [
        (row.doc_id, *pair) for row in stored for pair in enumerate(unpacked(row.ids))
    ]
    corpus = [token for _, _, token in token_records]
    positions = [0, 2999, 17_000, len(corpus) - 1]
    assert values(store.tokens_at([*positions, len(corpus)])) == [
        (p, corpus[p]) for p in positions
    ]
    assert values(store.tokens_at([17_000])) == [(17_000, corpus[17_000])]
    tokens = [2, corpus[17_000]]
    assert dict(values(store.counts([*tokens, 49_000]))) == {
        t: corpus.count(t) for t in tokens
    }
    range_counts = Counter(corpus[4000:20_000])
    assert dict(values(store.counts(tokens, 4000, 20_000))) == {
        t: range_counts[t] for t in tokens
    }
    assert values(store.occurrences(tokens[1])) == [
        (position, *record[:2])
        for position, record in enumerate(token_records)
        if record[2] == tokens[1]
    ]

    files = list((tmp_path / "shards").glob("*.parquet"))
    shard_matrices = [Shard.from_row(pq.read_table(file)).matrix for file in files]
    assert len(files) > 3 and sum(
        matrix.count(2, 0, matrix.size) for matrix in shard_matrices
    ) == len(ROWS)


def test_empty_token_store_returns_no_rows(spark, tmp_path):
    store = TokenStore.write(documents(spark, []), str(tmp_path))
    assert store.documents().count() == store.tokens_at([0]).count() == 0
