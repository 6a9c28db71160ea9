"""Test the trigram model against a reference implementation and on held-out low-quality text."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from freightloom.llm import arrays, exchange, kneser_ney, perplexity
from freightloom.llm.kneser_ney import END, START, TrigramModel
from freightloom.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import values

TRAINING_TEXTS = [generate_text(seed, 150) for seed in range(300)] + [
    "",
    None,
    generate_text(0, 150),
]


def extract_trigrams(text):
    padded = [START, START, *(text or "").encode().split(), END]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceNgramModel:
    """Modified Kneser-Ney model for one n-gram order, interpolated with the next lower order."""

    def __init__(self, counts):
        self.counts = counts
        continuation_counts = Counter(ngram[1:] for ngram in counts)
        self.lower = (
            (lambda _: 1 / (len(counts) + 1))
            if () in continuation_counts
            else ReferenceNgramModel(continuation_counts)
        )
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        self.discounts = [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
        self.totals = Counter()
        self.freed = defaultdict(float)
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            self.freed[ngram[:-1]] += self.discounts[min(count, 3)]

    def __call__(self, ngram):
        history = ngram[:-1]
        count = self.counts[ngram]
        lower_order_prob = self.lower(ngram[1:])
        if not self.totals[history]:
            return lower_order_prob
        discounted_count = count - self.discounts[min(count, 3)]
        return (
            discounted_count + self.freed[history] * lower_order_prob
        ) / self.totals[history]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("trigrams"))
    TrigramModel.train(documents(spark, list(enumerate(TRAINING_TEXTS))), model_dir)
    return TrigramModel(spark, model_dir)


@pytest.mark.parametrize(("passes", "cut_shards"), [(1, False), (3, True)])
def test_perplexity_matches_reference_model(
    spark, model, monkeypatch, passes, cut_shards
):
    if cut_shards:
        monkeypatch.setattr(
            perplexity.RecordLayout,
            "overloads",
            lambda _, rows, n: np.arange(n) % 4 + 1,
        )
    rows = [
        (seed, generate_text(seed, 150)) for seed in range(295, 310)
    ] + EDGE_CASE_ROWS
    reference_model = ReferenceNgramModel(
        Counter(ngram for text in TRAINING_TEXTS for ngram in extract_trigrams(text))
    )
    expected = []
    for doc_id, text in rows:
        log_probs = [
            math.log(reference_model(ngram)) for ngram in extract_trigrams(text)
        ]
        expected.append(
            (
                doc_id or 0,
                len(log_probs) - 1,
                math.exp(-np.mean(log_probs)) * (len(log_probs) > 1),
            )
        )

    docs = documents(spark, [(*row, None) for row in rows], "doc_id text lang")
    scored_df = perplexity.score(docs, model, passes)
    actual = values(
        scored_df, "coalesce(doc_id, 0)", "n_words", "coalesce(perplexity, 0)"
    )
    assert np.array(actual) == pytest.approx(np.array(sorted(expected)), rel=1e-5)
    assert scored_df.where("(n_words = 0) != (perplexity IS NULL)").isEmpty()


def test_shard_size_does_not_affect_model_or_scores(
    spark, model, monkeypatch, tmp_path
):
    rows = [(seed, generate_text(seed, 150), "en") for seed in range(290, 310)]
    docs = documents(spark, rows, "doc_id text lang")
    expected = values(perplexity.score(docs, model, passes=1))
    monkeypatch.setattr(exchange, "SHARD_BYTES", 20_000)
    retrained_model = TrigramModel.train(
        documents(spark, list(enumerate(TRAINING_TEXTS))), str(tmp_path)
    )
    assert values(retrained_model.entries()) == values(model.entries())
    assert values(perplexity.score(docs, retrained_model, passes=2)) == expected


def test_out_of_vocabulary_words_do_not_collide_with_known_words(spark, model):
    rows = [
        (n, " ".join(f"new{n}x{position}" for position in range(50)), "en")
        for n in range(200)
    ]
    scored_df = perplexity.score(
        documents(spark, rows, "doc_id text lang"), model, passes=1
    )
    assert values(scored_df, "count(perplexity)", "count(DISTINCT perplexity)") == [
        (200, 1)
    ]


def test_sparse_counts_fall_back_to_fixed_discounts():
    assert kneser_ney.discounts(np.array([0, 9, 0, 0, 0])).tolist() == [0, 0.5, 1, 1.5]


def test_empty_input_or_model_produces_no_scores(spark, tmp_path, model):
    empty_df = documents(spark, [], "doc_id text lang")
    assert perplexity.apply_thresholds(
        perplexity.score(empty_df, model, passes=1)
    ).isEmpty()
    empty_model = TrigramModel.train(empty_df, str(tmp_path))
    scored_df = perplexity.score(
        documents(spark, [(1, "two words", "en")], "doc_id text lang"), empty_model
    )
    assert values(perplexity.apply_thresholds(scored_df)) == [
        (1, "en", 2, None, None, False)
    ]


def test_thresholds_are_per_language_and_inclusive(spark):
    scores = {"en": [1, 2, 2, 9], "de": [50, 60, 70, None], None: [5, 6]}
    rows = [
        (0, lang, score and float(score)) for lang in scores for score in scores[lang]
    ]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, perplexity double"
    )
    filtered_df = perplexity.apply_thresholds(scored_df, quantile=0.5).where("kept")
    assert values(filtered_df, "lang", "perplexity", "threshold") == [
        (None, 5, 5),
        ("de", 50, 60),
        ("de", 60, 60),
        ("en", 1, 2),
        ("en", 2, 2),
        ("en", 2, 2),
    ]


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, 1, None),
        (5, None, 0),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    docs = documents(
        spark, [(doc_id, str(doc_id)) for doc_id in (1, 2, 3, 4, 5, 6, None)]
    )
    assert values(perplexity.select_trusted_documents(docs, labels)) == [("1",), ("4",)]


def test_held_out_low_quality_text_has_higher_perplexity(spark, medium_dir, tmp_path):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    trusted_df = perplexity.select_trusted_documents(
        docs, labels.where("doc_id % 3 != 0")
    )
    scored_df = perplexity.score(
        docs, TrigramModel.train(trusted_df, str(tmp_path)), passes=1
    )
    held_out = scored_df.join(
        labels.where("doc_id % 3 = 0 OR quality = 0"), "doc_id"
    ).toPandas()
    low_quality, high_quality = (
        held_out.perplexity[held_out.quality == label].to_numpy() for label in (0, 1)
    )
    assert (low_quality[:, None] > high_quality).mean() >= 0.8


def test_common_word_bigrams_are_not_stored_as_separate_entries(model):
    bigrams = {ngram[1:] for text in TRAINING_TEXTS for ngram in extract_trigrams(text)}
    assert (
        model.entries().where(f"earlier = {kneser_ney.BIGRAM}").count()
        < len(bigrams) / 10
    )


def test_common_word_table_size_does_not_affect_scores(
    spark, model, monkeypatch, tmp_path
):
    rows = [(seed, generate_text(seed, 150), "en") for seed in range(290, 310)]
    docs = documents(spark, rows, "doc_id text lang")
    expected = values(perplexity.score(docs, model, passes=1), "doc_id", "perplexity")
    monkeypatch.setattr(kneser_ney, "COMMON_PLACES", 64)
    retrained_model = TrigramModel.train(
        documents(spark, list(enumerate(TRAINING_TEXTS))), str(tmp_path)
    )
    assert retrained_model.entries().count() > model.entries().count()
    actual = values(
        perplexity.score(docs, retrained_model, passes=2), "doc_id", "perplexity"
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-6)


def test_stored_model_packs_many_entries_per_row(spark, model):
    assert (
        spark.read.parquet(f"{model.folder}/entries").count()
        < model.entries().count() / 20
    )


@pytest.mark.parametrize("size", [0, 5, 5000])
def test_compressed_records_round_trip(size):
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, size) >> rng.integers(0, 64, size)
    records = {"key": keys, "earlier": keys[::-1] % 50, "value": np.float32(keys % 3)}
    packed = kneser_ney.ENTRY_LAYOUT.pack(np.arange(size) // 1000, **records)
    assert packed.nbytes < 200 + size * kneser_ney.ENTRY_LAYOUT.layout.record_bytes / 2
    for name, actual in kneser_ney.ENTRY_LAYOUT.unpack(packed).items():
        assert actual.tolist() == records[name].tolist()


def test_argsort_orders_hashes_differing_only_in_low_bits():
    hashes = np.array([7, -(2**63), 3, 7, 2**63 - 1, -1, 2, -2, 3])
    assert hashes[arrays.argsort_hashes(hashes)].tolist() == sorted(hashes)


def test_trimmed_records_round_trip():
    layout = exchange.TrimmedLayout("owner", one=[0b1, 0b1001], other=[0b11])
    rng = np.random.default_rng(0)
    for size in (0, 5, 20_000):
        keys = rng.integers(-(2**63), 2**63, size) >> rng.integers(0, 64, size)
        records = {
            "one": keys,
            "other": keys % 500,
            "owner": np.arange(size) // 700 - 3,
        }
        shards = np.arange(size) % 7
        packed = layout.pack(shards, **records)
        assert packed.nbytes < 200 + size * 12
        actual, order = layout.unpack(packed), np.argsort(shards, kind="stable")
        assert all(
            actual[name].tolist() == column[order].tolist()
            for name, column in records.items()
        )


def test_tokenization_splits_only_on_whitespace():
    texts = [b"a" + bytes([code]) + b"b" for code in range(256)]
    tokens = kneser_ney.HashedTokens(texts)
    assert np.diff(tokens.bounds).tolist() == [len(text.split()) + 1 for text in texts]
    normalized_tokens = kneser_ney.HashedTokens(
        [b" ".join(text.split()) for text in texts]
    )
    assert tokens.words.tolist() == normalized_tokens.words.tolist()
