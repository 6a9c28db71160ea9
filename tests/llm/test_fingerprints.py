"""Test scaled MinHash sketches against the exact overlap of shingle sets."""

import pytest

from freightloom.llm import fingerprints
from freightloom.llm.fingerprints import fingerprint, sketch
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_df, generate_text
from tests.rows import get_executed_plan, values


def extract_shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} - {()}


def compute_pair_sketches(spark, *pairs):
    df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "pair one other"
    )
    return df.select("pair", sketch("one").alias("one"), sketch("other").alias("other"))


def test_sketch_retains_hashes_below_sampling_threshold(spark):
    full_sketch = sketch("text", fraction=1)
    docs = documents(spark, list(enumerate(text for _, text in EDGE_CASE_ROWS)))
    result_df = docs.select(
        "doc_id",
        full_sketch,
        sketch("text"),
        fingerprints.downsample(full_sketch, 1 / 8),
    )
    assert "Python" not in get_executed_plan(result_df)
    for doc_id, all_hashes, retained, downsampled in result_df.collect():
        assert len(all_hashes) == len(extract_shingles(EDGE_CASE_ROWS[doc_id][1]))
        assert (
            retained
            == downsampled
            == sorted(value for value in all_hashes if value < 1 << 60)
        )


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    book = generate_text(1, 60_000)
    excerpts = [
        f"{book[9000 : 9000 + size]} {generate_text(2, 1000)}"
        for size in (0, 3000, 20_000)
    ]
    pairs = compute_pair_sketches(spark, *((excerpt, book) for excerpt in excerpts))
    estimates = fingerprints.containment("one", "other"), fingerprints.likeness(
        "other", "one"
    )
    for pair_id, containment, similarity in pairs.select("pair", *estimates).collect():
        shingles = extract_shingles(excerpts[pair_id])
        assert (
            containment
            == similarity
            == pytest.approx(
                len(shingles & extract_shingles(book)) / len(shingles), abs=0.07
            )
        )


def test_merged_sketches_equal_sketch_of_union(spark):
    words = generate_text(3, 900).split()
    halves = " ".join(words[:504]), " ".join(words[500:])
    pairs = compute_pair_sketches(spark, halves, (" ".join(words).upper(), None))
    merged_df = pairs.select(
        fingerprints.sketch_to_hex(fingerprints.merge("one", "other"))
    )
    (first,), (second,) = merged_df.collect()
    assert first == second and len(first) % 16 == 0 < len(first)


def test_fingerprint_with_empty_sketch_matches_only_same_normalized_text(spark):
    texts = [
        (None, ""),
        ("", generate_text(4, 500)),
        ("red fox", " Red\nfox"),
        ("red fox", "blue owl"),
        ("red fox", ""),
        ("東" * 5000, "西" * 5000),
    ]
    pairs = create_df(
        spark, [(n, *pair) for n, pair in enumerate(texts)], "pair one other"
    )
    similarity = fingerprints.likeness(fingerprint("one"), fingerprint("other"))
    containment = fingerprints.containment(sketch("one"), sketch("other"))
    assert values(pairs.select("pair", similarity, containment)) == [
        (0, 1, None),
        (1, 0, None),
        (2, 1, None),
        (3, 0, None),
        (4, 0, None),
        (5, 0, None),
    ]


def test_empty_sketches_have_zero_similarity(spark):
    pairs = compute_pair_sketches(spark, ("red fox", "blue owl"))
    similarity = fingerprints.likeness("one", "other")
    assert pairs.select("one", "other", similarity).collect() == [([], [], 0)]


def test_estimates_document_containment_in_corpus(spark):
    corpus = documents(
        spark, [(1, generate_text(5, 2000)), (2, generate_text(6, 2000)), (3, None)]
    )
    rows = [
        (1, generate_text(5, 2000)),
        (2, generate_text(6, 2000)),
        (2, generate_text(7, 2000)),
        (3, ""),
        (None, generate_text(8, 99)),
    ]
    result_df = fingerprints.estimate_corpus_containment(documents(spark, rows), corpus)
    assert values(result_df, "doc_id", "round(containment, 1)") == [
        (None, 0),
        (1, 1),
        (2, 0.5),
        (3, None),
    ]
    assert fingerprints.estimate_corpus_containment(
        documents(spark, []), corpus
    ).isEmpty()
