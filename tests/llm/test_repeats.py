"""Test duplicate span removal against a brute-force index of every sliding window."""

import random

import numpy as np
import pytest

from freightloom.llm import exchange, radix, repeats
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.rows import values


def compute_expected_repeats(rows, window):
    texts = [(np.inf if i is None else i, i, (text or "").encode()) for i, text in rows]
    min_ranks = {}
    for rank, _, text in texts:
        for start in range(len(text) - window + 1):
            key = text[start : start + window]
            min_ranks[key] = min(rank, min_ranks.get(key, rank))
    results = []
    for rank, doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if min_ranks[text[start : start + window]] < rank:
                duplicate_mask[start : start + window] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return results


def run_repeat_removal(spark, rows, **options):
    results = repeats.remove_duplicate_spans(
        documents(spark, rows), **options
    ).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(list, row.spans)), row.kept)
        for row in results
    ]


def corpus():
    base = generate_text(1, 300, "de")
    passage = generate_text(2, 30, "ru")
    texts = [
        *[base] * 5,
        *(replace_random_words(base, 0.03, seed) for seed in range(10)),
        *(
            f"{generate_text(seed, seed % 30)}{passage}{generate_text(-seed, seed % 7)}"
            for seed in range(100, 400)
        ),
        *(generate_text(9008, 30_000)[start : start + 40_000] for start in (0, 30_001)),
        *("a" * 49, "a" * 50, "b" + "a" * 200, "again " * 30, "ab" * 100, "ba" * 100),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("window", "passes"), [(50, 4), (3, 1), (21, 2), (130, 1)])
def test_removed_spans_match_brute_force(spark, window, passes):
    rows = corpus()
    assert_same_rows(
        run_repeat_removal(spark, rows, window=window, passes=passes),
        compute_expected_repeats(rows, window),
    )


def test_redistributing_windows_of_skewed_shards_does_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(
        repeats.RecordLayout, "overloads", lambda _, sample, n: np.arange(n) % 3
    )
    rows = corpus()
    assert_same_rows(
        run_repeat_removal(spark, rows, passes=2), compute_expected_repeats(rows, 50)
    )


def test_shard_size_stays_bounded_as_corpus_grows(spark, monkeypatch):
    monkeypatch.setattr(exchange, "SHARD_BYTES", 50_000)
    for num_docs in (50, 400):
        docs = documents(
            spark, [(seed, generate_text(seed, 300)) for seed in range(num_docs)]
        )
        docs = docs.selectExpr("doc_id AS owner", "0L AS version", "text")
        suffix_sort = repeats.SuffixSort.sized_for(docs, window=50, passes=2)
        size_expr = " + ".join(f"length({name})" for name in suffix_sort.layout.fields)
        row_sizes = (
            suffix_sort.deal(docs, turn=1)
            .selectExpr("shard", f"{size_expr} AS size")
            .toPandas()
        )
        assert 40_000 < row_sizes.groupby("shard")["size"].sum().max() < 75_000


def test_shard_size_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(exchange, "SHARD_BYTES", 50_000)
    rows = corpus()
    assert_same_rows(
        run_repeat_removal(spark, rows, passes=2), compute_expected_repeats(rows, 50)
    )


def test_windows_do_not_cross_documents_and_first_document_keeps_internal_repeats(
    spark,
):
    rows = [
        (1, "abcabcabc"),
        (2, "defg"),
        (3, "abcdef"),
        (4, "-bcab-defg"),
        (5, "cabcdefg"),
    ]
    result_df = repeats.remove_duplicate_spans(
        documents(spark, rows).coalesce(1), window=4, passes=1
    )
    assert values(result_df, "doc_id", "string(kept)") == [
        *rows[:3],
        (4, "--"),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(spark, [], passes=1) == []


def test_suffix_comparison_ignores_bytes_beyond_depth():
    data = b"abcdeX abcdeY abcdZ  abcdeX" + radix.PADDING
    starts = np.array([0, 7, 14, 21])
    doc_ids = np.array([5, 9, 9, 5])
    is_duplicate = radix.mark_duplicate_suffixes(
        data, starts, 5, doc_ids, leads=np.zeros(4, int)
    )
    assert is_duplicate.tolist() == [False, True, False, False]
