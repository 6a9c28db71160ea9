"""Test benchmark decontamination against a brute-force lookup of every document's n-grams."""

import re
from collections import defaultdict

import pyarrow as pa
import pytest

from freightloom.llm import decontamination
from freightloom.llm.words import Words
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    create_df,
    generate_text,
)
from tests.rows import values

BENCHMARK_ITEMS = [
    *(
        (item_id, generate_text(-item_id, 8 + 3 * item_id, "de"))
        for item_id in range(1, 13)
    ),
    (20, "Tiny, item!"),
    (20, "Tiny, item!"),
    (21, "tiny item"),
    (22, "É"),
    (23, "a" * 5000),
    (24, ""),
    (25, None),
    (26, "?!"),
    (None, "an item without an id"),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_contamination(doc_id, text):
    ngram_index = defaultdict(set)
    for item_id, item_text in BENCHMARK_ITEMS:
        words = tokenize(item_text)
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    words, hit_positions, item_ids = tokenize(text), set(), set()
    for start in range(len(words)):
        for end in range(start + 1, min(start + 10, len(words)) + 1):
            if (ngram := tuple(words[start:end])) in ngram_index:
                hit_positions.update(range(start, end))
                item_ids |= ngram_index[ngram]
    return (
        doc_id,
        len(words),
        sorted(hit_positions),
        sorted(str(matched_id) for matched_id in item_ids - {None}),
    )


@pytest.fixture
def benchmark(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id text")


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 8000])
def test_finds_all_matching_ngrams(spark, benchmark, broadcast_bytes):
    long_item = BENCHMARK_ITEMS[11][1].split()
    texts = [
        *(
            f"{generate_text(n, 20)} {BENCHMARK_ITEMS[n][1]}\n{BENCHMARK_ITEMS[11 - n][1]} {generate_text(n, 5)}"
            for n in range(12)
        ),
        *(
            replace_random_words(BENCHMARK_ITEMS[11][1], 0.08, seed)
            for seed in range(8)
        ),
        *(" -- ".join(long_item[5:end]) for end in (14, 15)),
        *("TINY_item", "tiny", "item", "tiny items", "é", "An item without an ID."),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = decontamination.find_contamination(
        documents(spark, rows).sort("doc_id"),
        benchmark,
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        result_df.select("doc.doc_id", "n_words", "hit_words", "item_ids").collect(),
        [compute_expected_contamination(*row) for row in rows],
    )


def test_hash_collision_is_not_a_match():
    hashes = Words([b"harmless"], None).hashes().view("i8")
    collision_table = pa.table(
        {"hash": hashes, "length": [1], "phrase": [b"other"], "item_id": ["1"]}
    )
    assert decontamination.BenchmarkIndex(collision_table).search([b"harmless"]) == [
        (1, [], [])
    ]


def test_removes_contaminated_documents_or_spans_and_preserves_clean_rows(
    spark, benchmark
):
    clean_rows = [
        (2, "nothing  here", *CONFLICTING_COLUMN_NAMES),
        (3, None, *CONFLICTING_COLUMN_NAMES),
    ]
    docs = documents(
        spark, [(1, "Ü tiny; item, then (TINY item)"), *(row[:2] for row in clean_rows)]
    )
    assert values(decontamination.drop_contaminated(docs, benchmark)) == clean_rows
    assert values(decontamination.remove_contaminated_spans(docs, benchmark)) == [
        (1, "Ü , then ()", *CONFLICTING_COLUMN_NAMES),
        *clean_rows,
    ]


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert decontamination.find_contamination(documents(spark, []), benchmark).isEmpty()
    result_df = decontamination.find_contamination(
        documents(spark, [(1, "a b")]), benchmark.limit(0)
    )
    assert values(result_df.drop("doc")) == [(2, [], [])]
