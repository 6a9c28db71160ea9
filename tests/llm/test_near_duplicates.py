"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from freightloom.llm import near_duplicates, runtime
from freightloom.llm.components import find_connected_components
from freightloom.llm.minhash import TensoredBands
from freightloom.llm.verification import BLOCK_SHINGLES
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.rows import values


def find_components_brute_force(rows, shingle_size):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(1, len(words) - shingle_size + 1))
        } - {()}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        if (
            None not in (left_id, right_id)
            and left_shingles
            and 5 * len(left_shingles & right_shingles)
            >= 4 * len(left_shingles | right_shingles)
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (i, len(shingles), min(components[i]), min(components[i]) == i)
        for i, shingles in shingle_sets
    ]


def make_numbered_words(first, last):
    return " ".join(f"w{number}" for number in range(first, last))


def corpus():
    """Build exact and borderline duplicates, a transitive chain, and texts sharing a passage."""
    base = generate_text(1, 200)
    passage = generate_text(2, 80)
    texts = [
        *[generate_text(3, 50)] * 20,
        generate_text(3, 50).upper().replace(" ", "\t "),
        *(replace_random_words(base, seed % 16 / 200, seed) for seed in range(80)),
        *(make_numbered_words(start, start + 100) for start in range(0, 300, 10)),
        *(f"{passage} {generate_text(seed, seed % 40)}" for seed in range(100, 160)),
        *("short", "SHORT", "short text", "É", "é"),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("size", "block"), [(2, 8000), (5, BLOCK_SHINGLES)])
def test_components_match_brute_force(spark, size, block):
    rows = corpus()
    components_df = near_duplicates.find_components(
        documents(spark, rows), size, block_shingles=block
    )
    assert_same_rows(components_df.collect(), find_components_brute_force(rows, size))


def test_keeps_one_row_per_component_with_inclusive_threshold(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_NUMBERS", 0)
    rows = [
        (1, make_numbered_words(0, 101)),
        (2, make_numbered_words(0, 81)),
        (3, make_numbered_words(200, 301)),
        (4, make_numbered_words(200, 280)),
        (5, "twice"),
        (5, "twice"),
        (6, None),
        (7, None),
        (None, "twice"),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        documents(spark, rows), shingle_words=2
    )
    assert_same_rows(
        deduplicated_df.collect(),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in set(rows) if row[0] != 2],
    )


def test_empty_input_has_no_components(spark):
    assert near_duplicates.find_components(documents(spark, [])).count() == 0


def test_half_key_collision_rate_at_threshold_matches_theory():
    bands = TensoredBands.for_similarity(0.8, miss_rate=1e-5)
    unions = np.random.default_rng(0).integers(0, 1 << 62, (4000, 100))
    collisions = bands.half_keys(list(unions[:, :90])) == bands.half_keys(
        list(unions[:, 10:])
    )
    probability = 0.8**bands.hashes_per_key
    assert collisions.mean() == pytest.approx(probability, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        48 * probability * (1 - probability), rel=0.15
    )
    assert (
        collisions[:, 0::2].any(axis=1).all() and collisions[:, 1::2].any(axis=1).all()
    )


def test_long_randomly_ordered_chain_forms_one_component(spark, tmp_path):
    chain = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(301, 300)]
    edges_df = spark.createDataFrame(edges, "doc_id long, other long")
    expected = [(vertex, 0) for vertex in range(1, 200)] + [(301, 300)]
    assert values(find_connected_components(edges_df, str(tmp_path))) == expected
