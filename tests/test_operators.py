"""Test the generic operators against brute-force results on data with a hot key and null keys."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from freightloom.operators import ordered
from freightloom.operators.batches import batch_number
from freightloom.operators.components import connected_components
from freightloom.operators.dedup import keep_first
from freightloom.operators.frames import union_with_source_label, create_literal_df
from freightloom.operators.imputation import impute_median
from freightloom.operators.joins import SaltingStrategy, left_join_children, lookup_join
from freightloom.operators.orphans import drop_orphans
from freightloom.operators.sampling import stratified_sample
from tests.comparison import assert_same_rows
from tests.rows import table, values


@pytest.fixture
def frame(spark):
    def create_df(schema, *rows):
        names = " ".join(column.split()[0] for column in schema.split(","))
        return create_literal_df(spark, table(names, *rows), schema)

    return create_df


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 4 + list("abcdefghij")
    return [
        (
            rng.choice(keys),
            seq,
            rng.randint(-5, 9),
            rng.choice(["x"] * 12 + ["y", None]),
        )
        for seq in rng.sample(range(-500, 2000), 600)
    ]


@pytest.fixture
def rows(frame, records):
    return frame("k string, seq bigint, n int, label string", *records).repartition(5)


@pytest.fixture(scope="module")
def groups(records):
    """Return the records grouped by key and sorted by ``seq``."""
    grouped = defaultdict(list)
    for record in sorted(records, key=lambda record: record[1]):
        grouped[record[0]].append(record)
    return grouped


def assign_sequence_blocks(df, bits):
    """Assign blocks by ``seq`` so that small groups are split as well as large ones."""
    return df.selectExpr("*", f"shiftright(seq, {bits}) AS {ordered.BLOCK_COLUMN}")


def test_keep_first_with_and_without_sort(rows, groups):
    assert_same_rows(
        keep_first(rows, ["k"], ["seq"]).collect(), (g[0] for g in groups.values())
    )
    assert_same_rows(
        keep_first(rows, ["k"], ["seq DESC"]).collect(),
        (g[-1] for g in groups.values()),
    )
    numeric_df = rows.selectExpr("k", "seq", "if(n > 2, n, NULL) AS n")
    expected = (
        (k, seq, n if n > 2 else None) for (k, seq, n, _), *_ in groups.values()
    )
    assert_same_rows(keep_first(numeric_df, ["k"], ["seq"]).collect(), expected)


@pytest.mark.parametrize("cut", ["by range", "by sequence"])
def test_running_totals_span_block_boundaries(rows, groups, many_tasks, cut):
    if cut == "by range":
        blocks = ordered.assign_range_blocks(rows, ["k"], ["seq"])
    else:
        blocks = assign_sequence_blocks(rows, bits=6)
    assert (
        blocks.filter("k = 'hot'").select(ordered.BLOCK_COLUMN).distinct().count() >= 3
    )
    expected = [
        (*record, running_total, sum(row[2] for row in group))
        for group in groups.values()
        for record, running_total in zip(
            group, itertools.accumulate(row[2] for row in group)
        )
    ]
    assert_same_rows(
        ordered.running_totals(blocks, ["k"], ["seq"], so_far="n").collect(), expected
    )


def test_pareto_ranks_globally_with_many_ties(rows, records, many_tasks):
    ranking = sorted(records, key=lambda record: (-record[2], record[1]))
    totals = list(itertools.accumulate(record[2] for record in ranking))
    expected = [
        (*record, index + 1, totals[index], totals[-1])
        for index, record in enumerate(ranking)
    ]
    assert_same_rows(ordered.pareto(rows, [], "n", "seq").collect(), expected)


def test_group_medians(rows, groups, many_tasks):
    blocks = ordered.assign_range_blocks(rows, ["k"], ["n", "seq"])
    expected = [
        (k, len(g), float(statistics.median(r[2] for r in g)))
        for k, g in groups.items()
    ]
    assert_same_rows(
        ordered.group_medians(blocks, ["k"], ["n", "seq"]).collect(), expected
    )


@pytest.mark.parametrize("bits", [3, 6, 20])
def test_consecutive_runs_are_merged_across_blocks(rows, groups, bits):
    expected = []
    for key, group in groups.items():
        runs = [
            list(run)
            for _, run in itertools.groupby(group, key=lambda record: record[3])
        ]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (key, n + 1, run[0][3], len(run), *starts[n : n + 2])
            for n, run in enumerate(runs)
        ]
    blocks = assign_sequence_blocks(rows, bits)
    assert_same_rows(
        ordered.find_consecutive_runs(blocks, ["k"], ["seq"], "label").collect(),
        expected,
    )


def test_lookup_join_is_null_safe_only_when_enabled(frame):
    left = frame("k string", ("a",), ("b",), (None,))
    right = frame("k string, v int", ("a", 1), (None, 2))
    assert values(lookup_join(left, right, ["k"])) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]
    assert values(lookup_join(left, right, ["k"], "inner", nulls_match=True)) == [
        (None, 2),
        ("a", 1),
    ]
    assert values(lookup_join(left, right, ["k"], "left_anti", nulls_match=True)) == [
        ("b",)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_join_matches_unsalted_join(
    frame, rows, many_tasks, how, nulls_match
):
    lookup = frame(
        "k string, v int", ("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)
    )
    unsalted = rows.join(
        lookup.toDF("m", "v"), expr("k <=> m" if nulls_match else "k = m"), how
    )
    salted = lookup_join(
        rows,
        lookup,
        ["k"],
        how,
        nulls_match=nulls_match,
        spread=SaltingStrategy(rows, "seq"),
    )
    assert_same_rows(salted.collect(), unsalted.drop("m").collect())


def test_salted_child_join_matches_unsalted_join(frame, rows, many_tasks):
    parents = frame(
        "k string, p int", ("hot", 1), ("a", 2), ("childless", 3), (None, 4)
    )
    salted = left_join_children(parents, rows, "k", "seq", children_per_salt=5)
    assert_same_rows(salted.collect(), parents.join(rows, "k", "left").collect())
    assert len(set(values(salted.filter("k = 'hot'"), "spark_partition_id()"))) >= 6


@pytest.mark.parametrize(
    ("master", "strict", "kept"),
    [
        (["a", "a"], False, [None, "a"]),
        (["a", None], False, [None, "A", "a"]),
        ([], False, []),
        (["a", None], True, ["a"]),
    ],
)
def test_drop_orphans_follows_sql_not_in_semantics(frame, master, strict, kept):
    children = frame("k string", ("a",), ("A",), (None,))
    parents = frame("k string", *((key,) for key in master))
    assert values(drop_orphans(children, parents, "k", strict=strict)) == [
        (key,) for key in kept
    ]


@pytest.mark.parametrize(
    ("known", "fallback", "filled"),
    [
        ([2, 3], None, 2),
        ([3, 4], None, 4),
        ([-2, -3], 0, -2),
        ([1, 1, 9], None, 1),
        ([], None, None),
        ([], 0, 0),
    ],
)
def test_imputed_median_is_exact_and_rounds_half_to_even(
    frame, known, fallback, filled
):
    df = frame(
        "wanted boolean, days int", (True, None), *((False, value) for value in known)
    )
    assert values(
        impute_median(df, "days", fallback=fallback).filter("wanted"), "days"
    ) == [(filled,)]


def test_connected_components_of_long_chain_star_and_isolated_vertex(frame):
    expected = [[f"c{n}" for n in range(120)], [f"s{n}" for n in range(50)], [""]]
    edges = [
        *itertools.pairwise(expected[0]),
        *(("s7", leaf) for leaf in expected[1]),
        ("", ""),
    ]
    components = defaultdict(list)
    for vertex, root in values(
        connected_components(frame("a string, b string", *edges, *edges))
    ):
        components[root].append(vertex)
    assert sorted(components.values()) == sorted(map(sorted, expected))


@pytest.mark.parametrize("limit_threshold", ["1000", "1"])
def test_stratified_sample_has_exact_size_and_is_deterministic(
    rows, groups, settings, limit_threshold
):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": limit_threshold})
    sample = stratified_sample(rows, ["k"], "seq", 25, seed=4).collect()
    assert Counter(row.k for row in sample) == {
        k: min(len(g), 25) for k, g in groups.items()
    }
    assert sum(row.sample_weight for row in sample) == pytest.approx(600)
    assert_same_rows(
        stratified_sample(rows.repartition(2), ["k"], "seq", 25, seed=4).collect(),
        sample,
    )
    assert set(stratified_sample(rows, ["k"], "seq", 25, seed=5).collect()) != set(
        sample
    )


def test_batches_are_consecutive_and_of_similar_size(rows):
    batches = [
        batch
        for _, batch in values(
            rows.withColumn("b", batch_number(rows, "seq", 3)), "seq", "b"
        )
    ]
    assert batches == sorted(batches)
    assert all(170 <= batches.count(batch) <= 230 for batch in range(3))


def test_union_aligns_columns_by_name(frame):
    tables = {
        "old": frame("a int, b int", (1, 2), (1, 2)),
        "new": frame("c int, a int", (3, 4)),
    }
    assert values(union_with_source_label(tables, "t")) == [
        ("new", 4, None, 3),
        *[("old", 1, 2, None)] * 2,
    ]
