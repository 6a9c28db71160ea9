"""Tests that approximate results stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from freightloom.estimates import jobs, sketches
from freightloom.operators.frequent import heavy_values
from freightloom.sources.tables import InputTables
from freightloom.warehouse.tables import Warehouse
from freightloom.warehouse.terms import IS_ON_TIME
from tests.awkward import MAX_DECIMAL
from tests.rows import values


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def orders(spark, folder):
    orders_df = Warehouse.open(spark, folder).dated_orders("supplier_country")
    return orders_df.selectExpr("*", f"{IS_ON_TIME} IS TRUE AS on_time").collect()


def test_distinct_counts(spark, folder, orders):
    groups = defaultdict(list)
    for row in orders:
        for period in (f"{row.order_date:%Y-%m}", str(row.order_date.year), "all"):
            groups[row.supplier_country, period].append(row)
    results = jobs.approx_distinct_rollup(spark, folder).collect()
    assert {(row[0], row[1]): row.order_count for row in results} == {
        k: len(g) for k, g in groups.items()
    }
    for country, period, _, product_count, supplier_count in results:
        for estimate, column in (
            (product_count, "product_id"),
            (supplier_count, "supplier_id"),
        ):
            exact_count = len({row[column] for row in groups[country, period]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.03)


def test_freight_quantiles(spark, folder, orders):
    groups = defaultdict(list)
    for row in orders:
        if (row.shipping_cost or 0) > 0:
            groups[row.shipping_mode, row.order_date.year].append(row.shipping_cost)
    results = jobs.approx_freight_quantiles(spark, folder).collect()
    assert len(results) == len(groups)
    for row in results:
        costs = groups[row.shipping_mode, row.calendar_year]
        assert (row.order_count, row.min_cost, row.max_cost) == (
            len(costs),
            min(costs),
            max(costs),
        )
        for column, quantile in sketches.QUANTILES.items():
            assert (
                sum(cost < row[column] for cost in costs)
                <= (quantile + 0.002) * len(costs) + 1
            )
            assert (
                sum(cost <= row[column] for cost in costs)
                >= (quantile - 0.002) * len(costs) - 1
            )


def test_freight_quantiles_do_not_overflow_at_max_decimal(spark):
    max_cost_df = spark.sql(
        f"SELECT 'sea' shipping_mode, current_date() order_date, {MAX_DECIMAL} shipping_cost"
    )
    assert values(sketches.freight_quantiles(max_cost_df), "p50_cost") == [
        (MAX_DECIMAL,)
    ]


def test_heavy_hitter_products(spark, folder):
    product_ids_df = (
        InputTables(spark, folder)["raw_orders"].select("product_id").dropna()
    )
    exact_counts = Counter(product_id for (product_id,) in product_ids_df.collect())
    total = exact_counts.total()
    results = jobs.approx_heavy_products(spark, folder).collect()
    assert {row.product_id for row in results} >= {
        key for key, n in exact_counts.items() if n >= 0.002 * total
    }
    for product_id, estimate, reported_total in results:
        assert reported_total == total and exact_counts[product_id] >= 0.0015 * total
        assert abs(estimate - exact_counts[product_id]) <= 0.0005 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    heavy_hitter_cases = "CASE WHEN id < 100000 THEN 'a' WHEN id < 100600 THEN 'b' WHEN id < 101040 THEN 'c'"
    df = (
        spark.range(300_000)
        .selectExpr(f"{heavy_hitter_cases} ELSE string(id) END AS v")
        .repartition(300)
    )
    (a, a_count, _), (b, b_count, _) = values(
        heavy_values(df, "v", share=0.002, error=0.0005)
    )
    assert (a, b) == ("a", "b")
    assert (a_count, b_count) == pytest.approx((100_000, 600), abs=150)


def test_stratified_audit_sample(spark, folder, orders):
    stratum_sizes = Counter(
        (row.supplier_country, row.order_date.year) for row in orders
    )
    sample = jobs.stratified_audit_sample(spark, folder).collect()
    sample_sizes = Counter((row.supplier_country, row.calendar_year) for row in sample)
    assert sample_sizes == {
        stratum: min(size, 100) for stratum, size in stratum_sizes.items()
    }
    assert len({row.order_id for row in sample}) == len(sample)
    estimate = sum(row.sample_weight * row.is_on_time for row in sample)
    tolerance = 2 * math.sqrt(
        sum(size**2 / sample_sizes[stratum] for stratum, size in stratum_sizes.items())
    )
    assert abs(estimate - sum(row.on_time for row in orders)) <= tolerance
