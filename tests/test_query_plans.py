"""Test the physical plan properties that the jobs need in order to scale."""

import re
from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest

from freightloom.functions.columns import with_columns
from freightloom.kpis import aggregates
from freightloom.kpis.measures import evaluate_measures
from freightloom.operators import joins, orphans
from freightloom.operators.joins import lookup_join
from freightloom.sources import layout
from freightloom.sources.store import Store
from freightloom.sources.tables import InputTables
from freightloom.warehouse.fact import FACT_TABLE
from freightloom.warehouse.star import get_or_create_star
from freightloom.warehouse.tables import Warehouse
from tests.comparison import assert_same_tables
from tests.rows import get_executed_plan, count_files_read


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return get_or_create_star(Warehouse(InputTables(spark, small_dir)), Store(spark))


@pytest.fixture
def eager_skew_handling(settings):
    """Scale the adaptive query execution (AQE) size thresholds down to fit the test data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def test_aqe_splits_skewed_lookup_join_but_not_plain_join(spark, eager_skew_handling):
    df = spark.range(60_000).selectExpr(
        "if(id < 20000, 0, id) AS k", "md5(string(id)) AS payload"
    )
    df = df.repartition(8, "payload").sortWithinPartitions("payload").dropDuplicates()
    lookup_df = spark.range(60_000).selectExpr("id DIV 50 AS k").groupBy("k").count()
    assert "skew=true" not in get_executed_plan(df.join(lookup_df, "k", "left"))
    assert "skew=true" in get_executed_plan(lookup_join(df, lookup_df, ["k"]))


@pytest.fixture
def skewed(spark, medium_dir):
    """Return a warehouse in which a third of the orders share one product, supplier and date."""
    inputs = InputTables(spark, medium_dir)
    hot_keys = {
        "product_id": "PRD-00000042",
        "supplier_id": "SUP-0000017",
        "order_date": "2024-03-05",
    }
    exprs = {
        name: f"if(load_seq < 8000, '{value}', {name})"
        for name, value in hot_keys.items()
    }
    return Warehouse(
        {**inputs, "raw_orders": with_columns(inputs["raw_orders"], **exprs)}
    )


def test_salting_balances_fact_joins_without_aqe_skew_handling(
    skewed, many_tasks, settings
):
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    for df in (skewed.orders, skewed.fact):
        partition_sizes = Counter(
            row.task for row in with_columns(df, task="spark_partition_id()").collect()
        )
        assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()
    assert get_executed_plan(skewed.fact).count("pmod(xxhash64(order_id") == 2


def test_fact_detects_hot_keys_once_and_avoids_supplier_shuffle(skewed, many_tasks):
    with patch.object(
        joins, "heavy_values", wraps=joins.heavy_values
    ) as heavy_values_spy:
        plan = get_executed_plan(skewed.fact_by_month())
    assert heavy_values_spy.call_count == 1
    assert not re.search(r"hashpartitioning\([^)]*supplier_id", plan)


def test_aqe_splits_unsalted_hot_key_in_every_join(skewed, eager_skew_handling):
    unsalted = skewed.with_orders(
        skewed.order_versions, like=skewed.order_versions.filter("false")
    )
    assert get_executed_plan(unsalted.fact).count("skew=true") == 3


def test_fact_needs_no_python_udfs_nested_loops_or_broadcasts(
    awkward_inputs, many_tasks
):
    with patch.object(orphans, "MAX_BROADCAST_KEY_BYTES", 0):
        fact = Warehouse(awkward_inputs).fact
    assert_same_tables(fact, Warehouse(awkward_inputs).fact)
    plan = get_executed_plan(fact)
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)
    assert re.search(r"WindowGroupLimit \[order_id.*Partial", plan)


def test_reports_prune_unused_tables_and_columns(awkward_inputs, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    warehouse = Warehouse(awkward_inputs)
    for report in (
        evaluate_measures(warehouse),
        warehouse.fact.select("order_id", "cost_of_goods_sold"),
    ):
        plan = get_executed_plan(report)
        assert "raw_orders" in plan
        assert not re.search("raw_inventory|tracking_number|product_name", plan)


def test_stored_star_schema_joins_only_requested_dimensions(star):
    assert "Join" not in get_executed_plan(
        evaluate_measures(star, ["gross_margin_pct"], ["calendar_year"])
    )
    assert (
        get_executed_plan(
            evaluate_measures(star, ["gross_margin_pct"], ["price_tier"])
        ).count("Join ")
        == 1
    )


def test_date_filters_prune_month_partitions(star):
    fact = star.tables[FACT_TABLE]
    assert count_files_read(fact, FACT_TABLE) == 36
    assert (
        count_files_read(
            layout.between_dates(fact, "date_sk", date(2024, 1, 31), date(2024, 3, 1)),
            FACT_TABLE,
        )
        == 3
    )
    assert (
        count_files_read(
            evaluate_measures(star, ["fact_rows"], slicers={"calendar_year": [2024]}),
            FACT_TABLE,
        )
        == 12
    )


def test_preaggregated_months_skip_fact_scan(spark, star):
    totals_df = Store(spark).save(totals=aggregates.build_monthly_aggregate(star))[
        "totals"
    ]
    result_df = aggregates.compute_measures_from_aggregates(
        totals_df, star, date(2025, 10, 3), ["calendar_year"]
    )
    assert count_files_read(result_df, FACT_TABLE) == 3
