"""Check that every job with an exact result matches its reference SQL statement."""

import pytest

from freightloom import catalog
from freightloom.statements import build_statement, find_statement_files
from tests.comparison import assert_matches_sql

JOBS = catalog.jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in find_statement_files()]
# The SQL for these two jobs returns no rows for an empty table; test_quality covers that case.
JOBS_REQUIRING_ROWS = ("profile_source_columns", "validate_source_tables")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), build_statement(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name not in JOBS_REQUIRING_ROWS]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), build_statement(name), empty_dir)


@pytest.mark.parametrize(
    "name", ["fact_supply_chain", "dim_products", "dim_suppliers", "kpi_slicer_cube"]
)
def test_matches_sql_on_sample_data_without_broadcasts(
    spark, small_dir, many_tasks, name
):
    assert_matches_sql(JOBS[name](spark, small_dir), build_statement(name), small_dir)


@pytest.fixture(scope="module")
def built_dir(spark, awkward_dir, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("built")
    JOBS["build_warehouse"](spark, awkward_dir, warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize(
    "name",
    [
        "clean_orders",
        "order_grain_fact",
        "star_wide_extract",
        "orphan_audit",
        "kpi_slicer_cube",
        "kpi_tier_matrix",
        "monthly_kpi_comparison",
        "dashboard_refresh",
        "supplier_scorecard",
        "rolling_supplier_on_time",
        "carrier_lane_scorecard",
        "order_stock_coverage",
        "inventory_health",
        "kpis_by_grain",
        "yearly_category_extract",
        "kpis_from_aggregates",
    ],
)
def test_matches_sql_on_built_warehouse(spark, awkward_dir, built_dir, name):
    assert_matches_sql(JOBS[name](spark, built_dir), build_statement(name), awkward_dir)
