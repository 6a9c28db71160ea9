"""Tests for maintenance jobs run in sequence against the same warehouse directory."""

import uuid
from datetime import date

import pytest

from freightloom.kpis import jobs as reports
from freightloom.kpis.aggregates import AGGREGATE_TABLE
from freightloom.plans import backfill, jobs, refresh
from freightloom.sources.layout import MONTH_PARTITION
from freightloom.sources.store import Store, partition_of
from freightloom.sources.tables import InputTables
from freightloom.statements import build_statement
from freightloom.warehouse import audit, views
from freightloom.warehouse.fact import FACT_TABLE
from freightloom.warehouse.jobs import publish_star_views
from freightloom.warehouse.star import AUDIT_TABLE, get_or_create_star
from freightloom.warehouse.tables import STAR_TABLES, Warehouse
from tests.comparison import assert_matches_sql, assert_same_tables
from tests.rows import count_files_read, get_file_mtimes, values
from tests.test_builds import MASTER_TABLES, make_change_record, order

AS_OF = date(2026, 1, 31)
DATE_COLUMNS = {
    "clean_orders": "order_date",
    "clean_inventory": "snapshot_date",
    FACT_TABLE: "date_sk",
}


def get_month_partitions(table):
    return sorted(map(partition_of, table.folders))


def assert_audit_is_current(store):
    assert_same_tables(store[AUDIT_TABLE], audit.orphan_audit(store[FACT_TABLE], store))


@pytest.fixture(scope="module")
def stages(spark, small_dir, tmp_path_factory):
    """Run four jobs against one directory and return the store snapshot after each."""
    folder = tmp_path_factory.mktemp("maintained")
    releases = []
    for job in (
        jobs.build_warehouse,
        jobs.recurring_load,
        jobs.restate_fact_prices,
        jobs.incremental_fact_refresh,
    ):
        job(spark, small_dir, folder)
        releases.append(Store(spark, folder))
    return releases


@pytest.fixture(scope="module")
def refreshed(stages):
    return stages[-1]


@pytest.fixture(scope="module")
def gated(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("gated")
    assert values(jobs.gated_release(spark, small_dir, folder), "published") == [
        (False,),
        (True,),
    ]
    return Store(spark, folder)


def test_refresh_preserves_loaded_orders_and_restated_prices(spark, small_dir, stages):
    initial, _, restated, refreshed = stages
    changes_df = InputTables(spark, small_dir)["order_changes"]
    before_df, after_df = (
        store[FACT_TABLE].join(changes_df, "order_id", "left_anti")
        for store in (restated, refreshed)
    )
    assert_same_tables(after_df, before_df)
    assert (
        not after_df.filter("date_sk >= '2025-11-03'")
        .join(initial[FACT_TABLE], "order_id", "left_anti")
        .isEmpty()
    )
    priced_fact_df = refreshed[FACT_TABLE].join(refreshed["dim_products"], "product_sk")
    assert priced_fact_df.filter(
        "NOT gross_expected_revenue <=> quantity_ordered * unit_price"
    ).isEmpty()
    rewritten = refreshed.tables[FACT_TABLE].without(restated.tables[FACT_TABLE])
    assert get_month_partitions(rewritten) == ["2025-11", "2025-12", "2026-01"]


def test_every_stage_preserves_partitioning_and_keeps_audit_current(stages):
    for store in stages:
        assert_audit_is_current(store)
        for table_name, date_column in DATE_COLUMNS.items():
            assert all(get_month_partitions(store.tables[table_name]))
            assert (
                store[table_name]
                .filter(f"NOT {MONTH_PARTITION} <=> left({date_column}, 7)")
                .isEmpty()
            )
        assert (
            store.tables["raw_orders_backup"] == stages[0].tables["raw_orders_backup"]
        )


def test_refresh_prunes_inventory_and_fact_partitions(spark, small_dir, monkeypatch):
    store, written_dfs = Store(spark), {}
    jobs.build.build_missing_tables(store, InputTables(spark, small_dir))
    original_write = store.write
    monkeypatch.setattr(
        store,
        "write",
        lambda name, df: original_write(name, written_dfs.setdefault(name, df)),
    )
    refresh.refresh_window(store, InputTables(spark, small_dir)["order_changes"], AS_OF)
    files_in_window = [
        f
        for f in store["clean_inventory"].inputFiles()
        if "=2025-11/" in f or "=2025-12/" in f
    ]
    assert (
        count_files_read(written_dfs[FACT_TABLE], "clean_inventory")
        == len(files_in_window)
        > 0
    )
    assert count_files_read(written_dfs[FACT_TABLE], FACT_TABLE) == 2
    assert not any(
        "raw_" in file or "=2024-" in file
        for file in written_dfs[AUDIT_TABLE].inputFiles()
    )


@pytest.mark.parametrize("name", ["refreshed", "gated"])
def test_report_totals_match_stored_fact_table(spark, request, name):
    store = request.getfixturevalue(name)
    expected = values(store[FACT_TABLE], "count(*)", "sum(quantity_ordered)")
    sum_exprs = "sum(fact_rows)", "sum(total_quantity_ordered)"
    assert values(reports.kpi_summary(spark, store.folder), sum_exprs[1]) == [
        expected[0][1:]
    ]
    assert values(reports.kpi_tier_matrix(spark, store.folder), *sum_exprs) == expected
    assert (
        values(
            reports.kpis_by_grain(spark, store.folder).filter("grain = 'fact'"),
            *sum_exprs,
        )
        == expected
    )

    extract_df = reports.yearly_category_extract(spark, store.folder, year=2024)
    fact_2024_df = store[FACT_TABLE].filter("year(date_sk) = 2024")
    assert values(extract_df, "sum(total_qty)") == values(
        fact_2024_df, "sum(quantity_ordered)"
    )
    assert count_files_read(extract_df, FACT_TABLE) == 12
    assert publish_star_views(spark, store.folder).count() == 120


def test_reports_preserve_gated_release_and_reuse_aggregates(spark, small_dir, gated):
    reports.dashboard_refresh(spark, small_dir, gated.folder)
    reports.kpis_from_aggregates(spark, small_dir, gated.folder)
    assert gated.tables.items() <= Store(spark, gated.folder).tables.items()

    mtimes_before = get_file_mtimes(gated.folder)
    rerun_df = reports.kpis_from_aggregates(spark, small_dir, gated.folder)
    assert values(rerun_df, "sum(fact_rows)") == [(gated[FACT_TABLE].count(),)]
    assert get_file_mtimes(gated.folder) == mtimes_before
    assert count_files_read(rerun_df, FACT_TABLE) == 3


@pytest.fixture
def corrected(inputs_of):
    return inputs_of(
        **MASTER_TABLES,
        raw_orders=[
            order("old", "2025-06-01"),
            order("fine", "2025-07-01"),
            order("new", "2025-12-01"),
        ],
        order_changes=[
            make_change_record(order("old", "2025-12-02", quantity=3)),
            make_change_record(order("new", "2025-12-01", quantity=5)),
            make_change_record(
                order("orphan", "2025-12-03", product=None, quantity=100)
            ),
        ],
    ).folder


def test_changed_month_is_reaggregated_and_strict_release_still_excludes_orphans(
    spark, tmp_path, corrected
):
    jobs.gated_release(spark, corrected, tmp_path, candidates=["strict"])
    reports.kpis_from_aggregates(spark, corrected, tmp_path)
    before = Store(spark, tmp_path).tables[AGGREGATE_TABLE]
    jobs.incremental_fact_refresh(spark, corrected, tmp_path)
    kpis_df = reports.kpis_from_aggregates(
        spark, corrected, tmp_path, detail_from=date(2026, 6, 1)
    )
    assert values(kpis_df, "total_quantity_ordered") == [(10,)]
    assert get_month_partitions(
        Store(spark, tmp_path).tables[AGGREGATE_TABLE].without(before)
    ) == ["2025-12"]


def test_backfill_repairs_drifted_partitions_and_is_idempotent(
    spark, tmp_path, corrected
):
    jobs.incremental_fact_refresh(spark, corrected, tmp_path)
    store = Store(spark, tmp_path)
    before = store.tables[FACT_TABLE]
    assert values(backfill.reconcile_fact(store)) == [
        ("old", "doubled", 2, 1, "2025-06", -1, -2, 1)
    ]
    assert get_month_partitions(before.without(store.tables[FACT_TABLE])) == ["2025-06"]
    assert_audit_is_current(store)
    assert jobs.reconcile_fact_history(spark, corrected, tmp_path).isEmpty()


def test_reprocessed_orphans_are_added_to_fact_exactly_once(
    spark, tmp_path, awkward_dir
):
    jobs.build_warehouse(spark, awkward_dir, tmp_path)
    first_run_df, second_run_df = (
        jobs.readmit_orphans(spark, awkward_dir, tmp_path) for _ in range(2)
    )
    assert first_run_df.count() > second_run_df.count()
    assert_same_tables(second_run_df, first_run_df.filter("outcome != 'readmitted'"))
    store = Store(spark, tmp_path)
    assert_matches_sql(
        Warehouse(store).fact, build_statement("fact_with_late_masters"), awkward_dir
    )
    assert_audit_is_current(store)


def test_catalog_views_expose_live_release_to_other_sessions(
    spark, tmp_path, corrected
):
    database = f"star_{uuid.uuid4().hex}"
    reader_session = spark.newSession()
    jobs.build_warehouse(spark, corrected, tmp_path / "a star", database=database)
    store = Store(spark, tmp_path / "a star")
    store.write(FACT_TABLE, store[FACT_TABLE])
    assert_same_tables(
        reader_session.table(f"{database}.{FACT_TABLE}"), Warehouse(store).fact
    )
    refreshed_df = jobs.incremental_fact_refresh(spark, corrected, store.folder)
    assert_same_tables(reader_session.table(f"{database}.{FACT_TABLE}"), refreshed_df)
    assert reader_session.table(f"{database}.stage_orders").count() == 4
    assert {view.name for view in reader_session.catalog.listTables(database)} == set(
        views.VIEWS
    )


def test_star_only_store_exposes_star_views_and_rejects_cleaning(
    spark, tmp_path, corrected
):
    star = get_or_create_star(Warehouse.open(spark, corrected), Store(spark, tmp_path))
    assert views.create_temp_views(star) == list(STAR_TABLES)
    with pytest.raises(ValueError, match="build it afresh"):
        jobs.clean_source_tables(spark, corrected, tmp_path)
