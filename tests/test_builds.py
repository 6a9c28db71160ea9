"""Tests for building, releasing and refreshing a stored warehouse."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from freightloom.functions.columns import with_columns
from freightloom.kpis import aggregates
from freightloom.plans import build, jobs, refresh, release
from freightloom.sources import layout
from freightloom.sources.store import Store
from freightloom.sources.tables import SchemaMismatch
from freightloom.statements import build_statement
from freightloom.warehouse import cleaning
from freightloom.warehouse.changes import ChangeLog, MergeOnReadOrders
from freightloom.warehouse.fact import FACT_TABLE
from freightloom.warehouse.star import get_or_create_star
from freightloom.warehouse.tables import Warehouse
from tests.comparison import assert_matches_sql, assert_same_tables
from tests.rows import get_file_mtimes, table, values, write_table

MASTER_TABLES = {
    "raw_products": table(
        "product_id unit_cost unit_price", ("P1", 1, 2), ("P2", 1, 2)
    ),
    "raw_suppliers": table("supplier_id", ("S1",)),
}


def order(order_id, order_date, product="P1", quantity=1):
    columns = "order_id product_id supplier_id order_date quantity_ordered"
    return table(columns, (order_id, product, "S1", order_date, quantity))[0]


def make_change_record(record, hour=0):
    return record | {
        "changed_at": datetime(2026, 1, 1, hour),
        "received_at": datetime(2026, 1, 2),
    }


class FailingFactStageBuild(build.WarehouseBuild):
    def write_stage(self, stage):
        if stage == "fact":
            self.store.write(
                FACT_TABLE,
                self.stage_tables(stage)[FACT_TABLE].filter(
                    "order_status = 'delivered'"
                ),
            )
            raise InterruptedError
        return super().write_stage(stage)


def test_interrupted_build_hides_partial_output_and_resumes_from_failed_stage(
    spark, tmp_path, awkward_inputs
):
    with pytest.raises(InterruptedError):
        FailingFactStageBuild.of_inputs(Store(spark, tmp_path), awkward_inputs).run()
    assert set(Store(spark, tmp_path)) == set(build.STAGES["backup"])
    mtimes_before = get_file_mtimes(tmp_path)

    resumed_build = build.WarehouseBuild.of_inputs(
        Store(spark, tmp_path), awkward_inputs
    )
    resumed_build.run()
    mtimes_after = get_file_mtimes(tmp_path)
    assert resumed_build.finished_stages() == {
        "backup": 1,
        "clean": 1,
        "dimensions": 1,
        "fact": 2,
    }
    assert mtimes_before.items() <= mtimes_after.items()
    changed_dirs = {
        path.relative_to(tmp_path).parts[0]
        for path in mtimes_after.keys() - mtimes_before.keys()
    }
    assert changed_dirs == {FACT_TABLE, build.AUDIT_TABLE, "_progress", "_releases"}

    jobs.build_warehouse(spark, awkward_inputs.folder, tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes_after
    assert_matches_sql(
        spark.sql(f"SELECT * FROM {FACT_TABLE}"),
        build_statement(FACT_TABLE),
        awkward_inputs.folder,
    )


def test_changed_inputs_trigger_rebuild_but_keep_original_backup(
    spark, tmp_path, inputs_of
):
    inputs = inputs_of(**MASTER_TABLES, raw_orders=[order("O1", "2025-01-01")])
    jobs.build_warehouse(spark, inputs.folder, tmp_path)
    write_table(
        Path(inputs.path("raw_orders")),
        "raw_orders",
        [order("O2", "2025-01-02"), order("O3", "soon")],
    )
    jobs.build_warehouse(spark, inputs.folder, tmp_path)

    store = Store(spark, tmp_path)
    assert values(store[FACT_TABLE], "order_id") == [("O2",)]
    assert values(store["raw_orders_backup"], "order_id") == [("O1",)]
    assert values(store[build.UNPARSEABLE_DATES]) == [
        ("raw_orders", 2, "order_date", "soon")
    ]


def test_build_rejects_missing_inputs_and_schema_mismatches(spark, tmp_path, inputs_of):
    inputs = inputs_of()
    mismatched_df = with_columns(
        inputs["raw_orders"], shipping_cost="double(shipping_cost)"
    ).drop("carrier_name")
    mismatched_df.limit(0).write.parquet(str(tmp_path / "retyped"))
    Path(inputs.path("raw_orders")).rename(tmp_path / "original")
    with pytest.raises(SchemaMismatch, match="raw_orders.parquet does not exist"):
        jobs.build_warehouse(spark, inputs.folder, tmp_path / "out")
    (tmp_path / "retyped").rename(inputs.path("raw_orders"))
    with pytest.raises(
        SchemaMismatch,
        match="carrier_name .* missing; raw_orders.shipping_cost .* double",
    ):
        jobs.build_warehouse(spark, inputs.folder, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_cleaned_tables_are_not_published_on_row_count_mismatch(
    spark, tmp_path, inputs_of, monkeypatch
):
    inputs = inputs_of(
        **MASTER_TABLES, raw_incidents=table("incident_id", ("I1",), ("I2",))
    )
    store = Store(spark, tmp_path).save(clean_incidents=spark.range(7))
    monkeypatch.setattr(
        cleaning, "clean_incidents", lambda raw_df: raw_df.filter("incident_id = 'I1'")
    )
    with pytest.raises(build.RowCountMismatch, match="raw_incidents"):
        build.clean_and_reconcile(store, inputs)
    assert Store(spark, tmp_path)["clean_incidents"].count() == 7


def test_earlier_loads_take_precedence_in_deduplication(spark, tmp_path, inputs_of):
    inputs = inputs_of(
        **MASTER_TABLES, raw_orders=[order("O1", "2025-01-01") | {"load_seq": 99}]
    )
    jobs.build_warehouse(spark, inputs.folder, tmp_path)
    store = Store(spark, tmp_path)
    for run in (1, 2):
        batch = [
            order(f"O{number}", "2025-01-01", quantity=10 * run)
            for number in range(run + 1, 0, -1)
        ]
        assert build.append_and_rebuild(store, inputs_of(raw_orders=batch)) == run
    assert values(store[FACT_TABLE], "order_id", "quantity_ordered") == [
        ("O1", 1),
        ("O2", 10),
        ("O3", 20),
    ]
    assert store["raw_orders_backup"].count() == 1


def test_release_with_orphan_keys_or_missing_rows_is_rejected(
    spark, tmp_path, inputs_of, monkeypatch
):
    valid = Warehouse(
        inputs_of(**MASTER_TABLES, raw_orders=[order("O1", "2025-01-01")])
    )
    orphaned = Warehouse(
        inputs_of(**MASTER_TABLES, raw_orders=[order("O2", "2025-01-01", product=None)])
    )
    store = Store(spark, tmp_path)
    assert release.publish_valid_candidates(
        store, {"orphaned": orphaned, "good": valid}
    ) == ["good"]
    monkeypatch.setattr(valid, "fact_by_month", lambda: valid.fact.filter("false"))
    assert release.publish_valid_candidates(store, {"lossy": valid}) == []

    decision_columns = (
        "attempt",
        "orphan_product_keys",
        "counts_match",
        "published",
        "live_release",
        "live_fact_rows",
    )
    assert values(release.read_release_decisions(store), *decision_columns) == [
        (1, 1, True, False, None, None),
        (2, 0, True, True, "good", 1),
        (3, 0, False, False, "good", 1),
    ]


def test_refresh_rewrites_only_partitions_in_window(spark, tmp_path, inputs_of):
    original_dates = {
        "old": "2025-06-01",
        "edge": "2025-11-02",
        "moves": "2025-12-10",
        "leaves": "2025-11-03",
    }
    updated_dates = {
        "old": "2025-06-01",
        "moves": "2026-01-31",
        "leaves": "2026-02-01",
        "new": "2025-11-03",
    }
    inputs = inputs_of(
        **MASTER_TABLES,
        raw_orders=[order(order_id, day) for order_id, day in original_dates.items()],
        order_changes=[
            make_change_record(order(order_id, day, quantity=5))
            for order_id, day in updated_dates.items()
        ],
    )
    store = Store(spark, tmp_path)
    build.build_missing_tables(store, inputs)
    june_partition = store.tables[FACT_TABLE].folders[0]
    for _ in range(2):
        refresh.refresh_window(store, inputs["order_changes"], date(2026, 1, 31))
        assert values(
            store[FACT_TABLE], layout.MONTH_PARTITION, "order_id", "quantity_ordered"
        ) == [
            ("2025-06", "old", 1),
            ("2025-11", "edge", 1),
            ("2025-11", "new", 5),
            ("2026-01", "moves", 5),
        ]
    assert (
        june_partition.endswith("2025-06")
        and june_partition in store.tables[FACT_TABLE].folders
    )
    assert values(store[refresh.OUT_OF_WINDOW_CHANGES], "order_id") == [
        ("leaves",),
        ("old",),
    ]
    assert values(store["dim_date"], "max(date_sk)") == [(date(2026, 1, 31),)]


def test_price_restatement_is_idempotent_and_ignores_stale_changes(
    spark, tmp_path, inputs_of
):
    orders = [
        order("O1", "2025-01-01", "P1", 10),
        order("O2", "2025-01-01", "P2"),
        order("O3", "2025-02-01", "P2"),
    ]
    store = Store(spark, tmp_path)
    product_keys = values(
        get_or_create_star(
            Warehouse(inputs_of(**MASTER_TABLES, raw_orders=orders)), store
        ).dim_products,
        "product_sk",
    )
    february_partition = store.tables[FACT_TABLE].folders[1]
    newer_batch = [
        make_change_record({"product_id": "P1", "unit_price": 7}, hour=5),
        make_change_record({"product_id": None}),
    ]
    older_batch = [
        make_change_record(
            {"change_seq": 9, "product_id": "P1", "unit_price": 3}, hour=4
        )
    ]

    fact_folders = set()
    for batch in (newer_batch, newer_batch, older_batch):
        refresh.apply_product_changes(
            store, inputs_of(product_changes=batch)["product_changes"]
        )
        fact_folders.add(tuple(store.tables[FACT_TABLE].folders))
    assert (
        len(fact_folders) == 1
        and february_partition in store.tables[FACT_TABLE].folders
    )
    assert values(store[FACT_TABLE], "order_id", "gross_projected_profit") == [
        ("O1", 70),
        ("O2", 1),
        ("O3", 1),
    ]
    assert values(store["dim_products"], "product_sk") == product_keys
    assert store[ChangeLog(store, "product").quarantine].count() == 1


def test_merge_on_read_is_unaffected_by_arrival_order_replays_failures_and_compaction(
    spark, awkward_inputs
):
    warehouse = Warehouse(awkward_inputs)
    changes_df = awkward_inputs["order_changes"]
    single_batch, incremental = (
        MergeOnReadOrders(
            Store(spark).save(**{MergeOnReadOrders.LOADED: warehouse.order_versions})
        )
        for _ in range(2)
    )
    single_batch.apply(changes_df)
    for predicate in ("change_seq >= 200", "change_seq < 250", "change_seq >= 200"):
        incremental.apply(changes_df.filter(predicate))
    with pytest.raises(PySparkException):
        incremental.apply(
            with_columns(changes_df, order_id="string(raise_error(string(change_seq)))")
        )
    incremental = MergeOnReadOrders(Store(spark, incremental.store.folder))
    assert_same_tables(incremental.versions(), single_batch.versions())
    incremental.compact()
    assert_same_tables(
        incremental.store[incremental.applied], single_batch.store[single_batch.applied]
    )
    assert_same_tables(
        incremental.store[incremental.quarantine],
        changes_df.filter("order_id IS NULL").distinct(),
    )


def test_aggregate_rebuild_updates_only_requested_month(spark, tmp_path, inputs_of):
    def make_warehouse(quantity):
        orders = [
            order(f"O{month}", f"2025-0{month}-01", quantity=quantity)
            for month in (1, 2)
        ]
        return Warehouse(inputs_of(**MASTER_TABLES, raw_orders=orders))

    store = Store(spark, tmp_path).save(
        **{
            aggregates.AGGREGATE_TABLE: aggregates.build_monthly_aggregate(
                make_warehouse(1)
            )
        }
    )
    aggregates.rebuild_months(store, make_warehouse(9), ["2025-02"])
    totals = values(
        store[aggregates.AGGREGATE_TABLE],
        aggregates.PERIOD_COLUMN,
        "total_quantity_ordered",
    )
    assert totals == [("2025-01", 1), ("2025-02", 9)]


def test_price_changes_update_product_master_and_reapply_after_rebuild(
    spark, tmp_path, inputs_of
):
    price_changes = [make_change_record({"product_id": "P1", "unit_price": 7})]
    inputs = inputs_of(
        **MASTER_TABLES,
        raw_orders=[order("O1", "2025-01-01")],
        product_changes=price_changes,
    )
    for _ in range(2):
        jobs.build_warehouse(spark, inputs.folder, tmp_path, afresh=True)
        report_df = jobs.restate_fact_prices(spark, inputs.folder, tmp_path)
        assert values(report_df, "old_revenue", "new_revenue") == [(2, 7)]
    assert values(Warehouse.open(spark, tmp_path).products, "unit_price") == [
        (2,),
        (7,),
    ]
