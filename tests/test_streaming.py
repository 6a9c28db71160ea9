"""Check that streams restarted between uneven micro-batches match their batch equivalents."""

from collections import defaultdict
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from freightloom.inventory import stock
from freightloom.kpis.measures import FACT_MEASURES, evaluate_measures
from freightloom.operators.joins import fits_broadcast
from freightloom.sources.scratch import materialize
from freightloom.sources.store import Store
from freightloom.streaming import enrichment
from freightloom.streaming.arrivals import (
    FactRowStream,
    IncidentMatchStream,
    ReorderAlertStream,
)
from freightloom.streaming.changes import (
    ActiveOrderStream,
    HourlyActivityStream,
    KpiStream,
)
from freightloom.warehouse import changes
from freightloom.warehouse.cleaning import read_dates
from freightloom.warehouse.tables import Warehouse
from freightloom.warehouse.terms import IS_ACTIVE
from tests.comparison import assert_same_rows, assert_same_tables
from tests.rows import get_executed_plan, values, write_table

BATCH_RANGES = ((0, 0.5), (0.5, 0.6), (0.6, 1))


@pytest.fixture
def land(tmp_path, awkward_tables):
    def write_landing_batch(name, batch_index):
        records = sorted(
            awkward_tables[name],
            key=lambda row: row.get("received_at") or row["load_seq"],
        )
        start, end = (
            int(fraction * len(records)) for fraction in BATCH_RANGES[batch_index]
        )
        write_table(
            tmp_path / "landing" / name / f"{batch_index}.parquet",
            name,
            records[start:end],
        )
        return tmp_path / "landing"

    return write_landing_batch


@pytest.fixture
def replay(spark, tmp_path, land):
    def replay_batches(make_job, *table_names):
        for batch_index in range(len(BATCH_RANGES)):
            landing_dir = [land(name, batch_index) for name in table_names][0]
            job = make_job(Store(spark, tmp_path / "store"))
            job.drain(landing_dir)
        return job

    return replay_batches


@pytest.fixture
def warehouse(awkward_inputs):
    return Warehouse(awkward_inputs)


@pytest.fixture
def merged(warehouse, awkward_inputs):
    latest_df = changes.get_latest_changes(
        read_dates(awkward_inputs["order_changes"]), "order_id"
    )
    return warehouse.with_orders(
        changes.upsert_rows(warehouse.order_versions, latest_df, "order_id")
    )


def test_fact_row_stream_matches_batch(replay, warehouse):
    assert_same_tables(
        replay(partial(FactRowStream, warehouse=warehouse), "raw_orders").result(),
        warehouse.fact,
    )


def test_reorder_alert_stream_matches_batch(replay, warehouse):
    positions_df = (
        stock.drop_null_keys(warehouse.inventory)
        .join(warehouse.products.select("product_id", "reorder_point"), "product_id")
        .selectExpr(
            "product_id",
            "snapshot_date",
            f"{stock.POSITION_UNITS} AS position_units",
            "reorder_point",
        )
    )
    job = replay(partial(ReorderAlertStream, warehouse=warehouse), "raw_inventory")
    assert_same_tables(job.result(), stock.reorder_alerts(positions_df))


def test_incident_match_stream_matches_batch(replay, warehouse):
    job = replay(IncidentMatchStream, "raw_orders", "raw_incidents")
    job.close()
    orders_by_id = {
        row.order_id: row
        for row in warehouse.order_versions.collect()
        if row.order_id is not None
    }
    expected = []
    for incident in warehouse.incidents.collect():
        order = orders_by_id.get(incident.order_id)
        has_dates = order and order.order_date and incident.incident_date
        lag_days = (incident.incident_date - order.order_date).days if has_dates else -1
        match = (
            (True, order.supplier_id, lag_days)
            if 0 <= lag_days <= 90
            else (False, None, None)
        )
        expected.append((incident.load_seq, *match))
    assert_same_rows(
        values(job.result(), "load_seq", "matched", "supplier_id", "days_after_order"),
        expected,
    )
    assert (
        0
        < job.store[job.UNMATCHED].count()
        == sum(not row[1] for row in expected)
        < len(expected)
    )


def test_active_order_stream_matches_batch(replay, warehouse, merged):
    actual_df = (
        replay(partial(ActiveOrderStream, warehouse=warehouse), "order_changes")
        .result()
        .drop("days_overdue")
    )
    assert_same_tables(
        actual_df, merged.orders.filter(IS_ACTIVE).select(actual_df.columns)
    )


def test_kpi_stream_matches_batch(replay, warehouse, merged):
    actual_df = replay(
        partial(KpiStream, warehouse=warehouse), "order_changes"
    ).result()
    assert_same_tables(
        actual_df,
        evaluate_measures(merged, ["fact_rows", *FACT_MEASURES], KpiStream.GROUPS),
    )


def compute_expected_hourly_counts(change_log):
    counts = defaultdict(lambda: [0, 0, 0])
    for row in {row["change_seq"]: row for row in change_log}.values():
        status = row["order_status"] and row["order_status"].strip(" ").lower()
        totals = counts[
            row["changed_at"].replace(minute=0, second=0, microsecond=0), status
        ]
        if row["received_at"] - row["changed_at"] > timedelta(hours=48):
            totals[2] += 1
        else:
            totals[0] += 1
            totals[1] += row["quantity_ordered"] or 0
    return [(*key, *totals) for key, totals in counts.items()]


def test_hourly_activity_stream_matches_batch(replay, awkward_tables):
    job = replay(HourlyActivityStream, "order_changes")
    expected = compute_expected_hourly_counts(awkward_tables["order_changes"])
    assert_same_rows(job.result().collect(), expected)
    assert job.store[job.LATE].count() == sum(row[-1] for row in expected)


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, land, awkward_tables, published
):
    class CrashingStream(HourlyActivityStream):
        def apply_once(self, batch, batch_id):
            if published:
                super().apply_once(batch, batch_id)
            else:
                self.write_batch(batch)
            raise InterruptedError

    landing_dir = land("order_changes", 0)
    with pytest.raises(StreamingQueryException):
        CrashingStream(Store(spark, tmp_path / "store")).drain(landing_dir)
    land("order_changes", 1)
    land("order_changes", 2)
    job = HourlyActivityStream(Store(spark, tmp_path / "store"))
    job.drain(landing_dir)
    assert_same_rows(
        job.result().collect(),
        compute_expected_hourly_counts(awkward_tables["order_changes"]),
    )


def test_stream_restart_fails_when_checkpoint_is_missing(spark, tmp_path, land):
    landing_dir = land("order_changes", 0)
    HourlyActivityStream(Store(spark, tmp_path / "store")).drain(landing_dir)
    (tmp_path / "store/_stream").rename(tmp_path / "misplaced")
    with pytest.raises(RuntimeError, match="saved progress"):
        HourlyActivityStream(Store(spark, tmp_path / "store")).drain(landing_dir)


@pytest.mark.parametrize("master", ["plain", "with a null id", "without a match"])
def test_small_batch_joins_large_tables_without_shuffling_them(
    spark, inputs_of, awkward_tables, monkeypatch, master
):
    products_by_case = {
        "plain": awkward_tables["raw_products"],
        "with a null id": [*awkward_tables["raw_products"], {"load_seq": -5000}],
        "without a match": [{"product_id": "never ordered"}],
    }
    full_warehouse = Warehouse(
        inputs_of(**awkward_tables | {"raw_products": products_by_case[master]})
    )
    store = Store(spark).save(**full_warehouse.clean_tables())
    orders_df = materialize(
        full_warehouse.order_versions.filter("order_status = 'pending'")
    )
    monkeypatch.setattr(enrichment, "fits_broadcast", lambda df: df is orders_df)
    with enrichment.warehouse_around(
        orders_df, store, batch=orders_df
    ) as pruned_warehouse:
        assert_same_tables(
            pruned_warehouse.fact, full_warehouse.with_orders(orders_df).fact
        )
        assert 0 < pruned_warehouse.incidents.count() < full_warehouse.incidents.count()
    plan = get_executed_plan(
        enrichment.filter_for_orders(
            "clean_incidents", store["clean_incidents"], orders_df
        )
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_micro_batch_has_size_estimate_and_uses_aqe(spark, tmp_path, land):
    check_results = []

    class SpyStream(HourlyActivityStream):
        def write_batch(self, batch):
            check_results.extend(
                [
                    fits_broadcast(batch),
                    "AdaptiveSparkPlan" in get_executed_plan(batch.distinct()),
                ]
            )
            return []

    SpyStream(Store(spark, tmp_path / "store")).drain(land("order_changes", 0))
    assert check_results == [True, True]
    assert not fits_broadcast(spark.range(10**9))


def test_stream_compacts_appends_periodically(spark, tmp_path, awkward_tables):
    change_log = awkward_tables["order_changes"]
    job = HourlyActivityStream(Store(spark, tmp_path / "store"))
    job.appends_per_merge = 2
    folder_counts = []
    for batch_index in range(5):
        write_table(
            tmp_path / f"order_changes/{batch_index}.parquet",
            "order_changes",
            change_log[batch_index::5],
        )
        job.drain(tmp_path)
        folder_counts.append(len(job.store.tables[job.SEEN].folders))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert_same_rows(job.result().collect(), compute_expected_hourly_counts(change_log))
