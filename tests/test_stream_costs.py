"""Check that a small micro-batch incurs little I/O even when the stored history is large."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from freightloom.sources.store import Store
from freightloom.sources.tables import InputTables
from freightloom.streaming.arrivals import (
    FactRowStream,
    IncidentMatchStream,
    ReorderAlertStream,
)
from freightloom.streaming.changes import ActiveOrderStream, KpiStream
from freightloom.warehouse.tables import Warehouse
from tests.rows import get_file_mtimes, table, write_inputs, write_table

SIZE = 100_000
DAYS = [str(date(2023, 1, 1) + timedelta(days=offset)) for offset in range(1000)]
ORDER_COLUMNS = "order_id product_id supplier_id order_date order_status"
CHANGE_TIMESTAMPS = {
    "changed_at": datetime(2026, 1, 2),
    "received_at": datetime(2026, 1, 2),
}


def orders(order_numbers):
    return table(
        ORDER_COLUMNS,
        *(
            (f"O{n:07d}", f"P{n % 100:02d}", "S", DAYS[n // 101], "pending")
            for n in order_numbers
        ),
    )


def incidents(order_numbers):
    return table(
        "incident_id order_id incident_date",
        *((f"I{n:07d}", f"O{n:07d}", DAYS[n // 101]) for n in order_numbers),
    )


HISTORICAL_TABLES = {
    "raw_products": table(
        "product_id reorder_point", *((f"P{n:02d}", 5) for n in range(100))
    ),
    "raw_suppliers": table("supplier_id", ("S",)),
    "raw_orders": orders(range(SIZE)),
    "raw_incidents": incidents(range(SIZE)),
    "raw_inventory": table(
        "product_id snapshot_date stock_on_hand",
        *(
            (f"P{n % 100:02d}", DAYS[n // 100], n // 100 % 9)
            for n in range(SIZE)
            if n != 50_007
        ),
    ),
    "order_changes": [
        record | CHANGE_TIMESTAMPS for record in orders(range(0, SIZE, 2))
    ],
}
# Each table has one row from the middle of the history, and most also have a new row.
SMALL_BATCH = {
    "raw_orders": orders([50_000, SIZE]),
    "raw_incidents": incidents([50_000, SIZE]),
    "raw_inventory": table(
        "product_id snapshot_date stock_on_hand", ("P07", DAYS[500], 99)
    ),
    "order_changes": [record | CHANGE_TIMESTAMPS for record in orders([50_001, SIZE])],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(
        InputTables(
            spark, write_inputs(tmp_path_factory.mktemp("long"), **HISTORICAL_TABLES)
        )
    )


def count_rows_read_by_stage(spark):
    """Return the input row count of each recent stage, after pruning and data skipping."""
    jvm_sc = spark.sparkContext._jsc.sc()
    java_util = spark._jvm.java.util
    jvm_sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = jvm_sc.statusStore().stageList(
        None, False, False, no_quantiles, java_util.ArrayList()
    )
    recent_stages = map(stages.apply, range(min(stages.size(), 400)))
    return {stage.stageId(): stage.inputRecords() for stage in recent_stages}


@pytest.mark.parametrize(
    ("make_job", "streamed"),
    [
        (FactRowStream, ["raw_orders"]),
        (KpiStream, ["order_changes"]),
        (partial(ActiveOrderStream, buckets=64), ["order_changes"]),
        (ReorderAlertStream, ["raw_inventory"]),
        (lambda store, _: IncidentMatchStream(store), ["raw_orders", "raw_incidents"]),
    ],
    ids=[
        "fact rows",
        "live measures",
        "active orders",
        "reorder alerts",
        "incident match",
    ],
)
def test_small_batch_has_bounded_io(
    spark, tmp_path, warehouse, settings, make_job, streamed
):
    # Lower the broadcast threshold and Parquet page row limit to simulate a large history.
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "32k",
            "parquet.page.row.count.limit": "500",
        }
    )
    job = make_job(Store(spark, tmp_path / "store"), warehouse)
    for batch_index, batch_tables in enumerate([HISTORICAL_TABLES, SMALL_BATCH]):
        stages_before, files_before = count_rows_read_by_stage(spark), get_file_mtimes(
            job.store.folder
        )
        for name in streamed:
            write_table(
                tmp_path / f"landing/{name}/{batch_index}.parquet",
                name,
                batch_tables[name],
            )
        job.drain(tmp_path / "landing")

    rows_read = [
        count
        for stage_id, count in count_rows_read_by_stage(spark).items()
        if stage_id > max(stages_before)
    ]
    new_files = get_file_mtimes(job.store.folder).keys() - files_before.keys()
    assert 0 < sum(rows_read) < SIZE / 10
    assert 0 < sum(path.suffix == ".parquet" for path in new_files) <= 6
