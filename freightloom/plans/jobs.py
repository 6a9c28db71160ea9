"""Jobs that build and maintain a stored warehouse.

Jobs can run in sequence against the same output folder. Each job uses the tables already stored
there, first building only the missing ones from the inputs.
"""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightloom.functions.columns import named
from freightloom.operators.batches import batch_number
from freightloom.operators.frames import union_with_source_label, union_tables
from freightloom.plans import backfill, build, readings, refresh, release
from freightloom.schemas import ORDER_COLUMNS
from freightloom.sources import exports
from freightloom.sources.backups import backup_tables
from freightloom.sources.layout import MONTH_PARTITION
from freightloom.sources.scratch import materialize
from freightloom.sources.store import Store
from freightloom.sources.tables import InputTables, open_tables
from freightloom.warehouse.changes import MergeOnReadOrders
from freightloom.warehouse.fact import FACT_TABLE
from freightloom.warehouse.star import arranged
from freightloom.warehouse.tables import Warehouse
from freightloom.warehouse.views import create_persistent_views, create_temp_views

# Maps each release candidate to whether it drops orders with a null foreign key.
CANDIDATE_IS_STRICT = {"strict": True, "default": False}


def build_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    afresh: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Back up and clean the five source tables, build and audit the star schema, and create views.

    An interrupted build resumes where it stopped, and unchanged inputs are not rebuilt unless
    ``afresh`` is set. Orphans are reported in the returned summary and don't fail the run. If
    ``database`` is given, the views are also registered in the catalog for other sessions to use.
    """
    store = Store(spark, output_dir)
    build.WarehouseBuild.of_inputs(store, InputTables(spark, input_dir)).run(
        afresh=afresh
    )
    create_temp_views(Warehouse.of_store(store))
    if database:
        create_persistent_views(store, database)
    return build.table_summary(store)


def maintain_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2026, 1, 31),
    days: int = 90,
) -> DataFrame:
    """Build, load exports, restate prices and refresh orders; report the state after each stage."""
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    stages = {
        "build": lambda: build.WarehouseBuild.of_inputs(store, inputs).run(),
        "load": lambda: build.append_and_rebuild(store, _parse_exports(inputs)),
        "prices": lambda: refresh.apply_product_changes(
            store, inputs["product_changes"]
        ),
        "refresh": lambda: refresh.refresh_window(
            store, inputs["order_changes"], as_of, days
        ),
    }
    states = []
    for stage_no, (name, run_stage) in enumerate(stages.items(), start=1):
        run_stage()
        state = readings.warehouse_state(store)
        states.append(
            state.selectExpr(f"{stage_no} AS stage_no", f"'{name}' AS stage_name", "*")
        )
    return union_tables(states)


def share_star_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    database: str = "supply_chain",
) -> DataFrame:
    """Build the star schema, register it in a catalog database and restate its prices.

    Returns volume and revenue as read by a separate session before and after the restatement.
    """
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    build.WarehouseBuild.of_inputs(store, inputs).run()
    create_persistent_views(store, database)
    reader_session = spark.newSession()
    initial = store.write(
        "catalog_reading", readings.revenue_by_tier(reader_session, database)
    )
    refresh.apply_product_changes(store, inputs["product_changes"])
    restated = store.write(
        "catalog_reading", readings.revenue_by_tier(reader_session, database)
    )
    return union_with_source_label(
        store.read_all({"built": initial, "restated": restated}), "reading"
    )


def clean_source_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five cleaned tables after reconciling their row counts with the raw tables."""
    store = Store(spark, output_dir)
    build.clean_and_reconcile(store, InputTables(spark, input_dir))
    return store[build.ROW_RECONCILIATION_TABLE]


def recurring_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly exported lines to the cleaned tables, clean again and rebuild the star schema.

    Returns the resulting orders, with ``origin`` set to 'export' (this load) or 'existing'.
    """
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    _ensure_backups(store, inputs)
    if any(name not in store for name in build.STAGES["clean"]):
        store.publish(build.write_missing_clean_tables(store, inputs).values())
    load_run = build.append_and_rebuild(store, _parse_exports(inputs))
    return store["clean_orders"].selectExpr(
        f"if(load_run = {load_run}, 'export', 'existing') AS origin",
        "load_seq",
        *ORDER_COLUMNS,
    )


def gated_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[str] = ("strict", "default"),
) -> DataFrame:
    """Validate release candidates in order, publishing each only if complete and free of orphans.

    By default the conservative, strict star schema is published first, and the more inclusive one
    replaces it if it passes validation.
    """
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    sources = build.write_missing_clean_tables(store, inputs)
    cleaned = store.read_all(sources)
    warehouses = {
        name: Warehouse(cleaned, strict=CANDIDATE_IS_STRICT[name])
        for name in candidates
    }
    release.publish_valid_candidates(store, warehouses, sources.values())
    return release.read_release_decisions(store).drop("counts_match")


def write_partitioned_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders, snapshots and incidents in a layout optimized for date filters and key lookups.

    Returns the row count, date range and number of distinct join keys for each stored partition.
    """
    store = Store(spark, output_dir)
    projections = {
        "clean_orders": (
            MONTH_PARTITION,
            "order_date AS day",
            "product_id AS join_key",
        ),
        "clean_inventory": (
            MONTH_PARTITION,
            "snapshot_date AS day",
            "product_id AS join_key",
        ),
        "clean_incidents": ("order_id AS join_key",),
    }
    cleaned = Warehouse(ChainMap(store, open_tables(spark, input_dir))).clean_tables()
    store.save(**arranged({name: cleaned[name] for name in projections}))
    combined = union_with_source_label(
        {name: store[name].selectExpr(*projections[name]) for name in projections},
        "table_name",
    )
    return combined.groupBy("table_name", MONTH_PARTITION).agg(
        *named(
            row_count="count(*)",
            first_date="min(day)",
            last_date="max(day)",
            join_keys="count(DISTINCT join_key)",
        )
    )


def merge_order_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change log into the stored orders in batches, and return the cleaned orders."""
    inputs = InputTables(spark, input_dir)
    orders_table = MergeOnReadOrders(Store(spark, output_dir))
    warehouse = Warehouse(inputs)
    changes = inputs["order_changes"]
    if orders_table.LOADED not in orders_table.store:
        orders_table.store.stored(orders_table.LOADED, warehouse.order_versions)
    batch_col = batch_number(changes, "received_at", batches)
    for batch_id in range(batches):
        orders_table.apply(changes.filter(batch_col == batch_id))
    merged = warehouse.with_orders(
        orders_table.versions(), like=orders_table.store[orders_table.LOADED]
    )
    return merged.orders.selectExpr(*ORDER_COLUMNS, "change_seq")


def incremental_fact_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2026, 1, 31),
    days: int = 90,
) -> DataFrame:
    """Refresh the fact table's lookback window from new and changed orders; return the table."""
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    build.build_missing_tables(store, inputs)
    refresh.refresh_window(store, inputs["order_changes"], as_of, days)
    return store[FACT_TABLE].drop(MONTH_PARTITION)


def reconcile_fact_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2026, 1, 31),
    days: int = 90,
) -> DataFrame:
    """Refresh the fact table, then report and backfill orders whose fact rows have drifted."""
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    build.build_missing_tables(store, inputs)
    refresh.refresh_window(store, inputs["order_changes"], as_of, days)
    return backfill.reconcile_fact(store)


def readmit_orphans(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exported master records and restore the orphaned rows they resolve from the backup."""
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    _ensure_backups(store, inputs)
    build.build_missing_tables(store, inputs)
    return backfill.reprocess_orphans(store, _parse_exports(inputs))


def restate_fact_prices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert product changes, restate the fact table at current prices, and report the impact."""
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    build.build_missing_tables(store, inputs)
    before = Warehouse(Store(spark, store.folder))
    changes = inputs["product_changes"]
    refresh.apply_product_changes(store, changes)
    return refresh.restatement_report(
        before, Warehouse(store), changes.select("product_id")
    )


def _parse_exports(inputs: InputTables) -> dict[str, DataFrame]:
    return exports.build_typed_tables(
        materialize(exports.validate_lines(inputs["export_lines"]))
    )


def _ensure_backups(store: Store, inputs: InputTables) -> None:
    """Create any missing backups. Once they all exist, the inputs can omit the raw tables."""
    if any(name not in store for name in build.STAGES["backup"]):
        backup_tables(store, inputs.checked())
