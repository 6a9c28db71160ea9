"""Streaming jobs over the order change log, which contains duplicate and out-of-order events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import date_literal, truncate_to_hour
from freightloom.functions.text import trim_lower
from freightloom.kpis import measures
from freightloom.sources.store import PARTITION_PREFIX, Store, WrittenTable
from freightloom.streaming.base import StreamJob
from freightloom.streaming.enrichment import warehouse_around
from freightloom.warehouse.changes import ChangeLog, MergeOnReadOrders
from freightloom.warehouse.fact import ROW_WEIGHT
from freightloom.warehouse.tables import Warehouse
from freightloom.warehouse.terms import IS_ACTIVE


class ActiveOrderStream(StreamJob):
    """Maintain a table of the orders that are neither delivered nor cancelled.

    The table is seeded with the active orders of ``warehouse``. Each order's latest change is
    retained after the order closes, so that an older, late-arriving change cannot reopen it. The
    table is hash-partitioned into ``buckets`` by order ID, and a batch rewrites only the affected
    ones. The bucket count is fixed on the first run and defaults to the shuffle partition count.
    """

    ACTIVE, BUCKET = "active_orders", f"{PARTITION_PREFIX}bucket"
    clustering = {ACTIVE: [BUCKET, "order_id"], "applied_order_changes": ["order_id"]}
    _DETAILS = (
        "order_id",
        "product_id",
        "supplier_id",
        "order_status",
        "quantity_ordered",
        "promised_delivery_date",
    )

    def __init__(
        self,
        store: Store,
        warehouse: Warehouse,
        as_of: date = date(2026, 1, 31),
        buckets: int | None = None,
    ):
        super().__init__(store)
        self.warehouse = warehouse
        self.as_of = as_of
        buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = store.notes.setdefault("buckets", buckets)
        self._bucket = f"pmod(xxhash64(order_id), {buckets}) AS {self.BUCKET}"

    def read(self, landing_dir: str) -> DataFrame:
        return self.landed(landing_dir, "order_changes")

    def prepare(self) -> list[WrittenTable]:
        initial_df = self.warehouse.orders.filter(IS_ACTIVE).selectExpr(
            *self._DETAILS,
            "bigint(NULL) AS change_seq",
            "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
            self._bucket,
        )
        tables = {
            "clean_products": self.warehouse.products.select("product_id"),
            "clean_suppliers": self.warehouse.suppliers.select("supplier_id"),
            self.ACTIVE: initial_df,
        }
        return list(self.store.write_all(self.arranged(tables)).values())

    def write_batch(self, batch_df: DataFrame) -> list[WrittenTable]:
        store = self.store
        latest_df, tables = ChangeLog(store, "order").write_batch(batch_df)
        affected_buckets = [
            bucket
            for (bucket,) in latest_df.selectExpr(self._bucket).distinct().collect()
        ]
        existing_df = store[self.ACTIVE].filter(col(self.BUCKET).isin(affected_buckets))
        unchanged_df = existing_df.join(latest_df, "order_id", "left_anti")
        with warehouse_around(latest_df, store, batch_df) as batch_warehouse:
            active_df = batch_warehouse.orders.filter(IS_ACTIVE).selectExpr(
                "*", self._bucket
            )
            merged_df = unchanged_df.union(active_df.select(existing_df.columns))
            written = store.write_all(self.arranged({self.ACTIVE: merged_df}))
        return [*tables, store.with_partitions(written[self.ACTIVE], affected_buckets)]

    def result(self) -> DataFrame:
        days_overdue = f"datediff({date_literal(self.as_of)}, promised_delivery_date)"
        return self.store[self.ACTIVE].selectExpr(
            *self._DETAILS,
            f"if({days_overdue} < 0, 0, {days_overdue}) AS days_overdue",
            "change_seq",
            "changed_at",
        )


class KpiStream(StreamJob):
    """Incrementally maintain the fact measures per month and status, without rescanning all orders.

    When an order changes, its old version is retracted and its new version is added. A non-null
    count is stored with each sum, so that a sum whose values have all been retracted is null.
    """

    TOTALS = "live_totals"
    GROUPS = ("financial_period_code", "order_status")
    clustering = dict.fromkeys(
        (MergeOnReadOrders.LOADED, "applied_order_changes", "clean_incidents"),
        ["order_id"],
    )
    _AMOUNTS = measures.TOTALS | {
        f"{name}_values": f"int(({expr}) IS NOT NULL)"
        for name, expr in measures.SUM_MEASURES.items()
    }

    def __init__(self, store: Store, warehouse: Warehouse):
        super().__init__(store)
        self.warehouse = warehouse

    def read(self, landing_dir: str) -> DataFrame:
        return self.landed(landing_dir, "order_changes")

    def prepare(self) -> list[WrittenTable]:
        source = self.warehouse
        tables = {
            "clean_products": source.products,
            "clean_suppliers": source.suppliers.select("supplier_id"),
            "clean_incidents": source.incidents.select("order_id"),
            MergeOnReadOrders.LOADED: source.sifted_order_versions(),
        }
        written = self.store.write_all(self.arranged(tables))
        stored = self.store.read_all(written)
        initial_warehouse = Warehouse(stored).with_orders(
            with_columns(stored[MergeOnReadOrders.LOADED], sign="1")
        )
        initial_totals_df = self._signed_totals(initial_warehouse)
        return [*written.values(), self.store.write(self.TOTALS, initial_totals_df)]

    def write_batch(self, batch_df: DataFrame) -> list[WrittenTable]:
        orders_table = MergeOnReadOrders(self.store)
        latest_df, tables = orders_table.write_batch(batch_df)
        retractions_df = with_columns(orders_table.versions(of=latest_df), sign="-1")
        versions_df = with_columns(latest_df, sign="1").unionByName(
            retractions_df, allowMissingColumns=True
        )
        with warehouse_around(versions_df, self.store, batch_df) as batch_warehouse:
            partials_df = self.store[self.TOTALS].unionByName(
                self._signed_totals(batch_warehouse)
            )
            totals_df = partials_df.groupBy(*self.GROUPS).agg(
                *measures.rollup_exprs(self._AMOUNTS)
            )
            return [
                *tables,
                self.store.write(self.TOTALS, totals_df.filter("fact_rows > 0")),
            ]

    def _signed_totals(self, signed_warehouse: Warehouse) -> DataFrame:
        orders_df = signed_warehouse.weighted_orders(*self.GROUPS)
        signed_df = with_columns(orders_df, **{ROW_WEIGHT: f"sign * {ROW_WEIGHT}"})
        return measures.totals(signed_df, self.GROUPS, self._AMOUNTS)

    def result(self) -> DataFrame:
        sum_exprs = {
            name: f"CASE WHEN {name}_values > 0 THEN {name} END"
            for name in measures.SUM_MEASURES
        }
        kpis_df = measures.with_rates(
            with_columns(self.store[self.TOTALS], **sum_exprs)
        )
        return kpis_df.selectExpr(*self.GROUPS, "fact_rows", *measures.FACT_MEASURES)


class HourlyActivityStream(StreamJob):
    """Count changes by event-time hour and status, and write late changes to a separate table.

    Lateness is determined by each change's own ``received_at``. A watermark would make it depend
    on micro-batch boundaries, and would drop late changes instead of keeping them.
    """

    SEEN, LATE, COUNTS = "seen_changes", "late_changes", "hourly_activity"
    GROUPS = ("window_start", "order_status")
    _COUNTS = {
        "timely_changes": "count_if(NOT is_late)",
        "timely_units": "coalesce(sum(quantity_ordered) FILTER (WHERE NOT is_late), 0)",
        "late_changes": "count_if(is_late)",
    }

    def __init__(self, store: Store, allowed_hours: int = 48):
        super().__init__(store)
        self.allowed_hours = int(allowed_hours)

    def read(self, landing_dir: str) -> DataFrame:
        return self.landed(landing_dir, "order_changes")

    def prepare(self) -> list[WrittenTable]:
        outputs = self._outputs(self.no_rows("order_changes"))
        return [WrittenTable.empty(name, df) for name, df in outputs.items()]

    def write_batch(self, batch_df: DataFrame) -> list[WrittenTable]:
        store = self.store
        # Duplicates have the same received_at, so file statistics prune nearly all of the history.
        min_received_at = batch_df.agg(F.min("received_at")).scalar()
        recent_df = store[self.SEEN].filter(col("received_at") >= min_received_at)
        outputs = self._outputs(
            batch_df.distinct().join(recent_df, "change_seq", "left_anti")
        )
        grouped = store[self.COUNTS].union(outputs[self.COUNTS]).groupBy(*self.GROUPS)
        outputs[self.COUNTS] = grouped.agg(
            *named(**{name: f"sum({name})" for name in self._COUNTS})
        )
        written = store.write_all(outputs)
        return [written.pop(self.COUNTS), *map(store.appended, written.values())]

    def _outputs(self, changes_df: DataFrame) -> dict[str, DataFrame]:
        is_late = f"received_at - changed_at > INTERVAL {self.allowed_hours} HOURS"
        windowed_df = with_columns(
            changes_df,
            is_late=is_late,
            window_start=truncate_to_hour("changed_at"),
            order_status=trim_lower("order_status"),
        )
        return {
            self.SEEN: changes_df.select("change_seq", "received_at"),
            self.LATE: changes_df.filter(is_late),
            self.COUNTS: windowed_df.groupBy(*self.GROUPS).agg(*named(**self._COUNTS)),
        }

    def result(self) -> DataFrame:
        return self.store[self.COUNTS]
