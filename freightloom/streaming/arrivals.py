"""Streaming jobs over raw rows that arrive in load order, keeping only the first row per key."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import format_year_month
from freightloom.inventory import stock
from freightloom.operators.frames import union_with_source_label, union_tables
from freightloom.operators.joins import SaltingStrategy, fits_broadcast, lookup_join
from freightloom.operators.sieve import BloomFilter
from freightloom.schemas import BUSINESS_KEYS
from freightloom.sources import layout
from freightloom.sources.layout import MONTH_PARTITION, prune_by_keys
from freightloom.sources.scratch import materialize, work_folder
from freightloom.sources.store import Store, WrittenTable
from freightloom.streaming.base import StreamJob, empty_tables, unseen
from freightloom.streaming.enrichment import warehouse_around
from freightloom.warehouse import star
from freightloom.warehouse.cleaning import (
    deduplicate_by_load_order,
    read_dates,
    repair_inventory,
)
from freightloom.warehouse.fact import FACT_TABLE
from freightloom.warehouse.tables import Warehouse


class FactRowStream(StreamJob):
    """Build fact rows by joining incoming raw orders to the other four ``warehouse`` tables."""

    SEEN = "seen_orders"
    clustering = {SEEN: ["order_id"]}

    def __init__(self, store: Store, warehouse: Warehouse):
        super().__init__(store)
        self.warehouse = warehouse

    def read(self, landing_dir: str) -> DataFrame:
        return self.landed(landing_dir, "raw_orders")

    def prepare(self) -> list[WrittenTable]:
        source = self.warehouse
        tables = {
            "clean_products": source.products,
            "clean_suppliers": source.suppliers.select("supplier_id"),
            "clean_inventory": source.sifted_inventory(),
            "clean_incidents": source.incidents,
        }
        static_tables = self.store.write_all(star.arranged(tables))
        empty_orders_df = deduplicate_by_load_order(
            self.no_rows("raw_orders"), "raw_orders"
        )
        outputs = self._outputs(
            Warehouse(self.store.read_all(static_tables)).with_orders(empty_orders_df)
        )
        return [*static_tables.values(), *empty_tables(outputs)]

    def write_batch(self, batch_df: DataFrame) -> list[WrittenTable]:
        with warehouse_around(
            self._new_orders(batch_df), self.store, batch_df
        ) as batch_warehouse:
            return self.store.append_all(self.arranged(self._outputs(batch_warehouse)))

    def _new_orders(self, batch_df: DataFrame) -> DataFrame:
        """Return the first row of each new order. Large batches shuffle only possible duplicates."""
        seen_df = self.store[self.SEEN]
        keys = ["order_id"]
        if fits_broadcast(batch_df):
            return unseen(
                deduplicate_by_load_order(batch_df, "raw_orders"), seen_df, keys
            )
        history_df = prune_by_keys(seen_df, batch_df, "order_id")
        duplicate_filter = BloomFilter.of_repeats(
            batch_df.select(keys).union(history_df), keys
        )
        (candidates_df, unique_df), (prior_df, _) = duplicate_filter.split(
            batch_df
        ), duplicate_filter.split(history_df)
        deduplicated_df = deduplicate_by_load_order(candidates_df, "raw_orders")
        new_df = lookup_join(
            deduplicated_df, prior_df, keys, "left_anti", nulls_match=True
        )
        return read_dates(unique_df).union(new_df)

    def _outputs(self, warehouse: Warehouse) -> dict[str, DataFrame]:
        fact_df = (
            warehouse.fact_by_month().drop(MONTH_PARTITION)
            if warehouse.fact_needs_shuffle()
            else warehouse.fact
        )
        # Mark an order as seen even if it has no fact row, so a later duplicate cannot replace it.
        return {
            FACT_TABLE: fact_df,
            self.SEEN: warehouse.order_versions.select("order_id"),
        }

    def result(self) -> DataFrame:
        return self.store[FACT_TABLE]


class IncidentMatchStream(StreamJob):
    """Join incidents to orders placed up to ``max_days`` earlier. Either side may arrive first."""

    ORDERS, INCIDENTS, INCIDENT_IDS = (
        "seen_orders",
        "seen_incidents",
        "seen_incident_ids",
    )
    MATCHES, UNMATCHED = "matched_incidents", "unmatched_incidents"
    # Incidents are looked up by order_id for joins and by incident_id for deduplication.
    clustering = {
        ORDERS: ["order_id"],
        INCIDENTS: ["order_id", "load_seq"],
        INCIDENT_IDS: ["incident_id"],
    }
    _KEPT = {
        "raw_orders": ["order_id", "supplier_id", "order_date"],
        "raw_incidents": [
            "load_seq",
            "incident_id",
            "order_id",
            "financial_loss_amount",
            "incident_date",
        ],
    }

    def __init__(self, store: Store, max_days: int = 90):
        super().__init__(store)
        self.max_days = int(max_days)

    def read(self, landing_dir: str) -> DataFrame:
        streams = {table: self.landed(landing_dir, table) for table in self._KEPT}
        return union_with_source_label(streams, "table_name")

    def prepare(self) -> list[WrittenTable]:
        orders_df, incidents_df = (
            self._firsts(self.no_rows(table), table) for table in self._KEPT
        )
        matches = {self.MATCHES: self._matches(incidents_df, orders_df)}
        return empty_tables(self._memory(orders_df, incidents_df) | matches)

    def write_batch(self, batch_df: DataFrame) -> list[WrittenTable]:
        store = self.store
        orders_df, incidents_df = (
            unseen(
                self._firsts(batch_df.filter(f"table_name = '{table}'"), table),
                store[state_table],
                BUSINESS_KEYS[table],
            )
            for table, state_table in zip(self._KEPT, (self.ORDERS, self.INCIDENT_IDS))
        )
        staged = store.write_all(self.arranged(self._memory(orders_df, incidents_df)))
        orders_df = store.read(staged[self.ORDERS])
        incidents_df = store.read(staged[self.INCIDENTS])
        # Each match is emitted exactly once, in the batch where its second side arrives.
        known_orders_df = prune_by_keys(
            store[self.ORDERS], incidents_df, "order_id"
        ).union(orders_df)
        prior_incidents_df = prune_by_keys(store[self.INCIDENTS], orders_df, "order_id")
        matches_df = self._matches(incidents_df, known_orders_df).union(
            self._matches(prior_incidents_df, orders_df)
        )
        staged[self.MATCHES] = store.write(self.MATCHES, matches_df)
        return list(map(store.appended, staged.values()))

    def _firsts(self, df: DataFrame, table: str) -> DataFrame:
        return deduplicate_by_load_order(df, table).select(self._KEPT[table])

    def _memory(
        self, orders_df: DataFrame, incidents_df: DataFrame
    ) -> dict[str, DataFrame]:
        ids_df = incidents_df.select("incident_id")
        return {
            self.ORDERS: orders_df,
            self.INCIDENTS: incidents_df,
            self.INCIDENT_IDS: ids_df,
        }

    def _matches(self, incidents_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        joined_df = with_columns(
            lookup_join(
                incidents_df,
                orders_df,
                ["order_id"],
                "inner",
                spread=SaltingStrategy(incidents_df, "load_seq"),
            ),
            days_after_order="datediff(incident_date, order_date)",
        )
        return joined_df.filter(f"days_after_order BETWEEN 0 AND {self.max_days}")

    def close(self) -> None:
        """Save the incidents that remain unmatched once both streams are drained."""
        self.store.save(**{self.UNMATCHED: self._unmatched()})

    def _unmatched(self) -> DataFrame:
        return self.store[self.INCIDENTS].join(
            self.store[self.MATCHES], "load_seq", "left_anti"
        )

    def result(self) -> DataFrame:
        """Return all incidents processed so far, with order details for the matched ones."""
        matched_df = with_columns(self.store[self.MATCHES], matched="true")
        unmatched_df = with_columns(self._unmatched(), matched="false")
        return union_tables([matched_df, unmatched_df]).selectExpr(
            "load_seq",
            "incident_id",
            "order_id",
            "financial_loss_amount",
            "matched",
            "supplier_id",
            "order_date",
            "days_after_order",
        )


class ReorderAlertStream(StreamJob):
    """Maintain one alert for each time a product's stock position falls to its reorder point.

    A late snapshot is inserted in date order and can affect only its own alert and that of the
    product's next snapshot. Each batch therefore reads its own month partitions plus the nearest
    earlier and later ones, however distant, found through a per-product month index.
    """

    LIMITS, POSITIONS, ALERTS = "reorder_points", "stock_positions", "reorder_alerts"
    MONTHS = "stocked_months"
    _KEY = ["product_id", "snapshot_date"]
    clustering = {
        LIMITS: ["product_id"],
        MONTHS: ["product_id"],
        POSITIONS: [MONTH_PARTITION, *_KEY],
        ALERTS: [MONTH_PARTITION, *_KEY],
    }

    def __init__(self, store: Store, warehouse: Warehouse):
        super().__init__(store)
        self.warehouse = warehouse

    def read(self, landing_dir: str) -> DataFrame:
        return self.landed(landing_dir, "raw_inventory")

    def prepare(self) -> list[WrittenTable]:
        reorder_points_df = self.warehouse.products.select(
            "product_id", "reorder_point"
        ).dropna()
        positions_df = self._positions(
            read_dates(self.no_rows("raw_inventory")), reorder_points_df
        )
        outputs = {
            self.POSITIONS: positions_df,
            self.MONTHS: self._months_of(positions_df),
            self.ALERTS: layout.with_month(
                stock.reorder_alerts(positions_df), "snapshot_date"
            ),
        }
        staged = self.store.write_all(self.arranged({self.LIMITS: reorder_points_df}))
        return [*staged.values(), *empty_tables(outputs)]

    @staticmethod
    def _positions(snapshots_df: DataFrame, reorder_points_df: DataFrame) -> DataFrame:
        cleaned_df = stock.drop_null_keys(repair_inventory(snapshots_df))
        return cleaned_df.join(reorder_points_df, "product_id").selectExpr(
            "product_id",
            "snapshot_date",
            f"{stock.POSITION_UNITS} AS position_units",
            "reorder_point",
            f"{format_year_month('snapshot_date')} AS {MONTH_PARTITION}",
        )

    @staticmethod
    def _months_of(positions_df: DataFrame) -> DataFrame:
        return positions_df.selectExpr(
            "product_id", f"{MONTH_PARTITION} AS month"
        ).distinct()

    def write_batch(self, batch_df: DataFrame) -> list[WrittenTable]:
        store = self.store
        deduplicated_df = deduplicate_by_load_order(batch_df, "raw_inventory")
        history_df, reorder_points_df, month_index_df = (
            prune_by_keys(store[name], batch_df, "product_id")
            for name in (self.POSITIONS, self.LIMITS, self.MONTHS)
        )
        same_months_df = layout.filter_months(
            history_df, layout.collect_months(read_dates(batch_df), "snapshot_date")
        )
        with work_folder(store.spark) as folder:
            snapshots_df = unseen(deduplicated_df, same_months_df, self._KEY)
            new_df = materialize(
                self._positions(snapshots_df, reorder_points_df), folder
            )
            batch_months_df = self._months_of(new_df)
            adjacent_df = layout.filter_months(
                history_df, self._months_around(batch_months_df, month_index_df)
            )
            affected_df = materialize(self._affected(new_df, adjacent_df), folder)
            affected_months = layout.collect_months(affected_df, "snapshot_date")
            existing_alerts_df = layout.filter_months(
                store[self.ALERTS], affected_months
            )
            new_alerts_df = affected_df.filter(stock.CROSSED_REORDER_POINT).select(
                existing_alerts_df.columns
            )
            outputs = {
                self.POSITIONS: new_df,
                self.MONTHS: batch_months_df.join(
                    month_index_df, batch_months_df.columns, "left_anti"
                ),
                self.ALERTS: existing_alerts_df.join(
                    affected_df, self._KEY, "left_anti"
                ).union(new_alerts_df),
            }
            staged = store.write_all(self.arranged(outputs))
        alerts_table = store.with_partitions(staged.pop(self.ALERTS), affected_months)
        return [alerts_table, *map(store.appended, staged.values())]

    @staticmethod
    def _months_around(
        batch_months_df: DataFrame, month_index_df: DataFrame
    ) -> list[str]:
        """Return the batch's months plus each product's nearest indexed month on either side."""
        indexed_df = month_index_df.join(
            batch_months_df, "product_id", "left_semi"
        ).toDF("product_id", "other")
        nearest_aggs = named(
            earlier="max(other) FILTER (WHERE other < month)",
            later="min(other) FILTER (WHERE other > month)",
        )
        bounds_df = (
            batch_months_df.join(indexed_df, "product_id", "left")
            .groupBy(*batch_months_df.columns)
            .agg(*nearest_aggs)
        )
        months_df = (
            bounds_df.selectExpr("explode(array(earlier, month, later))")
            .dropna()
            .distinct()
        )
        return [month for (month,) in months_df.collect()]

    @staticmethod
    def _affected(new_df: DataFrame, adjacent_df: DataFrame) -> DataFrame:
        """Return new positions and their immediate successors, each with its previous position."""
        existing_df = with_columns(
            adjacent_df.join(new_df, "product_id", "left_semi"), is_new="false"
        )
        series_df = stock.with_previous_position(
            with_columns(new_df, is_new="true").unionByName(existing_df)
        )
        flagged_df = with_columns(
            series_df, follows_new=f"lag(is_new) OVER ({stock.PRODUCT_DATE_WINDOW})"
        )
        return flagged_df.filter("is_new OR follows_new")

    def result(self) -> DataFrame:
        return self.store[self.ALERTS].drop(MONTH_PARTITION)
