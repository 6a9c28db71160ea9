"""Unified access to the cleaned tables and the star schema, whether materialized or derived."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import calendar_attributes
from freightloom.functions.text import pack_key
from freightloom.operators.joins import SaltingStrategy, fits_broadcast, lookup_join
from freightloom.operators.orphans import drop_orphans, drop_orphans_by_keys
from freightloom.sources.layout import MONTH_PARTITION, partition_by_month
from freightloom.sources.store import Store
from freightloom.sources.tables import open_tables
from freightloom.warehouse import cleaning, dimensions, fact
from freightloom.warehouse.fact import (
    FACT_TABLE,
    FACT_COLUMNS,
    PRICE_COLUMNS,
    ROW_WEIGHT,
)
from freightloom.warehouse.monthly import MonthlyPartitioner

DIMENSIONS = ("dim_products", "dim_suppliers", "dim_date")
STAR_TABLES = (*DIMENSIONS, FACT_TABLE)
# Store metadata key: whether the star schema excludes orders with a null product or supplier.
STRICT = "strict"
# Maximum size of the supplier attributes to broadcast when joining to a materialized fact table.
MAX_BROADCAST_SUPPLIER_BYTES = 64 << 20
# Approximate per-value overhead in a broadcast row.
_VALUE_BYTES = 16

_ATTRIBUTES = {
    "product": dimensions.PRODUCT_ATTRIBUTES,
    "supplier": dimensions.SUPPLIER_ATTRIBUTES,
}
_ORDER_DERIVED_TABLES = ("clean_orders", "dim_date", FACT_TABLE)
_ORDER_JOIN_KEYS = (("product_id",), ("supplier_id",), ("product_id", "order_date"))
_TABLE_DEPENDENCIES = {
    "clean_products": ("raw_products",),
    "clean_suppliers": ("raw_suppliers",),
    "clean_orders": ("raw_orders", "clean_products", "clean_suppliers"),
    "clean_inventory": ("raw_inventory", "clean_products"),
    "clean_incidents": ("raw_incidents",),
    "dim_products": ("clean_products",),
    "dim_suppliers": ("clean_suppliers",),
    "dim_date": ("clean_orders",),
    FACT_TABLE: ("clean_orders", "clean_inventory", "clean_incidents", "dim_products"),
}
# Derived from the materialized fact table's partition column, so filters on them prune partitions.
_MONTH_ATTRIBUTES = {
    "calendar_year": f"int(left({MONTH_PARTITION}, 4))",
    "financial_period_code": MONTH_PARTITION,
}


class Warehouse:
    """Exposes the cleaned tables, dimensions and fact table as DataFrames.

    ``tables`` maps names to DataFrames. A table provided there, such as ``clean_orders``, is used
    as is; any other is derived lazily from the ``raw_`` tables. This lets the same report run on
    raw exports and on a materialized warehouse. With ``strict``, orders with a null product or
    supplier are also treated as orphans.

    Methods that take ``attributes`` add those dimension columns and join no other dimension.
    """

    def __init__(self, tables: Mapping[str, DataFrame], *, strict: bool = False):
        self.tables = tables
        self.strict = strict
        self._superseded: Collection[str] = ()
        self._work_folder: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Open either the current release of an output folder or a folder of input tables."""
        tables = open_tables(spark, folder)
        return cls.of_store(tables) if isinstance(tables, Store) else cls(tables)

    @classmethod
    def of_store(
        cls, store: Store, tables: Mapping[str, DataFrame] | None = None
    ) -> Warehouse:
        """Open the store's current tables, or ``tables``, with the store's ``strict`` setting."""
        return cls(
            store if tables is None else tables, strict=store.notes.get(STRICT, False)
        )

    def with_orders(
        self, versions: DataFrame, like: DataFrame | None = None
    ) -> Warehouse:
        """Return a copy of this warehouse with its orders replaced by ``versions``.

        ``versions`` has one uncleaned row per order, with parsed dates. If it is expensive to
        compute, pass a similarly distributed table as ``like`` for hot key detection.
        """
        warehouse = Warehouse(self.tables, strict=self.strict)
        warehouse._superseded = _ORDER_DERIVED_TABLES
        warehouse.order_versions = versions
        warehouse.order_spread = _order_salting_strategy(
            versions if like is None else like
        )
        return warehouse

    def with_stored_orders(self, versions: DataFrame, work_folder: str) -> Warehouse:
        """Like ``with_orders``, for versions that are cheap to scan.

        Small intermediate results are written to ``work_folder``.
        """
        warehouse = self.with_orders(versions)
        warehouse._work_folder = work_folder
        return warehouse

    def holds(self, name: str) -> bool:
        """Return whether a table is provided rather than derived."""
        return name in self.tables and name not in self._superseded

    def offers(self, name: str) -> bool:
        """Return whether a table is provided or can be derived."""
        return (
            self.holds(name)
            or name in _TABLE_DEPENDENCIES
            and all(map(self.offers, _TABLE_DEPENDENCIES[name]))
        )

    def _table(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return self.tables[name].drop(MONTH_PARTITION) if self.holds(name) else derive()

    @cached_property
    def products(self) -> DataFrame:
        return self._table(
            "clean_products",
            lambda: cleaning.clean_products(self.tables["raw_products"]),
        )

    @cached_property
    def suppliers(self) -> DataFrame:
        return self._table(
            "clean_suppliers",
            lambda: cleaning.clean_suppliers(self.tables["raw_suppliers"]),
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self.orders_with()

    @cached_property
    def inventory(self) -> DataFrame:
        return self._table(
            "clean_inventory",
            lambda: cleaning.clean_inventory(
                self.tables["raw_inventory"], self._master("product")
            ),
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        """``inventory`` without the orphan check, which joins to orders or products don't need."""
        return self._snapshots(sifted=False)

    @cached_property
    def incidents(self) -> DataFrame:
        return self._table(
            "clean_incidents",
            lambda: cleaning.clean_incidents(self.tables["raw_incidents"]),
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._table(
            "dim_products", lambda: dimensions.dim_products(self.products)
        )

    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return self._table(
            "dim_suppliers", lambda: dimensions.dim_suppliers(self.suppliers)
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date", lambda: dimensions.dim_date(self.orders))

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_rows(*FACT_COLUMNS)

    def clean_tables(self) -> dict[str, DataFrame]:
        """Return the cleaned tables for writing.

        Most orders and snapshots are not shuffled until they are partitioned for output.
        """
        return {
            "clean_products": self.products,
            "clean_suppliers": self.suppliers,
            "clean_orders": self._sifted_orders(),
            "clean_inventory": self.sifted_inventory(),
            "clean_incidents": self.incidents,
        }

    def sifted_inventory(self) -> DataFrame:
        """Return ``inventory`` for writing, shuffling only potential duplicates."""
        if self.holds("clean_inventory"):
            return self.inventory
        deduped_df = cleaning.deduplicate_by_load_order(
            self.tables["raw_inventory"], "raw_inventory", sifted=True
        )
        return self.cleaned(deduped_df, "raw_inventory")

    def cleaned(self, deduped_df: DataFrame, table: str) -> DataFrame:
        """Repair deduplicated rows of this warehouse's raw orders or snapshots and drop orphans."""
        if table == "raw_orders":
            return self._linked(cleaning.repair_orders(deduped_df), ())
        snapshots = cleaning.repair_inventory(deduped_df)
        salting = SaltingStrategy(self.tables[table], "load_seq")
        return drop_orphans_by_keys(
            snapshots, self._master("product"), "product_id", salting
        )

    def dimension_tables(self) -> dict[str, DataFrame]:
        return dict(
            zip(DIMENSIONS, (self.dim_products, self.dim_suppliers, self.dim_date))
        )

    def orders_with(self, *attributes: str) -> DataFrame:
        """Return the cleaned orders, including those with a null order date."""
        return self._linked(self._repaired_orders, attributes)

    def dated_orders(self, *attributes: str) -> DataFrame:
        """Return the cleaned orders with a non-null order date, which feed the fact table."""
        return self._linked(self._repaired_dated_orders, attributes)

    def unrepaired_orders(self) -> DataFrame:
        """Return the orders that cleaning retains, with dates parsed but no other changes."""
        master_tables = self._master("product"), self._master("supplier")
        return cleaning.drop_orphan_orders(
            self.order_versions, *master_tables, self.order_spread, strict=self.strict
        )

    def fact_rows(self, *columns: str) -> DataFrame:
        """Select fact columns and attributes, with one row per dated order and incident.

        An order without incidents appears once.
        """
        if self.holds(FACT_TABLE):
            fact_df = self._with_attributes(self.tables[FACT_TABLE], columns)
        else:
            fact_df = fact.add_order_measures(
                self._joined_orders(fact.join_incidents, columns)
            )
        return fact_df.selectExpr(*dict.fromkeys(columns))

    def fact_needs_shuffle(self) -> bool:
        """Return whether joining the orders to prices or inventory requires a shuffle."""
        return any(
            map(self.order_spread.needs_shuffle, (self.snapshots, self.dim_products))
        )

    def fact_by_month(self) -> DataFrame:
        """Partition the fact table by month for writing, deriving measures after the shuffle."""
        if self.holds(FACT_TABLE):
            return partition_by_month(self.fact, "date_sk")
        if self.fact_needs_shuffle():
            partitioned_df = self._joined_by_month()
        else:
            joined_df = self._joined_orders(fact.join_incidents, FACT_COLUMNS)
            partitioned_df = partition_by_month(joined_df, "order_date")
        return fact.add_order_measures(partitioned_df).selectExpr(
            *FACT_COLUMNS, MONTH_PARTITION
        )

    def order_grain_fact(self, *columns: str) -> DataFrame:
        """Like ``fact_rows``, but with incidents aggregated per order. Defaults to all columns."""
        columns = columns or (*FACT_COLUMNS, "incident_count")
        fact_df = fact.add_order_measures(
            self._joined_orders(fact.join_incident_totals, columns)
        )
        return fact_df.selectExpr(*columns)

    def weighted_fact(self, *columns: str) -> DataFrame:
        """Return the cheapest input for computing measures that has these columns or attributes."""
        if self.holds(FACT_TABLE) or {
            *fact.STOCK_COLUMNS,
            *fact.DISRUPTION_COLUMNS,
        } & set(columns):
            return self.fact_rows(*fact.ORDER_LEVEL_COLUMNS, *columns)
        return self.weighted_orders(*columns)

    def weighted_orders(self, *attributes: str) -> DataFrame:
        """Return one row per dated order, with its measures and its fact row count as a weight."""
        if self.holds(FACT_TABLE):
            fact_df, group_keys = self.tables[FACT_TABLE], ["order_id", "date_sk"]
            group_keys += (
                [MONTH_PARTITION] if MONTH_PARTITION in fact_df.columns else []
            )
            agg_exprs = {
                name: f"any_value({name})"
                for name in fact.ORDER_LEVEL_COLUMNS
                if name not in group_keys
            }
            orders = fact_df.groupBy(*group_keys).agg(
                *named(**agg_exprs, **{ROW_WEIGHT: "count(*)"})
            )
            return self._with_attributes(orders, attributes)
        weighted_df = fact.add_incident_weights(
            self._repaired_dated_orders, self.incidents
        )
        return fact.add_order_measures(
            self._linked(weighted_df, (*PRICE_COLUMNS, *attributes))
        )

    @cached_property
    def order_versions(self) -> DataFrame:
        """The deduplicated raw orders, before cleaning and orphan removal."""
        return cleaning.deduplicate_by_load_order(
            self.tables["raw_orders"], "raw_orders"
        )

    def sifted_order_versions(self) -> DataFrame:
        """Return ``order_versions`` for writing, shuffling only potential duplicates."""
        if self._superseded:
            return self.order_versions
        return cleaning.deduplicate_by_load_order(
            self.tables["raw_orders"], "raw_orders", sifted=True
        )

    @cached_property
    def order_spread(self) -> SaltingStrategy:
        """The salting strategy for joining these orders on product, supplier or date."""
        source = "clean_orders" if self.holds("clean_orders") else "raw_orders"
        return _order_salting_strategy(self.tables[source])

    @cached_property
    def _repaired_orders(self) -> DataFrame:
        return self._table(
            "clean_orders", lambda: cleaning.repair_orders(self.order_versions)
        )

    @cached_property
    def _repaired_dated_orders(self) -> DataFrame:
        return self._repaired_orders.filter("order_date IS NOT NULL")

    def _snapshots(self, *, sifted: bool) -> DataFrame:
        if self.holds("clean_inventory"):
            return self.inventory
        deduped_df = cleaning.deduplicate_by_load_order(
            self.tables["raw_inventory"], "raw_inventory", sifted=sifted
        )
        return cleaning.repair_inventory(deduped_df)

    def _sifted_orders(self) -> DataFrame:
        if self.holds("clean_orders") or self._superseded:
            return self.orders
        return self.cleaned(self.sifted_order_versions(), "raw_orders")

    def _joined_by_month(self) -> DataFrame:
        """Join dated orders to incidents, prices and inventory with a single shuffle by month."""
        salting = self.order_spread
        is_skewed = salting.is_hot(["product_id"], self.snapshots)
        is_skewed = is_skewed or salting.is_hot(["product_id"], self.dim_products)
        partitioner = MonthlyPartitioner(
            self.order_versions if self._superseded else salting.like, is_skewed
        )
        dated_orders = self._sifted_orders().filter("order_date IS NOT NULL")
        orders = fact.join_incidents(dated_orders, self.incidents, sifted=True)
        prices = self._wanted("product", "product_id", PRICE_COLUMNS)
        orders_with_prices = partitioner.join_products(
            partitioner.orders(orders), prices
        )
        joined_df = fact.join_inventory(
            orders_with_prices, self._snapshots(sifted=True), partitioner
        )
        return joined_df.sortWithinPartitions(
            MONTH_PARTITION, "product_id", "order_date"
        )

    def _joined_orders(
        self, join_incidents: Callable, columns: Collection[str]
    ) -> DataFrame:
        # Join incidents first, while orders are still partitioned by ID from deduplication.
        orders = join_incidents(self._repaired_dated_orders, self.incidents)
        orders_with_prices = self._linked(orders, (*PRICE_COLUMNS, *columns))
        if set(fact.STOCK_COLUMNS).isdisjoint(columns):
            return orders_with_prices
        return fact.join_inventory(
            orders_with_prices, self.snapshots, self.order_spread
        )

    def _with_attributes(self, df: DataFrame, attributes: Collection[str]) -> DataFrame:
        """Add dimension attributes to rows of the materialized fact table."""
        # Join suppliers first, so their long key isn't shuffled in the product join.
        suppliers = self._wanted("supplier", "supplier_sk", attributes)
        if suppliers is not None and _is_broadcastable(suppliers):
            df = lookup_join(df, broadcast(suppliers), ["supplier_sk"])
        elif suppliers is not None:
            df = self._with_dimension(df, suppliers, "supplier_sk")
        products = self._wanted("product", "product_sk", attributes)
        if products is not None:
            df = self._with_dimension(df, products, "product_sk")
        calendar = calendar_attributes("date_sk")
        if MONTH_PARTITION in df.columns:
            calendar |= _MONTH_ATTRIBUTES
        return with_columns(
            df, **{name: calendar[name] for name in attributes if name in calendar}
        )

    def _with_dimension(
        self, df: DataFrame, dimension: DataFrame, key: str
    ) -> DataFrame:
        """Join materialized fact rows to a dimension, packing the key if a shuffle is needed."""
        packed_key = {"_packed": pack_key(key)}
        salting = SaltingStrategy(
            with_columns(self.tables[FACT_TABLE], **packed_key), "order_id"
        )
        if not salting.needs_shuffle(dimension):
            return lookup_join(df, dimension, [key])
        lookup_df = with_columns(dimension, **packed_key).drop(key)
        return lookup_join(
            with_columns(df, **packed_key), lookup_df, ["_packed"], spread=salting
        ).drop("_packed")

    def _linked(self, orders: DataFrame, attributes: Collection[str]) -> DataFrame:
        """Add dimension attributes and drop orphans, with at most one join per master table."""
        for entity in _ATTRIBUTES:
            key = f"{entity}_id"
            attributes_df = self._wanted(entity, key, attributes)
            needs_orphan_check = self.strict or not self.holds("clean_orders")
            if (
                attributes_df is None
                and needs_orphan_check
                and (self._work_folder or not self._superseded)
            ):
                orders = drop_orphans_by_keys(
                    orders,
                    self._master(entity),
                    key,
                    self.order_spread,
                    strict=self.strict,
                    folder=self._work_folder,
                )
            elif needs_orphan_check:
                orders = drop_orphans(
                    orders,
                    self._master(entity),
                    key,
                    strict=self.strict,
                    spread=self.order_spread,
                    attributes=attributes_df,
                )
            elif attributes_df is not None:
                orders = lookup_join(
                    orders, attributes_df, [key], spread=self.order_spread
                )
        calendar = calendar_attributes("order_date")
        return with_columns(
            orders, **{name: calendar[name] for name in attributes if name in calendar}
        )

    def _master(self, entity: str) -> DataFrame:
        """Return a table with all product or supplier IDs. Cleaning doesn't change that set."""
        clean_table = f"clean_{entity}s"
        return self.tables[clean_table if self.holds(clean_table) else f"raw_{entity}s"]

    def _wanted(
        self, entity: str, key: str, attributes: Collection[str]
    ) -> DataFrame | None:
        available_columns = (f"{entity}_id", *_ATTRIBUTES[entity])
        columns = [
            name for name in available_columns if name in attributes and name != key
        ]
        if not columns:
            return None
        dimension = self.dim_products if entity == "product" else self.dim_suppliers
        return dimension.selectExpr(key, *columns)


def _order_salting_strategy(orders: DataFrame) -> SaltingStrategy:
    return SaltingStrategy(cleaning.read_dates(orders), "order_id", _ORDER_JOIN_KEYS)


def _is_broadcastable(suppliers: DataFrame) -> bool:
    """Return whether these supplier columns can be broadcast, by estimated or measured size."""
    if fits_broadcast(suppliers):
        return True
    size_exprs = (
        f"zeroifnull(octet_length(string({c}))) + {_VALUE_BYTES}L"
        for c in suppliers.columns
    )
    n_bytes = suppliers.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return n_bytes <= MAX_BROADCAST_SUPPLIER_BYTES
