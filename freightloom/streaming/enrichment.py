"""Join a micro-batch of orders to stored tables that are far larger than the batch."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from freightloom.functions.columns import named
from freightloom.operators.joins import fits_broadcast, lookup_join
from freightloom.sources import layout
from freightloom.sources.scratch import materialize, work_folder
from freightloom.warehouse.tables import Warehouse

# Join keys for each table that orders are joined to, as {table column: order column}.
_JOIN_KEYS = {
    "clean_products": {"product_id": "product_id"},
    "clean_suppliers": {"supplier_id": "supplier_id"},
    "clean_inventory": {"product_id": "product_id", "snapshot_date": "order_date"},
    "clean_incidents": {"order_id": "order_id"},
}
_MASTER_TABLES = ("clean_products", "clean_suppliers")


@contextmanager
def warehouse_around(
    orders: DataFrame, stored: Mapping[str, DataFrame], batch: DataFrame
) -> Iterator[Warehouse]:
    """Yield a warehouse over the stored tables, scoped to the order versions a batch affects.

    Large tables are pruned by the orders' months and keys. Spark cannot broadcast the left side of
    a left join, so even a tiny batch would shuffle all the remaining data. If the batch is small
    enough to broadcast, those tables are first semi-joined down to the rows it can match.
    """
    tables = {name: stored[name] for name in _JOIN_KEYS if name in stored}
    large_tables = [name for name, df in tables.items() if not fits_broadcast(df)]
    if not large_tables:
        yield Warehouse(tables).with_orders(orders, like=batch)
        return
    with work_folder(orders.sparkSession) as scratch_dir:
        orders, is_broadcastable = materialize(orders, scratch_dir), fits_broadcast(
            batch
        )
        for name in large_tables:
            tables[name] = prune_for_orders(name, tables[name], orders)
            if is_broadcastable:
                tables[name] = materialize(
                    filter_for_orders(name, tables[name], orders), scratch_dir
                )
        yield Warehouse(tables).with_stored_orders(orders, scratch_dir)


def prune_for_orders(name: str, table: DataFrame, orders: DataFrame) -> DataFrame:
    """Prune a table by the orders' keys and months, as far as its layout allows.

    Master tables are not pruned, because the orphan check needs them in full.
    """
    if name in _MASTER_TABLES:
        return table
    pruned_df = layout.prune_by_keys(table, orders, next(iter(_JOIN_KEYS[name])))
    if layout.MONTH_PARTITION in table.columns:
        return layout.filter_months(
            pruned_df, layout.collect_months(orders, "order_date")
        )
    return pruned_df


def filter_for_orders(name: str, table: DataFrame, orders: DataFrame) -> DataFrame:
    """Semi-join a stored table down to the rows relevant to these orders."""
    keys_df = orders.select(*named(**_JOIN_KEYS[name]))
    if name in _MASTER_TABLES:
        # The orphan check also depends on whether a master table is empty or contains a null ID.
        # Keeping its lowest ID (nulls first) preserves both properties.
        keys_df = keys_df.union(
            table.select(keys_df.columns).orderBy(keys_df.columns).limit(1)
        )
    return lookup_join(
        table,
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
        nulls_match=name in _MASTER_TABLES,
    )
