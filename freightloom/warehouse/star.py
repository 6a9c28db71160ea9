"""Write and update the cleaned tables and star schema, keeping the orphan audit current."""

from collections import ChainMap
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns
from freightloom.sources import layout
from freightloom.sources.store import Store, WrittenTable
from freightloom.warehouse import audit, dimensions, views
from freightloom.warehouse.fact import FACT_TABLE, ROW_WEIGHT
from freightloom.warehouse.tables import STAR_TABLES, Warehouse

AUDIT_TABLE = "orphan_audit"
MASTER_DIMENSIONS = ("dim_products", "dim_suppliers")

# Store metadata key for the number of ``patch_layout`` updates to each cleaned table.
PATCH_COUNTS_KEY = "patches"
MAX_PATCHES_PER_LAYOUT = 8

_SORT_COLUMNS = {
    "clean_orders": ["product_id", "load_seq"],
    "clean_inventory": ["product_id", "snapshot_date"],
}
_LAYOUTS = {
    "clean_orders": lambda df: layout.partition_by_month(
        layout.with_bloom_filter(df, "supplier_id"),
        "order_date",
        _SORT_COLUMNS["clean_orders"],
    ),
    "clean_inventory": lambda df: layout.partition_by_month(
        df, "snapshot_date", _SORT_COLUMNS["clean_inventory"]
    ),
    "clean_incidents": lambda df: layout.cluster_by_range(df, ["order_id", "load_seq"]),
}


def arranged(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Partition or cluster cleaned orders, inventory and incidents for date and key lookups."""
    return {
        name: _LAYOUTS[name](df) if name in _LAYOUTS else df
        for name, df in tables.items()
    }


def patch_layout(
    store: Store, name: str, retained: DataFrame, updates: DataFrame
) -> DataFrame:
    """Update the layout of cleaned orders or inventory, shuffling only the rows in ``updates``.

    ``retained`` is read directly from the stored files. Updates go to separate sorted files, so
    the full table is periodically reclustered. Write the result under ``limit_split_size``.
    """
    if next_patch_counts(store, [name])[name] % MAX_PATCHES_PER_LAYOUT == 0:
        return _LAYOUTS[name](
            updates.drop(layout.MONTH_PARTITION).unionByName(
                retained.drop(layout.MONTH_PARTITION)
            )
        )
    return apply_partial_layout(name, retained, updates)


def apply_partial_layout(
    name: str, retained: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply the layout to ``updates``, union with ``retained`` and sort within partitions."""
    combined = _LAYOUTS[name](updates).unionByName(retained)
    return combined.sortWithinPartitions(layout.MONTH_PARTITION, *_SORT_COLUMNS[name])


def next_patch_counts(store: Store, names: Iterable[str]) -> dict[str, int]:
    """Return the ``PATCH_COUNTS_KEY`` metadata to publish, incremented for the given tables."""
    counts = store.notes.get(PATCH_COUNTS_KEY, {})
    return counts | {name: counts.get(name, 0) + 1 for name in names}


def has_star(tables: Mapping[str, DataFrame]) -> bool:
    return all(name in tables for name in STAR_TABLES)


def write_star(store: Store, warehouse: Warehouse) -> dict[str, WrittenTable]:
    """Write the three dimensions, month-partitioned fact table and audit without publishing."""
    written = store.write_all(
        {
            "dim_products": warehouse.dim_products,
            "dim_suppliers": warehouse.dim_suppliers,
            FACT_TABLE: warehouse.fact_by_month(),
        }
    )
    star = store.read_all(written)
    # The fact table has every dated order, so use it for dim_date to avoid rescanning the orders.
    star["dim_date"] = dimensions.dim_date(star[FACT_TABLE], "date_sk")
    audit_results = audit.orphan_audit(star[FACT_TABLE], star)
    return written | store.write_all(
        {"dim_date": star["dim_date"], AUDIT_TABLE: audit_results}
    )


def publish_star(store: Store, tables: Iterable[WrittenTable], **notes) -> None:
    """Publish warehouse tables and refresh any persistent views to point to them."""
    store.publish(tables, **notes)
    views.refresh_persistent_views(store)


def publish_star_changes(
    store: Store, changed: Mapping[str, WrittenTable], **notes
) -> None:
    """Publish changed tables with a date dimension covering the fact table and an updated audit.

    If products and suppliers are unchanged, only the changed fact partitions are read.
    """
    old_fact = store.tables[FACT_TABLE]
    new_fact = changed[FACT_TABLE]
    added = store.read(new_fact.without(old_fact))
    removed = store.read(old_fact.without(new_fact))
    dates = store["dim_date"].select("date_sk").union(added.select("date_sk"))
    changed_dims = {
        name: changed[name] for name in MASTER_DIMENSIONS if name in changed
    }
    date_dim = {"dim_date": dimensions.dim_date(dates, "date_sk")}
    star = ChainMap(date_dim, store.read_all(changed_dims), store)
    if changed_dims or AUDIT_TABLE not in store:
        audit_results = audit.orphan_audit(store.read(new_fact), star)
    else:
        delta = with_columns(added, **{ROW_WEIGHT: "1"}).union(
            with_columns(removed, **{ROW_WEIGHT: "-1"})
        )
        audit_results = audit.merge_audits(
            store[AUDIT_TABLE], audit.orphan_audit(delta, star)
        )
    written = store.write_all(date_dim | {AUDIT_TABLE: audit_results})
    publish_star(store, [*changed.values(), *written.values()], **notes)


def get_or_create_star(warehouse: Warehouse, store: Store) -> Warehouse:
    """Return the warehouse's star schema if materialized, otherwise the one in ``store``.

    If the store has none, build, audit and publish it. An existing one is never overwritten.
    """
    if all(warehouse.holds(name) for name in STAR_TABLES):
        return warehouse
    if not has_star(store):
        source = (
            Warehouse(ChainMap(store, warehouse.tables)) if store.release else warehouse
        )
        publish_star(store, write_star(store, source).values())
    return Warehouse.of_store(store)
