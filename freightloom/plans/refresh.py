"""Incrementally update a stored warehouse from change logs, without a full rebuild."""

from collections import ChainMap
from collections.abc import Callable, Collection, Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from freightloom.functions.columns import with_columns, named
from freightloom.operators.frames import union_tables
from freightloom.operators.joins import SaltingStrategy, fits_broadcast, lookup_join
from freightloom.operators.sieve import BloomFilter
from freightloom.schemas import CLEAN_NAMES
from freightloom.session import limit_split_size
from freightloom.sources import layout
from freightloom.sources.layout import MONTH_PARTITION
from freightloom.sources.scratch import materialize
from freightloom.sources.store import Store, WrittenTable
from freightloom.warehouse import changes, cleaning, dimensions
from freightloom.warehouse.changes import MERGED_ORDER_CHANGES, OUT_OF_WINDOW_CHANGES
from freightloom.warehouse.fact import FACT_TABLE, FINANCIALS, PRICE_COLUMNS
from freightloom.warehouse.star import (
    MASTER_DIMENSIONS,
    PATCH_COUNTS_KEY,
    publish_star_changes,
    next_patch_counts,
    patch_layout,
)
from freightloom.warehouse.tables import Warehouse

# Filters a month-partitioned table to a period, given the name of its date column.
PeriodFilter = Callable[[DataFrame, str], DataFrame]
# A changed product takes about 100 bytes in a broadcast table.
MAX_BROADCAST_PRICES = 1_000_000


def refresh_window(
    store: Store, order_changes: DataFrame, as_of: date, days: int = 90
) -> None:
    """Merge order changes and rebuild the fact table for the ``days`` days ending on ``as_of``.

    All other inputs come from the store, which preserves loaded orders and restated prices. Only
    order partitions containing a change are rewritten, and unchanged orders are not cleaned again.
    For snapshots and the fact table, only the window's monthly partitions are accessed. Changed
    orders whose old or new date is outside the window are recorded in ``OUT_OF_WINDOW_CHANGES``,
    because the fact table is stale for them.
    """
    if days < 1:
        raise ValueError("the window needs at least one day")
    start_date = as_of - timedelta(days=days - 1)
    window_months = layout.months_between(start_date, as_of)
    in_window = partial(layout.is_between, first=start_date, last=as_of)

    change_log = changes.ChangeLog(store, "order", MERGED_ORDER_CHANGES)
    latest_changes, log_tables = change_log.write_batch(order_changes)
    stored_orders = store["clean_orders"]
    id_date_columns = ["order_id", "order_date"]
    candidate_orders, unmatched_orders = BloomFilter.of_keys(
        latest_changes, ["order_id"]
    ).split(stored_orders)
    replaced_orders = materialize(
        candidate_orders.select(id_date_columns).join(
            latest_changes, "order_id", "left_semi"
        )
    )
    affected_months = layout.collect_months(
        replaced_orders.union(latest_changes.select(id_date_columns)), "order_date"
    )
    cleaned_changes = (
        Warehouse(store)
        .with_orders(with_columns(latest_changes, load_seq="change_seq"))
        .orders
    )
    unchanged_candidates = candidate_orders.join(
        replaced_orders, "order_id", "left_anti"
    )
    merged_orders = union_tables(
        [unchanged_candidates, layout.with_month(cleaned_changes, "order_date")]
    )
    staged_orders = materialize(
        layout.filter_months(
            merged_orders.select(stored_orders.columns),
            [*affected_months, *window_months],
        )
    )
    orders = unmatched_orders.union(staged_orders)

    window_filter = partial(layout.between_dates, first=start_date, last=as_of)
    recomputed_fact = recompute_fact(
        store, ChainMap({"clean_orders": orders}, store), window_filter
    ).drop(MONTH_PARTITION)
    retained_fact = (
        layout.filter_months(store[FACT_TABLE], window_months)
        .filter(f"NOT {in_window('date_sk')}")
        .drop(MONTH_PARTITION)
    )
    change_dates = latest_changes.selectExpr(
        "order_id", "change_seq", "order_date AS new_date"
    ).join(replaced_orders.toDF("order_id", "old_date"), "order_id", "left")
    if OUT_OF_WINDOW_CHANGES in store:
        change_dates = change_dates.union(
            store[OUT_OF_WINDOW_CHANGES].select(change_dates.columns)
        )
    out_of_window_changes = change_dates.filter(
        f"NOT {in_window('old_date')} OR NOT {in_window('new_date')}"
    )

    order_dfs = (
        layout.filter_months(df, affected_months)
        for df in (unmatched_orders, staged_orders)
    )
    tables = {
        "clean_orders": patch_layout(store, "clean_orders", *order_dfs),
        FACT_TABLE: layout.partition_by_month(
            retained_fact.unionByName(recomputed_fact), "date_sk"
        ),
        OUT_OF_WINDOW_CHANGES: out_of_window_changes,
    }
    with limit_split_size(store.spark):
        written = store.write_all(tables)
    written["clean_orders"] = store.with_partitions(
        written["clean_orders"], affected_months
    )
    written[FACT_TABLE] = store.with_partitions(written[FACT_TABLE], window_months)
    metadata = {PATCH_COUNTS_KEY: next_patch_counts(store, ["clean_orders"])}
    publish_star_changes(
        store, written | {table.name: table for table in log_tables}, **metadata
    )


def recompute_fact(
    store: Store, tables: Mapping[str, DataFrame], period: PeriodFilter | None = None
) -> DataFrame:
    """Build the month-partitioned fact table from cleaned ``tables``, optionally for one period."""
    source_names = (*MASTER_DIMENSIONS, *CLEAN_NAMES.values())
    sources = {name: tables[name] for name in source_names}
    if period:
        orders = period(sources["clean_orders"], "order_date")
        sources |= {
            "clean_orders": orders,
            "clean_inventory": period(sources["clean_inventory"], "snapshot_date"),
        }
        if fits_broadcast(orders):
            incidents = sources["clean_incidents"]
            sources["clean_incidents"] = incidents.join(orders, "order_id", "left_semi")
    return Warehouse.of_store(store, sources).fact_by_month()


def rewrite_months(
    store: Store, tables: Mapping[str, DataFrame], months: Collection[str]
) -> WrittenTable:
    """Rebuild whole monthly fact partitions from the cleaned ``tables``, without publishing."""
    fact = recompute_fact(store, tables, lambda df, _: layout.filter_months(df, months))
    return store.with_partitions(store.write(FACT_TABLE, fact), months)


def apply_product_changes(store: Store, product_changes: DataFrame) -> None:
    """Upsert changes into the stored products and restate the fact table at the new prices.

    All tables are published atomically in one audited release. Only monthly partitions containing
    a changed product are rewritten. Changes that were already applied, or are older than an applied
    change, are ignored. For up to ``MAX_BROADCAST_PRICES`` changed products, prices are broadcast
    and the fact table is rewritten without a shuffle.
    """
    latest_changes, log_tables = changes.ChangeLog(store, "product").write_batch(
        product_changes
    )
    if latest_changes.isEmpty():
        store.publish(log_tables)
        return
    cleaned_changes = cleaning.clean_products(
        with_columns(latest_changes, load_seq="change_seq")
    )
    updates = {
        "clean_products": cleaned_changes,
        "dim_products": dimensions.dim_products(cleaned_changes),
    }
    upserted_tables = {
        name: changes.upsert_rows(store[name], df, "product_id").select(
            store[name].columns
        )
        for name, df in updates.items()
        if name in store
    }

    fact = store[FACT_TABLE]
    prices = updates["dim_products"].select("product_sk", *PRICE_COLUMNS)
    can_broadcast = latest_changes.count() <= MAX_BROADCAST_PRICES
    product_months = fact.select("product_sk", MONTH_PARTITION)
    if can_broadcast:
        prices = broadcast(prices)
    else:
        product_months = product_months.distinct()
    affected_months_df = (
        product_months.join(prices, "product_sk", "left_semi")
        .select(MONTH_PARTITION)
        .distinct()
    )
    affected_months = [month for (month,) in affected_months_df.collect()]
    amount_exprs = {
        name: f"if(unit_cost IS NULL, {name}, {expr})"
        for name, expr in FINANCIALS.items()
    }
    affected_fact = layout.filter_months(fact, affected_months)
    salting = None if can_broadcast else SaltingStrategy(affected_fact, "order_id")
    restated_fact = with_columns(
        lookup_join(affected_fact, prices, ["product_sk"], spread=salting),
        **amount_exprs,
    ).drop(*PRICE_COLUMNS)
    if not can_broadcast:
        restated_fact = layout.partition_by_month(restated_fact, "date_sk")

    with limit_split_size(store.spark):
        written = store.write_all(upserted_tables | {FACT_TABLE: restated_fact})
    written[FACT_TABLE] = store.with_partitions(written[FACT_TABLE], affected_months)
    publish_star_changes(store, written | {table.name: table for table in log_tables})


def restatement_report(
    before: Warehouse, after: Warehouse, product_ids: DataFrame
) -> DataFrame:
    """Report each listed product's new prices, with revenue and profit before and after."""
    products = after.dim_products.join(
        product_ids.distinct(), "product_id", "left_semi"
    )

    def aggregate_by_product(warehouse: Warehouse, prefix: str) -> DataFrame:
        agg_exprs = {
            f"{prefix}_rows": "count(*)",
            f"{prefix}_revenue": "sum(gross_expected_revenue)",
            f"{prefix}_profit": "sum(gross_projected_profit)",
        }
        return warehouse.fact.groupBy("product_sk").agg(*named(**agg_exprs))

    existing_products = before.dim_products.selectExpr("product_sk", "true AS known")
    for lookup_df in (
        existing_products,
        aggregate_by_product(before, "old"),
        aggregate_by_product(after, "new"),
    ):
        products = products.join(lookup_df, "product_sk", "left")
    return products.selectExpr(
        "product_id",
        "if(known, 'update', 'insert') AS change_kind",
        *PRICE_COLUMNS,
        "price_tier",
        "margin_category",
        "coalesce(new_rows, 0) AS fact_rows",
        "old_revenue",
        "new_revenue",
        "old_profit",
        "new_profit",
    )
