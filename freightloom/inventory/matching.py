"""Match orders to stock snapshots. All functions expect cleaned orders with an order date."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.inventory.stock import (
    AVAILABLE_UNITS,
    PRODUCT_DATE_WINDOW,
    STOCK_COUNTS,
    drop_null_keys,
)
from freightloom.operators import ordered
from freightloom.operators.frames import union_tables
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.sources.scratch import materialize
from freightloom.warehouse.cleaning import load_order_columns
from freightloom.warehouse.terms import IS_DEMAND

_PRODUCT_DAY = ["product_id", "order_date"]


def join_latest_snapshot(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """As-of join each order to its product's latest snapshot on or before the order date.

    Matches are computed once per product and day, then joined back to the orders.
    """
    orders = materialize(orders.select("order_id", *_PRODUCT_DAY))
    order_days = (
        orders.select(*_PRODUCT_DAY).filter("product_id IS NOT NULL").distinct()
    )
    snapshots = drop_null_keys(inventory).selectExpr(
        "product_id",
        "snapshot_date AS order_date",
        f"struct(snapshot_date, {', '.join(STOCK_COUNTS)}) AS snapshot",
    )
    as_of_window = "PARTITION BY product_id ORDER BY order_date, snapshot IS NULL"
    timeline = with_columns(
        union_tables([order_days, snapshots]),
        latest=f"last(snapshot) IGNORE NULLS OVER ({as_of_window} ROWS UNBOUNDED PRECEDING)",
    )
    matched_days = timeline.filter("snapshot IS NULL AND latest IS NOT NULL")
    matches = matched_days.selectExpr(*_PRODUCT_DAY, "latest.*")
    return lookup_join(
        orders, matches, _PRODUCT_DAY, spread=SaltingStrategy(orders, "order_id")
    ).selectExpr(
        "order_id",
        *_PRODUCT_DAY,
        "snapshot_date",
        "datediff(order_date, snapshot_date) AS snapshot_age_days",
        *STOCK_COUNTS,
    )


def reconcile_in_transit(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reconcile each snapshot's in-transit stock with the orders open on the snapshot date.

    Avoids a range join by keeping a running balance per product: each order is added on its order
    date and subtracted on its delivery date.
    """
    eligible_orders = orders.filter(
        f"""product_id IS NOT NULL AND {IS_DEMAND}
            AND coalesce(actual_delivery_date > order_date, NOT order_status <=> 'delivered')"""
    )
    deltas = eligible_orders.selectExpr(
        "product_id",
        """stack(2, order_date, 1, quantity_ordered, actual_delivery_date, -1, -quantity_ordered)
           AS (snapshot_date, orders, units)""",
    ).filter("snapshot_date IS NOT NULL")
    snapshots = drop_null_keys(inventory).select(
        "product_id", "snapshot_date", "stock_in_transit"
    )
    daily_totals = (
        union_tables([deltas, snapshots])
        .groupBy("product_id", "snapshot_date")
        .agg(
            *named(
                stock_in_transit="max(stock_in_transit)",
                orders="sum(orders)",
                units="sum(units)",
            )
        )
    )
    balances = with_columns(
        daily_totals,
        open_orders=f"coalesce(sum(orders) OVER ({PRODUCT_DATE_WINDOW}), 0)",
        open_units=f"coalesce(sum(units) OVER ({PRODUCT_DATE_WINDOW}), 0)",
    )
    snapshot_balances = balances.filter("stock_in_transit IS NOT NULL").drop(
        "orders", "units"
    )
    return with_columns(snapshot_balances, unit_gap="stock_in_transit - open_units")


def compute_stock_coverage(
    orders: DataFrame, inventory: DataFrame, salting: SaltingStrategy | None = None
) -> DataFrame:
    """Allocate available stock to orders for the same product and day, in load order."""
    sort_cols = load_order_columns(orders)
    demand = orders.filter(IS_DEMAND).select(
        *sort_cols, "order_id", *_PRODUCT_DAY, "quantity_ordered"
    )
    stock = inventory.select(
        "product_id",
        *named(
            order_date="snapshot_date",
            available_units=f"greatest({AVAILABLE_UNITS}, 0)",
        ),
    )
    joined = lookup_join(demand, stock, _PRODUCT_DAY, "inner", spread=salting)
    blocks = ordered.assign_range_blocks(joined, _PRODUCT_DAY, sort_cols)
    cumulative = ordered.running_totals(
        blocks, _PRODUCT_DAY, sort_cols, drawn="quantity_ordered"
    )
    prior_demand = cumulative.selectExpr(
        *joined.columns, "drawn - quantity_ordered AS units_before"
    )
    covered = "least(greatest(available_units - units_before, 0), quantity_ordered)"
    return with_columns(
        prior_demand, covered_units=covered, short_units=f"quantity_ordered - {covered}"
    )
