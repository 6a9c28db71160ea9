"""Transformations for the supply-chain fact table: order measures, inventory and incidents."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.numbers import cast_money
from freightloom.operators.frames import union_tables
from freightloom.operators.joins import SaltingStrategy, left_join_children, lookup_join
from freightloom.operators.sieve import BloomFilter
from freightloom.warehouse.dimensions import PRODUCT_KEY, SUPPLIER_KEY
from freightloom.warehouse.monthly import MonthlyPartitioner
from freightloom.warehouse.terms import HAS_DAMAGE, IS_HELD_IN_CUSTOMS, IS_ON_TIME

FACT_TABLE = "fact_supply_chain"
ROW_WEIGHT = "row_weight"
PRICE_COLUMNS = ("unit_cost", "unit_price")

# Order columns copied unchanged to the fact table, in its column order.
_PASSTHROUGH_COLUMNS = (
    "promised_delivery_date",
    "actual_delivery_date",
    "quantity_ordered",
    "quantity_received",
    "quantity_damaged",
    "shipping_cost",
    "order_status",
    "shipping_mode",
    "carrier_name",
    "customs_clearance_status",
)
FINANCIALS = {
    "cost_of_goods_sold": cast_money("quantity_ordered * unit_cost"),
    "gross_expected_revenue": cast_money("quantity_ordered * unit_price"),
    "gross_projected_profit": cast_money("quantity_ordered * (unit_price - unit_cost)"),
}
# Despite its name, net_perfect_fulfillment_volume is 0 for a perfect order.
_FULFILMENT = {
    "warehouse_backlog_volume": "bigint(quantity_ordered) - quantity_received",
    "net_perfect_fulfillment_volume": (
        "bigint(quantity_ordered) - zeroifnull(quantity_received) - zeroifnull(quantity_damaged)"
    ),
    "actual_transit_duration_days": "datediff(actual_delivery_date, order_date)",
    "contractual_transit_duration_days": "datediff(promised_delivery_date, order_date)",
    "binary_is_on_time": f"int({IS_ON_TIME})",
    "binary_contains_damage": f"int({HAS_DAMAGE})",
    "binary_customs_disrupted": f"int({IS_HELD_IN_CUSTOMS})",
}
# Maps each fact stock column to its source column in the inventory snapshot.
_STOCK = {
    "snapshot_stock_on_hand": "stock_on_hand",
    "snapshot_stock_allocated": "stock_allocated",
    "snapshot_stock_in_transit": "stock_in_transit",
    "snapshot_max_capacity": "maximum_capacity_stock",
    "snapshot_days_of_supply": "days_of_supply_remaining",
}
# Maps each fact incident column to its source column and the default for orders with no incident.
_DISRUPTION = {
    "disruption_financial_loss": ("financial_loss_amount", "0"),
    "disruption_severity_index": ("impact_level", "'no_incident'"),
    "disruption_root_cause": ("root_cause_category", "'compliant'"),
}
_INCIDENT_COLUMNS = [source for source, _ in _DISRUPTION.values()]

KEY_COLUMNS = ("order_id", "product_sk", "supplier_sk", "date_sk")
ORDER_LEVEL_COLUMNS = (*KEY_COLUMNS, *_PASSTHROUGH_COLUMNS, *FINANCIALS, *_FULFILMENT)
STOCK_COLUMNS = tuple(_STOCK)
DISRUPTION_COLUMNS = tuple(_DISRUPTION)
FACT_COLUMNS = ORDER_LEVEL_COLUMNS + STOCK_COLUMNS + DISRUPTION_COLUMNS


def add_order_measures(orders: DataFrame) -> DataFrame:
    """Add fact keys, amounts, durations and flags to dated orders that have ``PRICE_COLUMNS``."""
    keyed_orders = orders.selectExpr(
        "*", PRODUCT_KEY, SUPPLIER_KEY, "order_date AS date_sk"
    )
    return with_columns(keyed_orders, **FINANCIALS, **_FULFILMENT)


def join_inventory(
    orders: DataFrame,
    inventory: DataFrame,
    strategy: SaltingStrategy | MonthlyPartitioner,
) -> DataFrame:
    """Left join inventory snapshots on product and exact order date, filling nulls with 0."""
    snapshots = inventory.select(
        "product_id", *named(order_date="snapshot_date", **_STOCK)
    )
    if isinstance(strategy, MonthlyPartitioner):
        joined = strategy.join_days(orders, snapshots)
    else:
        joined = lookup_join(
            orders, snapshots, ["product_id", "order_date"], spread=strategy
        )
    return with_columns(joined, **{name: f"coalesce({name}, 0)" for name in _STOCK})


def join_incidents(
    orders: DataFrame, incidents: DataFrame, *, sifted: bool = False
) -> DataFrame:
    """Left join incidents, returning one row per incident, or one for an order with none.

    With ``sifted``, a Bloom filter limits the shuffle to orders that may have an incident.
    """
    reports = incidents.selectExpr(
        "order_id", "load_seq AS _report", *_INCIDENT_COLUMNS
    )
    splits = (
        BloomFilter.of_keys(incidents, ["order_id"]).split(orders)
        if sifted
        else [orders]
    )
    joined = left_join_children(splits[0], reports, "order_id", "_report").drop(
        "_report"
    )
    return _add_disruption_columns(union_tables([joined, *splits[1:]]))


def join_incident_totals(orders: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add each order's ``incident_count``, total loss and the labels of its costliest incident."""
    loss = "coalesce(financial_loss_amount, 0)"
    sort_key = f"struct(-{loss}, incident_id IS NULL, incident_id)"
    totals = incidents.groupBy("order_id").agg(
        *named(
            incident_count="count(*)",
            financial_loss_amount=cast_money(f"sum({loss})"),
            impact_level=f"min_by(impact_level, {sort_key})",
            root_cause_category=f"min_by(root_cause_category, {sort_key})",
        )
    )
    joined = _add_disruption_columns(orders.join(totals, "order_id", "left"))
    return with_columns(joined, incident_count="coalesce(incident_count, 0)")


def add_incident_weights(orders: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``ROW_WEIGHT``, the number of fact rows that each order represents."""
    counts = incidents.groupBy("order_id").agg(*named(**{ROW_WEIGHT: "count(*)"}))
    joined = orders.join(counts, "order_id", "left")
    return with_columns(joined, **{ROW_WEIGHT: f"coalesce({ROW_WEIGHT}, 1)"})


def _add_disruption_columns(df: DataFrame) -> DataFrame:
    fill_exprs = {
        name: f"coalesce({source}, {default})"
        for name, (source, default) in _DISRUPTION.items()
    }
    return with_columns(df, **fill_exprs).drop(*_INCIDENT_COLUMNS)
