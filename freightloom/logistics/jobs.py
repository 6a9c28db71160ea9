"""Jobs for carrier, delivery time and loss analysis. Each order is counted once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightloom.logistics import freight, losses, transit
from freightloom.sources.tables import InputTables
from freightloom.warehouse.fact import ORDER_LEVEL_COLUMNS
from freightloom.warehouse.tables import Warehouse


def carrier_lane_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare carriers by cost per kilogram and reliability for each origin country and mode."""
    orders = Warehouse.open(spark, input_dir).dated_orders(
        "supplier_country", "weight_kg"
    )
    return freight.build_lane_scorecard(orders)


def freight_cost_outliers(
    spark: SparkSession, input_dir: str, min_peers: int = 10, factor: float = 5.0
) -> DataFrame:
    """Find orders whose freight per unit is far above the median for their product and mode."""
    return freight.find_cost_outliers(
        Warehouse.open(spark, input_dir).dated_orders(), min_peers, factor
    )


def freight_rate_fit(
    spark: SparkSession, input_dir: str, min_orders: int = 30
) -> DataFrame:
    """Estimate each carrier's base fee and rate per kilogram for each mode from its charges."""
    return freight.fit_tariffs(
        Warehouse.open(spark, input_dir).dated_orders("weight_kg"), min_orders
    )


def transit_time_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact transit time percentiles per mode, with and without customs disruption."""
    return transit.compute_transit_percentiles(
        Warehouse.open(spark, input_dir).dated_orders()
    )


def on_time_in_full(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute on-time in-full (OTIF) rates per country and quarter.

    Unlike the perfect order rate, this accounts for quantity shortfalls.
    """
    group_keys = ["supplier_country", "calendar_year", "calendar_quarter"]
    return transit.compute_service_levels(
        Warehouse.open(spark, input_dir).dated_orders(*group_keys), group_keys
    )


def open_order_aging(
    spark: SparkSession, input_dir: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Age each supplier's backlog of active orders by how far they are past their promise."""
    return transit.backlog_aging(
        Warehouse.open(spark, input_dir).orders_with("unit_cost"), as_of
    )


def order_status_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build status periods from the order change log to show the time spent in each status."""
    return transit.build_status_periods(InputTables(spark, input_dir)["order_changes"])


def margin_leakage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report profit lost to freight, damage and incidents, by category, mode and customs delay."""
    columns = (
        *ORDER_LEVEL_COLUMNS,
        "disruption_financial_loss",
        "product_category",
        "unit_cost",
    )
    return losses.margin_leakage(
        Warehouse.open(spark, input_dir).order_grain_fact(*columns)
    )


def incident_cause_pareto(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the root causes of delivery incidents by financial loss within each shipping mode."""
    warehouse = Warehouse.open(spark, input_dir)
    return losses.rank_root_causes(warehouse.dated_orders(), warehouse.incidents)
