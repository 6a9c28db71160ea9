"""Stock level and inventory control jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightloom.inventory import matching, planning, stock
from freightloom.sources.tables import open_tables
from freightloom.warehouse.tables import Warehouse


def inventory_health(
    spark: SparkSession, input_dir: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Classify each stocked product as stockout, below safety stock, reorder, overstock or OK."""
    warehouse = Warehouse.open(spark, input_dir)
    return stock.classify_stock_health(warehouse.snapshots, warehouse.products, as_of)


def inventory_daily_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill missing days in each product's stock history from the previous snapshot."""
    return stock.forward_fill_snapshots(Warehouse.open(spark, input_dir).inventory)


def stockout_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find periods of consecutive stockout days and count the orders placed during each."""
    raw = open_tables(spark, input_dir)
    snapshots = stock.clean_snapshots_with_repair_flag(
        raw["raw_inventory"], raw["raw_products"]
    )
    return stock.stockout_episodes(snapshots, Warehouse(raw).dated_orders())


def days_of_supply_accuracy(
    spark: SparkSession, input_dir: str, days: int = 28
) -> DataFrame:
    """Compare the ERP's days of supply with stock divided by actual daily usage, per month."""
    raw = open_tables(spark, input_dir)
    snapshots = stock.clean_snapshots_with_repair_flag(
        raw["raw_inventory"], raw["raw_products"]
    )
    return stock.compute_days_of_supply_errors(snapshots, days)


def month_end_stock_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute closing inventory value and turnover per category and month."""
    warehouse = Warehouse.open(spark, input_dir)
    return stock.compute_month_end_value(
        warehouse.snapshots, warehouse.dated_orders(), warehouse.products
    )


def orders_with_latest_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join orders to stock snapshots, avoiding the false zeros of a same-day join."""
    warehouse = Warehouse.open(spark, input_dir)
    return matching.join_latest_snapshot(warehouse.dated_orders(), warehouse.snapshots)


def in_transit_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each snapshot's in-transit stock with the orders open on that date."""
    warehouse = Warehouse.open(spark, input_dir)
    return matching.reconcile_in_transit(warehouse.dated_orders(), warehouse.inventory)


def order_stock_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each day's stock to that day's orders without allocating any unit twice."""
    warehouse = Warehouse.open(spark, input_dir)
    return matching.compute_stock_coverage(
        warehouse.dated_orders(), warehouse.snapshots, warehouse.order_spread
    )


def safety_stock_review(
    spark: SparkSession, input_dir: str, z: float = 1.645
) -> DataFrame:
    """Compare current safety stock with the level implied by demand and lead-time variability."""
    warehouse = Warehouse.open(spark, input_dir)
    return planning.compute_safety_stock(
        warehouse.dated_orders(), warehouse.products, warehouse.suppliers, z
    )


def product_abc_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank products by purchase value and assign ABC classes for inventory control."""
    warehouse = Warehouse.open(spark, input_dir)
    return planning.classify_abc(warehouse.dated_orders(), warehouse.products)
