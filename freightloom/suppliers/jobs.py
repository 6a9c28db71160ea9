"""Jobs for supplier performance and dependency analytics."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.suppliers import network, performance, resilience, sourcing
from freightloom.warehouse.tables import Warehouse


def supplier_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each supplier's tier and risk category with its measured on-time and defect rates."""
    warehouse = Warehouse.open(spark, input_dir)
    return performance.build_scorecard(
        warehouse.weighted_fact(), warehouse.dim_suppliers
    )


def rolling_supplier_on_time(
    spark: SparkSession, input_dir: str, days: int = 90
) -> DataFrame:
    """Compute each supplier's rolling on-time and defect rates, to detect decline early."""
    return performance.compute_rolling_rates(
        Warehouse.open(spark, input_dir).weighted_fact(), days
    )


def supplier_tier_tracking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each supplier's earned tier with its declared tier, per year."""
    return performance.compute_earned_tiers(
        Warehouse.open(spark, input_dir).dated_orders("supplier_tier")
    )


def supplier_resilience_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score how well each supplier avoids, absorbs and recovers from disruptions."""
    warehouse = Warehouse.open(spark, input_dir)
    return resilience.build_resilience_features(
        warehouse.dated_orders(), warehouse.incidents, warehouse.dim_suppliers
    )


def sourcing_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute supplier concentration and unit-weighted supplier risk for each product."""
    return sourcing.compute_concentration(_links(spark, input_dir, "risk_score"))


def supply_network_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster suppliers that are directly or transitively linked through shared products."""
    return network.find_supplier_clusters(_links(spark, input_dir))


def network_risk_exposure(
    spark: SparkSession, input_dir: str, contagion: float = 0.5
) -> DataFrame:
    """Combine each supplier's own risk with risk propagated from suppliers of the same products."""
    return network.compute_risk_exposure(
        _links(spark, input_dir, "risk_score"), contagion
    )


def _links(spark: SparkSession, input_dir: str, *supplier_attributes: str) -> DataFrame:
    orders_df = Warehouse.open(spark, input_dir).dated_orders(*supplier_attributes)
    return sourcing.build_supply_links(orders_df, *supplier_attributes)
