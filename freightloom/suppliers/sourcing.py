"""Product-supplier links and sourcing concentration metrics."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import named
from freightloom.functions.numbers import safe_divide
from freightloom.warehouse.terms import IS_DEMAND


def build_supply_links(orders_df: DataFrame, *supplier_columns: str) -> DataFrame:
    """Aggregate dated orders to one row per product-supplier pair, with the ``units`` ordered."""
    demand_df = orders_df.filter(
        f"{IS_DEMAND} AND product_id IS NOT NULL AND supplier_id IS NOT NULL"
    )
    return demand_df.groupBy("product_id", "supplier_id", *supplier_columns).agg(
        *named(units="sum(quantity_ordered)")
    )


def compute_concentration(links_df: DataFrame) -> DataFrame:
    """Compute each product's top supplier, Herfindahl index and unit-weighted supplier risk.

    ``links_df`` must include ``risk_score``.
    """
    return links_df.groupBy("product_id").agg(
        *named(
            total_units="sum(units)",
            supplier_count="count(*)",
            top_supplier_id="min_by(supplier_id, struct(-units, supplier_id))",
            top_share="max(units) / sum(units)",
            concentration="sum(pow(units, 2)) / pow(sum(units), 2)",
            weighted_risk=safe_divide(
                "sum(double(units) * risk_score) / 100",
                "sum(units) FILTER (WHERE risk_score IS NOT NULL)",
            ),
        )
    )
