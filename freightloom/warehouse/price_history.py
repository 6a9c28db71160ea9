"""Product price history (SCD Type 2). The product dimension keeps only current prices."""

from pyspark.sql import DataFrame

from freightloom.operators import ordered
from freightloom.warehouse.cleaning import repair_products

_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def build_price_periods(products: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Build consecutive validity periods for each product's cleaned cost and price.

    ``valid_from`` is null for the period that starts with the cleaned master row, and ``valid_to``
    is null for the current period. Only a change in cost or price starts a new period.
    """
    order_by = ["changed_at", "change_seq"]
    prices = "struct(unit_cost, unit_price) AS prices"
    changes = (
        repair_products(product_changes)
        .selectExpr("product_id", *order_by, prices)
        .distinct()
    )
    initial = products.selectExpr("product_id", _MIN_TIMESTAMP, "0", prices)
    versions = changes.union(initial).filter("product_id IS NOT NULL")
    blocks = ordered.assign_range_blocks(versions, ["product_id"], order_by)
    return ordered.find_consecutive_runs(
        blocks, ["product_id"], order_by, "prices"
    ).selectExpr(
        "product_id",
        "int(run_no) AS period_no",
        "prices.*",
        f"nullif(run_start, {_MIN_TIMESTAMP}) AS valid_from",
        "next_start AS valid_to",
    )
