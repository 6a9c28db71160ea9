"""On-time delivery and quality metrics per supplier."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.kpis import measures
from freightloom.warehouse.dimensions import (
    DELIVERY_RATE_THRESHOLDS,
    SUPPLIER_KEY,
    supplier_tier,
)
from freightloom.warehouse.terms import IS_ON_TIME


def build_scorecard(fact_df: DataFrame, suppliers_df: DataFrame) -> DataFrame:
    """Join fact measures to every supplier dimension row, including suppliers without orders."""
    joined_df = suppliers_df.join(_totals_by_supplier(fact_df), "supplier_sk", "left")
    return measures.with_rates(joined_df).selectExpr(
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "supplier_tier",
        "risk_category",
        "coalesce(fact_rows, 0) AS fact_rows",
        "total_quantity_ordered",
        "total_units_damaged",
        "logistics_defect_rate",
        "on_time_delivery_rate",
        "perfect_order_rate",
    )


def compute_rolling_rates(fact_df: DataFrame, days: int = 90) -> DataFrame:
    """Compute on-time and defect rates over the trailing calendar days, per supplier and order date.

    The window runs over daily totals, so even the busiest supplier has only one row per day.
    """
    trailing_window = f"""OVER (PARTITION BY supplier_sk ORDER BY unix_date(date_sk)
                         RANGE {int(days) - 1} PRECEDING)"""
    rolling_df = with_columns(
        _totals_by_supplier(fact_df, "date_sk"),
        day_rows="fact_rows",
        **{name: f"sum({name}) {trailing_window}" for name in measures.TOTALS},
    )
    return measures.with_rates(rolling_df).selectExpr(
        "supplier_sk",
        "date_sk",
        "day_rows",
        "fact_rows AS window_rows",
        "on_time_delivery_rate",
        "logistics_defect_rate",
    )


def _totals_by_supplier(fact_df: DataFrame, *group_cols: str) -> DataFrame:
    if "supplier_id" not in fact_df.columns:
        return measures.totals(
            fact_df.filter("supplier_sk IS NOT NULL"), ["supplier_sk", *group_cols]
        )
    # When the natural key is available, compute the surrogate key per group instead of per row.
    totals_df = measures.totals(
        fact_df.filter("supplier_id IS NOT NULL"), ["supplier_id", *group_cols]
    )
    return totals_df.selectExpr(SUPPLIER_KEY, *group_cols, *measures.TOTALS)


def compute_earned_tiers(orders_df: DataFrame) -> DataFrame:
    """Compute each supplier's earned tier per year. Requires dated orders with ``supplier_tier``."""
    yearly_df = (
        orders_df.filter(f"{IS_ON_TIME} IS NOT NULL AND supplier_tier IS NOT NULL")
        .groupBy(
            "supplier_id",
            *named(calendar_year="year(order_date)", declared_tier="supplier_tier"),
        )
        .agg(*named(judged_orders="count(*)", on_time=f"count_if({IS_ON_TIME})"))
    )
    previous_year_window = """PARTITION BY supplier_id ORDER BY calendar_year
                     RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    tiers_best_first = "array({})".format(
        ", ".join(f"'{tier}'" for tier in DELIVERY_RATE_THRESHOLDS)
    )
    return with_columns(
        yearly_df, earned_tier=supplier_tier("on_time", "judged_orders")
    ).selectExpr(
        "supplier_id",
        "calendar_year",
        "judged_orders",
        "on_time / judged_orders AS observed_rate",
        "earned_tier",
        "declared_tier",
        f"max(earned_tier) OVER ({previous_year_window}) AS previous_tier",
        f"""array_position({tiers_best_first}, earned_tier)
            > array_position({tiers_best_first}, declared_tier) AS below_declared""",
    )
