"""Demand-based inventory planning. All functions expect cleaned orders with an order date."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.numbers import case_when, cast_money
from freightloom.operators import ordered
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.warehouse.terms import IS_DEMAND

# A product gets the first class whose threshold exceeds the value share of higher-ranked products.
ABC_THRESHOLDS_PCT = {"A": 80, "B": 95}


def compute_safety_stock(
    orders: DataFrame, products: DataFrame, suppliers: DataFrame, z: float = 1.645
) -> DataFrame:
    """Compute safety stock from demand and lead-time variability at service factor ``z``.

    Days without demand count as 0. The variance formula accounts for them without generating rows.
    """
    daily_demand = (
        orders.filter(IS_DEMAND)
        .groupBy("product_id", "order_date")
        .agg(*named(units="sum(quantity_ordered)"))
    )
    active_day_stats = daily_demand.groupBy("product_id").agg(
        *named(
            span_days="datediff(max(order_date), min(order_date)) + 1",
            busy_days="count(*)",
            busy_mean="avg(units)",
            busy_variance="var_pop(units)",
        )
    )
    sum_of_squares = (
        "busy_days * (busy_variance + pow(busy_mean, 2) * (1 - busy_days / span_days))"
    )
    demand_stats = with_columns(
        active_day_stats.filter("busy_days >= 2"),
        mean_daily_units="busy_mean * busy_days / span_days",
        stddev_daily_units=f"sqrt({sum_of_squares} / (span_days - 1))",
    )
    product_attrs = products.select(
        "product_id", "supplier_id", "lead_time_days", "safety_stock_level"
    )
    supplier_attrs = suppliers.select("supplier_id", "lead_time_variance_days")
    demand_term = "lead_time_days * pow(stddev_daily_units, 2)"
    lead_time_term = "pow(mean_daily_units * coalesce(lead_time_variance_days, 0), 2)"
    lead_times = lookup_join(
        product_attrs,
        supplier_attrs,
        ["supplier_id"],
        spread=SaltingStrategy(product_attrs, "product_id"),
    )
    return demand_stats.join(lead_times, "product_id").selectExpr(
        "product_id",
        "span_days",
        "mean_daily_units",
        "stddev_daily_units",
        f"{float(z)} * sqrt({demand_term} + {lead_time_term}) AS suggested_safety_stock",
        "safety_stock_level",
    )


def classify_abc(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by purchase value and assign each to class A, B or C."""
    units = (
        orders.filter(IS_DEMAND)
        .groupBy("product_id")
        .agg(*named(units="sum(quantity_ordered)"))
    )
    product_values = (
        products.filter("product_id IS NOT NULL")
        .join(units, "product_id", "left")
        .select(
            "product_id",
            *named(purchase_value=cast_money("coalesce(units * unit_cost, 0)")),
        )
    )
    class_conditions = {
        label: f"(cumulative - purchase_value) * 100 < cumulative_of_all * {threshold_pct}"
        for label, threshold_pct in ABC_THRESHOLDS_PCT.items()
    }
    return ordered.pareto(product_values, [], "purchase_value", "product_id").select(
        *product_values.columns,
        *named(
            value_rank="rank",
            cumulative_value=cast_money("cumulative"),
            abc_class=case_when(class_conditions, "C"),
        ),
    )
