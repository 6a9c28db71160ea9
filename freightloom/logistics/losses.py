"""Margin leakage and incident losses between order and delivery."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.numbers import cast_money, safe_divide
from freightloom.functions.text import trim_lower
from freightloom.operators import ordered
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.warehouse.terms import IS_NOT_CANCELLED


def margin_leakage(order_fact: DataFrame) -> DataFrame:
    """Compute projected profit net of freight, damage and incident costs.

    Expects the fact table at order grain, with ``product_category`` and ``unit_cost``.
    """
    measures = {
        "projected_profit": "gross_projected_profit",
        "freight_cost": "shipping_cost",
        "damage_cost": "quantity_damaged * unit_cost",
        "incident_loss": "disruption_financial_loss",
    }
    sum_exprs = {
        name: cast_money(f"coalesce(sum({expr}), 0)") for name, expr in measures.items()
    }
    totals = (
        order_fact.filter(f"unit_cost IS NOT NULL AND {IS_NOT_CANCELLED}")
        .groupBy("product_category", "shipping_mode", "binary_customs_disrupted")
        .agg(*named(order_count="count(*)", **sum_exprs))
    )
    leakage_expr = "(freight_cost + damage_cost + incident_loss)"
    return with_columns(
        totals,
        remaining_profit=cast_money(f"projected_profit - {leakage_expr}"),
        leakage_share=safe_divide(leakage_expr, "greatest(projected_profit, 0)"),
    )


def rank_root_causes(orders: DataFrame, incidents: DataFrame) -> DataFrame:
    """Rank root causes by their total loss within each shipping mode.

    Causes can be free text, so their cardinality within a mode may approach its incident count.
    """
    cause_expr = f"coalesce(nullif({trim_lower('root_cause_category')}, ''), 'unknown')"
    per_order = incidents.groupBy("order_id", *named(root_cause=cause_expr)).agg(
        *named(incidents="count(*)", loss="sum(greatest(financial_loss_amount, 0))")
    )
    modes = orders.select("order_id", "shipping_mode")
    cause_totals = (
        lookup_join(
            per_order,
            modes,
            ["order_id"],
            "inner",
            spread=SaltingStrategy(incidents, "root_cause"),
        )
        .groupBy("shipping_mode", "root_cause")
        .agg(
            *named(
                incident_count="sum(incidents)",
                affected_orders="count(*)",
                total_loss=cast_money("sum(loss)"),
            )
        )
    )
    return ordered.pareto(
        cause_totals, ["shipping_mode"], "total_loss", "root_cause"
    ).selectExpr(
        *cause_totals.columns,
        "int(rank) AS loss_rank",
        f"{safe_divide('cumulative', 'cumulative_of_all')} AS cumulative_share",
    )
