"""Freight cost analysis. Every function takes cleaned, dated orders."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.numbers import cast_money, safe_divide, share_of_rows
from freightloom.operators import ordered
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.warehouse.terms import HAS_DAMAGE, HAS_SHIPPING_COST, IS_ON_TIME

_IS_PRICED = f"({HAS_SHIPPING_COST} AND weight_kg IS NOT NULL)"
_ORDER_KG = "quantity_ordered * weight_kg"


def build_lane_scorecard(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders by lane and carrier.

    Requires ``supplier_country`` and ``weight_kg``.
    """
    carrier_stats = (
        orders.filter("order_status = 'delivered'")
        .groupBy("supplier_country", "shipping_mode", "carrier_name")
        .agg(
            *named(
                order_count="count(*)",
                on_time_rate=f"avg(int({IS_ON_TIME}))",
                damaged_order_rate=share_of_rows(HAS_DAMAGE),
                freight_cost=cast_money(
                    f"sum(shipping_cost) FILTER (WHERE {_IS_PRICED})"
                ),
                freight_kg=cast_money(f"sum({_ORDER_KG}) FILTER (WHERE {_IS_PRICED})"),
            )
        )
    )
    # Scale to whole numbers so that equal ratios produce the same double and tie in rank.
    rates = with_columns(
        carrier_stats,
        cost_per_kg=safe_divide("freight_cost * 10000", "freight_kg * 10000"),
    )
    cost_window = (
        "PARTITION BY supplier_country, shipping_mode ORDER BY cost_per_kg NULLS LAST"
    )
    return with_columns(
        rates,
        cost_rank=f"CASE WHEN cost_per_kg IS NOT NULL THEN rank() OVER ({cost_window}) END",
    )


def find_cost_outliers(
    orders: DataFrame, min_peers: int = 10, factor: float = 5.0
) -> DataFrame:
    """Find orders whose freight per unit exceeds ``factor`` times their product and mode's median.

    The exact median is computed by rank, so a skewed product is never held by a single task.
    """
    group_keys = ["product_id", "shipping_mode"]
    sort_keys = ["cost_per_unit", "order_id"]
    unit_costs = orders.filter(
        f"product_id IS NOT NULL AND {HAS_SHIPPING_COST}"
    ).selectExpr(
        "order_id",
        *group_keys,
        "carrier_name",
        "shipping_cost",
        f"{safe_divide('shipping_cost', 'quantity_ordered')} AS cost_per_unit",
    )
    blocks = ordered.assign_range_blocks(unit_costs, group_keys, sort_keys)
    medians = (
        ordered.group_medians(blocks, group_keys, sort_keys)
        .filter(f"group_size >= {int(min_peers)}")
        .selectExpr(
            *group_keys, "group_size AS peer_orders", "median AS median_cost_per_unit"
        )
    )
    salting = SaltingStrategy(blocks, "order_id")
    joined = lookup_join(
        blocks, medians, group_keys, "inner", nulls_match=True, spread=salting
    )
    outliers = joined.filter(f"cost_per_unit > {float(factor)} * median_cost_per_unit")
    return outliers.drop(ordered.BLOCK_COLUMN)


def fit_tariffs(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit a linear regression of charge on weight per mode and carrier. Requires ``weight_kg``."""
    shipments = with_columns(
        orders.filter(_IS_PRICED),
        charge="double(shipping_cost)",
        kg=f"double({_ORDER_KG})",
    )
    fits = shipments.groupBy("shipping_mode", "carrier_name").agg(
        *named(
            order_count="count(*)",
            base_fee="regr_intercept(charge, kg)",
            rate_per_kg="regr_slope(charge, kg)",
            r_squared="CASE WHEN min(charge) < max(charge) THEN regr_r2(charge, kg) END",
            weights_vary="min(kg) < max(kg)",
        )
    )
    return fits.filter(f"order_count >= {int(min_orders)} AND weights_vary").drop(
        "weights_vary"
    )
