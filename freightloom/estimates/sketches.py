"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import format_year_month

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
REGISTER_BITS = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}


def monthly_sketches(orders: DataFrame) -> DataFrame:
    """Count orders and build product and supplier HLL sketches per supplier country and month."""

    def hll_sketch(column: str) -> str:
        # Hash first so that empty strings are counted; the sketch would skip them like nulls.
        return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {REGISTER_BITS})"

    sketch_df = orders.groupBy(
        "supplier_country", *named(month="trunc(order_date, 'month')")
    ).agg(
        *named(
            orders="count(*)",
            products=hll_sketch("product_id"),
            suppliers=hll_sketch("supplier_id"),
        )
    )
    return with_columns(sketch_df, month=format_year_month("month"))


def roll_up_sketches(sketch_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts per country by month, year and 'all'."""
    periods = with_columns(
        sketch_df, period="explode(array(month, left(month, 4), 'all'))"
    )
    return periods.groupBy("supplier_country", "period").agg(
        *named(
            order_count="sum(orders)",
            approx_products="hll_sketch_estimate(hll_union_agg(products))",
            approx_suppliers="hll_sketch_estimate(hll_union_agg(suppliers))",
        )
    )


def freight_quantiles(orders: DataFrame) -> DataFrame:
    """Compute min, max and estimated ``QUANTILES`` of positive shipping costs per mode and year."""
    percentiles = ", ".join(map(str, QUANTILES.values()))
    cost_stats = (
        orders.filter("shipping_cost > 0")
        .groupBy("shipping_mode", *named(calendar_year="year(order_date)"))
        .agg(
            *named(
                order_count="count(*)",
                min_cost="min(shipping_cost)",
                max_cost="max(shipping_cost)",
                found=f"""percentile_approx(
                    double(shipping_cost), array({percentiles}), {QUANTILE_ACCURACY})""",
            )
        )
    )
    # Clamp to the exact range: the sketch stores doubles, so very large costs can round outside it.
    estimates = {
        name: f"greatest(least(try_cast(found[{index}] AS DECIMAL(18, 4)), max_cost), min_cost)"
        for index, name in enumerate(QUANTILES)
    }
    return with_columns(cost_stats, **estimates).drop("found")
