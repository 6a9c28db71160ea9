"""Weekly demand forecasts for a catalogue in which most products have intermittent demand.

A forecast is the product's level (its exponentially smoothed recent demand) times a carry-over
factor for its demand pattern. A pattern combines the time since the last demand, the number of
weeks with demand, and whether the product is new. Each pattern's factor is estimated across all
products by rolling-origin backtesting over the full history.
"""

from datetime import date

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import date_literal
from freightloom.operators.joins import lookup_join
from freightloom.sources.scratch import materialize
from freightloom.warehouse.terms import IS_DEMAND

RECENT_WEEKS = 13
SMOOTHING = 0.3
# Shrink each carry-over factor toward 1, with a prior weight of this many products.
PRIOR_PRODUCTS = 5

_DEMAND_PATTERN_COLUMNS = ["silence", "regularity", "is_established"]


def forecast(orders: DataFrame, cut_off: date, weeks: int = 4) -> DataFrame:
    """Forecast ``weeks`` weeks from ``cut_off``, a Monday, for each product with recent demand.

    Each row also has the week's actual demand and a naive baseline: the demand in the last week
    before the cut-off.
    """
    if cut_off.weekday() != 0:
        raise ValueError("the cut-off must be a Monday")
    features = materialize(_build_origin_features(orders, cut_off, weeks))
    observed_ratio = f"sum(following) / {weeks} / sum(level)"
    shrunk_ratio = (
        f"1 + ({observed_ratio} - 1) * count(*) / (count(*) + {PRIOR_PRODUCTS})"
    )
    carry_overs = (
        features.filter("origin < 0")
        .groupBy(*_DEMAND_PATTERN_COLUMNS)
        .agg(*named(carry_over=shrunk_ratio))
    )
    current = lookup_join(
        features.filter("origin = 0"), carry_overs, _DEMAND_PATTERN_COLUMNS
    )
    return current.selectExpr(
        "*", "posexplode(actuals) AS (ahead, actual_units)"
    ).selectExpr(
        "product_id",
        f"date_add({date_literal(cut_off)}, 7 * ahead) AS week_start",
        "actual_units",
        "naive_units",
        "level * coalesce(carry_over, 1) AS forecast_units",
    )


def _build_origin_features(orders: DataFrame, cut_off: date, weeks: int) -> DataFrame:
    """Build features per active product at the cut-off (origin 0) and each backtest origin."""
    weekly_demand = (
        orders.filter(f"product_id IS NOT NULL AND {IS_DEMAND}")
        .groupBy(
            "product_id",
            *named(week=f"floor(datediff(order_date, {date_literal(cut_off)}) / 7)"),
        )
        .agg(*named(units="sum(quantity_ordered)"))
    )
    # Origins are spaced ``weeks`` apart, ending at the cut-off. Explode each week to every origin
    # whose lookback window or forecast horizon includes it.
    steps = (
        f"sequence(floor(week / {weeks}), floor((week + {2 * RECENT_WEEKS}) / {weeks}))"
    )
    with_origin = with_columns(
        weekly_demand, origin=f"explode(transform({steps}, step -> step * {weeks}))"
    )
    with_age = with_columns(with_origin.filter("origin <= 0"), age="origin - week")
    recent_filter = f"FILTER (WHERE age BETWEEN 1 AND {RECENT_WEEKS})"
    actuals = (
        f"sum(if(age = {-week_offset}, units, 0))" for week_offset in range(weeks)
    )
    features = with_age.groupBy("product_id", "origin").agg(
        *named(
            level=f"sum(units * {SMOOTHING}D * pow({1 - SMOOTHING}D, age - 1)) {recent_filter}",
            silence=f"ceil(log2(min(age) {recent_filter}))",
            regularity=f"floor(log2(count(*) {recent_filter}))",
            is_established=f"max(age) > {RECENT_WEEKS}",
            naive_units="sum(if(age = 1, units, 0))",
            following="sum(if(age <= 0, units, 0))",
            actuals=f"array({', '.join(actuals)})",
        )
    )
    return features.filter("level IS NOT NULL")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the model and naive RMSE summed over products, and total units."""
    product_metrics = forecasts.groupBy("product_id").agg(
        *named(
            model_error="sqrt(avg(pow(forecast_units - actual_units, 2)))",
            naive_error="sqrt(avg(pow(naive_units - actual_units, 2)))",
            forecast_units="sum(forecast_units)",
            actual_units="sum(actual_units)",
        )
    )
    sums = {
        name: f"sum({name})" for name in product_metrics.columns if name != "product_id"
    }
    return product_metrics.agg(*named(products="count(*)", **sums))
