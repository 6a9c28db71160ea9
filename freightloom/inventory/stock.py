"""Per-product stock metrics derived from daily inventory snapshots."""

from datetime import date

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import date_literal, format_year_month
from freightloom.functions.numbers import case_when, cast_money, safe_divide
from freightloom.operators.dedup import keep_first
from freightloom.warehouse.cleaning import clean_inventory

AVAILABLE_UNITS = "(bigint(stock_on_hand) - stock_allocated)"
POSITION_UNITS = f"({AVAILABLE_UNITS} + stock_in_transit)"
STOCK_COUNTS = ("stock_on_hand", "stock_allocated", "stock_in_transit")
PRODUCT_DATE_WINDOW = "PARTITION BY product_id ORDER BY snapshot_date"
CROSSED_REORDER_POINT = "position_units <= reorder_point AND (previous_position_units <= reorder_point) IS NOT TRUE"

# Evaluated in order; the first matching rule determines a product's health status.
_HEALTH_RULES = {
    "stockout": f"{AVAILABLE_UNITS} <= 0",
    "below_safety": f"{AVAILABLE_UNITS} < safety_stock_level",
    "reorder": f"{POSITION_UNITS} <= reorder_point",
    "overstock": "stock_on_hand > maximum_capacity_stock",
}


def drop_null_keys(inventory: DataFrame) -> DataFrame:
    """Drop snapshots with a null ``product_id`` or ``snapshot_date``."""
    return inventory.filter("product_id IS NOT NULL AND snapshot_date IS NOT NULL")


def clean_snapshots_with_repair_flag(
    raw_inventory: DataFrame, products: DataFrame
) -> DataFrame:
    """Clean snapshots and drop null keys; ``count_repaired`` flags stock imputed as 0."""
    flagged = with_columns(
        raw_inventory, count_repaired="(stock_on_hand >= 0) IS NOT TRUE"
    )
    return drop_null_keys(clean_inventory(flagged, products))


def classify_stock_health(
    inventory: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Classify each stocked product by its latest snapshot up to ``as_of``, regardless of age."""
    as_of_sql = date_literal(as_of)
    snapshots = drop_null_keys(inventory).filter(f"snapshot_date <= {as_of_sql}")
    with_age = with_columns(snapshots, age_days=f"datediff({as_of_sql}, snapshot_date)")
    product_attrs = products.select(
        "product_id", "unit_cost", "safety_stock_level", "reorder_point"
    )
    latest = keep_first(with_age, ["product_id"], ["age_days"]).join(
        product_attrs, "product_id"
    )
    return latest.select(
        "product_id",
        "snapshot_date",
        "age_days",
        *named(
            available_units=AVAILABLE_UNITS,
            position_units=POSITION_UNITS,
            stock_value=cast_money("stock_on_hand * unit_cost"),
            health=case_when(_HEALTH_RULES, "ok"),
        ),
    )


def forward_fill_snapshots(inventory: DataFrame) -> DataFrame:
    """Forward-fill each snapshot daily until the product's next snapshot."""
    intervals = with_columns(
        drop_null_keys(inventory),
        days=f"coalesce(datediff(lead(snapshot_date) OVER ({PRODUCT_DATE_WINDOW}), snapshot_date), 1)",
    )
    return with_columns(intervals, offset="explode(sequence(0, days - 1))").selectExpr(
        "product_id",
        "date_add(snapshot_date, offset) AS stock_date",
        "snapshot_date AS source_date",
        *STOCK_COUNTS,
        "days_of_supply_remaining",
        "offset > 0 AS is_filled",
    )


def stockout_episodes(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Group consecutive stockout days into episodes.

    Expects the output of ``clean_snapshots_with_repair_flag`` and orders with an order date.
    """
    flagged = with_columns(
        snapshots,
        has_next_day=f"lead(snapshot_date) OVER ({PRODUCT_DATE_WINDOW}) <=> date_add(snapshot_date, 1)",
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    stockout_days = with_columns(
        flagged.filter("stock_on_hand = 0"),
        run=f"unix_date(snapshot_date) - row_number() OVER ({PRODUCT_DATE_WINDOW})",
    )
    order_counts = orders.groupBy(
        "product_id", *named(snapshot_date="order_date")
    ).count()
    episodes = (
        stockout_days.join(order_counts, ["product_id", "snapshot_date"], "left")
        .groupBy("product_id", "run")
        .agg(
            *named(
                start_date="min(snapshot_date)",
                end_date="max(snapshot_date)",
                duration_days="int(count(*))",
                repaired_days="int(count_if(count_repaired))",
                recovered="bool_and(has_next_day)",
                orders_placed="coalesce(sum(count), 0)",
            )
        )
    )
    return episodes.drop("run")


def compute_daily_usage(snapshots: DataFrame) -> DataFrame:
    """Drop repaired snapshots and add ``used``, the daily usage since the previous snapshot.

    Expects the output of ``clean_snapshots_with_repair_flag``. Usage is inferred from decreases in
    stock. It is null where stock increased, because a receipt masks the usage.
    """
    decrease = f"(lag(stock_on_hand) OVER ({PRODUCT_DATE_WINDOW}) - stock_on_hand)"
    gap_days = (
        f"datediff(snapshot_date, lag(snapshot_date) OVER ({PRODUCT_DATE_WINDOW}))"
    )
    valid_snapshots = snapshots.filter("NOT count_repaired")
    daily_usage = f"CASE WHEN {decrease} >= 0 THEN {decrease} / {gap_days} END"
    return with_columns(
        valid_snapshots, used=daily_usage, day_no="unix_date(snapshot_date)"
    )


def compute_days_of_supply_errors(
    snapshots: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute the monthly bias and mean absolute error of the reported days of supply.

    Actual days of supply is stock divided by mean daily usage over the next ``window_days``,
    excluding days with a receipt. Neither value is capped. Only snapshots with stock and a reported
    value are compared; those with no observed usage afterwards count as ``unknown_cover`` instead.
    """
    forward_window = f"""PARTITION BY product_id ORDER BY day_no
                 RANGE BETWEEN 1 FOLLOWING AND {int(window_days)} FOLLOWING"""
    usage_rates = with_columns(
        compute_daily_usage(snapshots), pace=f"avg(used) OVER ({forward_window})"
    )
    errors = with_columns(
        usage_rates.filter("stock_on_hand > 0 AND days_of_supply_remaining >= 0"),
        error=f"double(days_of_supply_remaining) - {safe_divide('stock_on_hand', 'pace')}",
    )
    return errors.groupBy(
        *named(financial_period_code=format_year_month("snapshot_date"))
    ).agg(
        *named(
            snapshots="count(error)",
            unknown_cover="count_if(error IS NULL)",
            bias_days="avg(error)",
            mean_error_days="avg(abs(error))",
        )
    )


def compute_month_end_value(
    inventory: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute closing stock at cost and order-based turnover per month and category."""
    closing_stock = (
        drop_null_keys(inventory)
        .groupBy("product_id", *named(month="trunc(snapshot_date, 'month')"))
        .agg(*named(closing="max_by(stock_on_hand, snapshot_date)"))
    )
    monthly_orders = orders.groupBy(
        "product_id", *named(month="trunc(order_date, 'month')")
    ).agg(*named(ordered="sum(quantity_ordered)"))
    totals = (
        closing_stock.join(monthly_orders, ["product_id", "month"], "left")
        .join(
            products.select("product_id", "product_category", "unit_cost"), "product_id"
        )
        .groupBy(
            *named(financial_period_code=format_year_month("month")), "product_category"
        )
        .agg(
            *named(
                product_count="count(*)",
                closing_units="sum(closing)",
                closing_value=cast_money("sum(closing * unit_cost)"),
                goods_cost=cast_money("coalesce(sum(ordered * unit_cost), 0)"),
            )
        )
    )
    return with_columns(totals, turnover=safe_divide("goods_cost", "closing_value"))


def with_previous_position(positions: DataFrame) -> DataFrame:
    return with_columns(
        positions,
        previous_date=f"lag(snapshot_date) OVER ({PRODUCT_DATE_WINDOW})",
        previous_position_units=f"lag(position_units) OVER ({PRODUCT_DATE_WINDOW})",
    )


def reorder_alerts(positions: DataFrame) -> DataFrame:
    """Return snapshots where ``position_units`` has just dropped to or below ``reorder_point``."""
    return with_previous_position(positions).filter(CROSSED_REORDER_POINT)
