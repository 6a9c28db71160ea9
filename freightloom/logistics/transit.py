"""Transit times, service levels, backlog aging and order status history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import date_literal
from freightloom.functions.numbers import (
    case_when,
    cast_money,
    safe_divide,
    share_of_rows,
)
from freightloom.functions.text import trim_lower
from freightloom.operators import ordered
from freightloom.warehouse.terms import (
    IS_ACTIVE,
    IS_DEMAND,
    IS_HELD_IN_CUSTOMS,
    IS_ON_TIME,
)

_AGING_BUCKETS = {
    "no_promise": "days_overdue IS NULL",
    "not_due": "days_overdue <= 0",
    "1_30": "days_overdue <= 30",
    "31_90": "days_overdue <= 90",
}


def compute_transit_percentiles(orders: DataFrame) -> DataFrame:
    """Compute exact percentiles of transit days per mode, with and without customs disruption.

    Orders are pre-aggregated into a histogram, so each group has only one row per transit time.
    """
    group_keys = ["shipping_mode", "customs_disrupted"]
    delivered = with_columns(
        orders.filter("actual_delivery_date >= order_date"),
        customs_disrupted=IS_HELD_IN_CUSTOMS,
        days="datediff(actual_delivery_date, order_date)",
        delay="nullif(greatest(datediff(actual_delivery_date, promised_delivery_date), 0), 0)",
    )
    histogram = delivered.groupBy(*group_keys, "days").agg(
        *named(orders="count(*)", late="count(delay)", delay="sum(delay)")
    )
    return histogram.groupBy(*group_keys).agg(
        *named(
            order_count="sum(orders)",
            p50_days="percentile(days, 0.5, orders)",
            p90_days="percentile(days, 0.9, orders)",
            p99_days="percentile(days, 0.99, orders)",
            max_days="max(days)",
            late_orders="sum(late)",
            mean_days_late=safe_divide("sum(delay)", "sum(late)"),
        )
    )


def compute_service_levels(orders: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute on-time in-full (OTIF) rates for orders with known dates and received quantity.

    An order is in full when the undamaged units received cover the quantity ordered. In
    ``unit_fill_rate``, a surplus on one order does not offset a shortfall on another.
    """
    undamaged_units = "bigint(quantity_received) - greatest(quantity_damaged, 0)"
    eligible_orders = with_columns(
        orders.filter(
            f"{IS_DEMAND} AND {IS_ON_TIME} IS NOT NULL AND quantity_received IS NOT NULL"
        ),
        filled=f"least(greatest({undamaged_units}, 0), quantity_ordered)",
    )
    return eligible_orders.groupBy(*group_keys).agg(
        *named(
            judged_orders="count(*)",
            on_time_rate=share_of_rows(IS_ON_TIME),
            in_full_rate=share_of_rows("filled = quantity_ordered"),
            on_time_in_full_rate=share_of_rows(
                f"{IS_ON_TIME} AND filled = quantity_ordered"
            ),
            unit_fill_rate="sum(filled) / sum(quantity_ordered)",
        )
    )


def backlog_aging(orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate active orders by supplier and days-overdue bucket. Requires ``unit_cost``."""
    as_of_expr = date_literal(as_of)
    backlog = with_columns(
        orders.filter(f"{IS_ACTIVE} AND (order_date > {as_of_expr}) IS NOT TRUE"),
        days_overdue=f"datediff({as_of_expr}, promised_delivery_date)",
        units="greatest(coalesce(bigint(quantity_ordered), 0) - coalesce(quantity_received, 0), 0)",
    )
    return backlog.groupBy(
        "supplier_id", *named(age_band=case_when(_AGING_BUCKETS, "over_90"))
    ).agg(
        *named(
            order_count="count(*)",
            open_units="sum(units)",
            open_value=cast_money("coalesce(sum(units * unit_cost), 0)"),
            oldest_order_date="min(order_date)",
        )
    )


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Collapse the order change log into consecutive periods of unchanged status per order."""
    sort_keys = ["changed_at", "change_seq"]
    statuses = (
        changes.filter("order_id IS NOT NULL")
        .selectExpr(
            "order_id", *sort_keys, f"{trim_lower('order_status')} AS order_status"
        )
        .distinct()
    )
    blocks = ordered.assign_range_blocks(statuses, ["order_id"], sort_keys)
    return ordered.find_consecutive_runs(
        blocks, ["order_id"], sort_keys, "order_status"
    ).selectExpr(
        "order_id",
        "int(run_no) AS period_no",
        "order_status",
        "run_length AS changes",
        "run_start AS valid_from",
        "next_start AS valid_to",
        "bigint(next_start - run_start) AS seconds_in_status",
    )
