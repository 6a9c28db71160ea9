"""Repair invalid order dates and missing amounts: the default rule and two variants."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns

DEFAULT_PROMISE_DAYS = 7
DELIVERY_DATES = "struct(promised_delivery_date, actual_delivery_date)"

# The default repair applies only if the order and promised dates are set, or an amount is invalid.
_IS_REPAIRABLE = """(order_date IS NOT NULL AND promised_delivery_date IS NOT NULL
                     OR shipping_cost < 0 OR quantity_damaged > quantity_ordered)"""
_REPAIRED_PROMISE = f"""if(promised_delivery_date < order_date,
                           date_add(order_date, {DEFAULT_PROMISE_DAYS}), promised_delivery_date)"""
_DELIVERED_BEFORE_ORDER = "actual_delivery_date < order_date"

# The first pass fixes the promised date and the second the actual date, so a third is a no-op.
_PASSES_TO_CONVERGE = 2


def repair_order_dates(orders: DataFrame) -> DataFrame:
    """Reset dates before the order date: promised to a week after it, and actual to promised.

    Both update at once, so the actual date gets the original promised date and may stay too early.
    """
    return with_columns(
        orders,
        promised_delivery_date=_REPAIRED_PROMISE,
        actual_delivery_date=f"""if({_DELIVERED_BEFORE_ORDER} AND {_IS_REPAIRABLE},
                                    promised_delivery_date, actual_delivery_date)""",
    )


def fill_order_amounts(orders: DataFrame) -> DataFrame:
    """Fill a null damaged quantity or shipping cost with 0, on repairable orders only."""
    fill_exprs = {
        column: f"if({column} IS NULL AND {_IS_REPAIRABLE}, 0, {column})"
        for column in ("quantity_damaged", "shipping_cost")
    }
    return with_columns(orders, **fill_exprs)


def repair_chronologically(orders: DataFrame) -> DataFrame:
    """Repair each order's promised date, then its actual date, so neither precedes the order."""
    return with_columns(
        with_columns(orders, promised_delivery_date=_REPAIRED_PROMISE),
        actual_delivery_date=f"""if({_DELIVERED_BEFORE_ORDER},
                                    promised_delivery_date, actual_delivery_date)""",
    )


def repair_until_stable(orders: DataFrame) -> DataFrame:
    """Repeat the default repair until it converges, in a single scan.

    Adds ``passes``, the number of passes that changed the row, and the ``still_early`` flag.
    """
    repaired = with_columns(orders, passes="0")
    for _ in range(_PASSES_TO_CONVERGE):
        repaired = with_columns(
            repair_order_dates(with_columns(repaired, _before=DELIVERY_DATES)),
            passes=f"passes + int(_before != {DELIVERY_DATES})",
        )
    return with_columns(
        repaired, still_early=f"({_DELIVERED_BEFORE_ORDER}) IS TRUE"
    ).drop("_before")
