"""Audit trail of the order values changed by cleaning."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns
from freightloom.warehouse.cleaning import clean_orders

_CODE_COLUMNS = (
    "order_status",
    "shipping_mode",
    "carrier_name",
    "customs_clearance_status",
)
_DATE_COLUMNS = ("order_date", "promised_delivery_date", "actual_delivery_date")
_IMPUTED_AMOUNT_COLUMNS = ("quantity_damaged", "shipping_cost")


def build_order_repair_log(
    raw_orders: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return one row per cleaned order and changed column, with old and new values as strings.

    Raw values are preserved in a struct column during cleaning to avoid a join back to the source.
    """
    orders_with_raw = with_columns(
        raw_orders,
        raw=f"struct({', '.join((*_CODE_COLUMNS, *_DATE_COLUMNS, *_IMPUTED_AMOUNT_COLUMNS))})",
    )
    stack_entries = [
        f"'{name}', raw.{name}, string({name})"
        for name in (*_CODE_COLUMNS, *_DATE_COLUMNS)
    ]
    stack_entries += [
        f"'{name}', string(NULL), CASE WHEN raw.{name} IS NULL THEN string(int({name})) END"
        for name in _IMPUTED_AMOUNT_COLUMNS
    ]
    unpivoted_df = clean_orders(orders_with_raw, products, suppliers).selectExpr(
        "load_seq",
        "order_id",
        f"stack({len(stack_entries)}, {', '.join(stack_entries)}) AS (column_name, old_value, new_value)",
    )
    changed_df = unpivoted_df.filter("old_value IS DISTINCT FROM new_value")
    return changed_df.select(
        "load_seq", "column_name", "order_id", "old_value", "new_value"
    )
