"""Cleaning rules for the five source tables.

Each step takes and returns a DataFrame. Columns without a rule pass through unchanged.
"""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns
from freightloom.functions.dates import parse_date_prefix
from freightloom.functions.text import trim_lower, title_case, trim_upper
from freightloom.operators.dedup import keep_first, keep_first_sifted
from freightloom.operators.imputation import impute_median
from freightloom.operators.joins import SaltingStrategy
from freightloom.operators.orphans import drop_orphans
from freightloom.schemas import BUSINESS_KEYS, TEXT
from freightloom.warehouse.order_repair import fill_order_amounts, repair_order_dates

# Defaults for missing or invalid values, as SQL literals.
DEFAULTS = {
    "storage_requirement": "'ambient'",
    "unit_cost": "0",
    "unit_price": "0",
    "lead_time_days": "7",
    "weight_kg": "1",
    "payment_terms": "'NET 30'",
    "supplier_rating": "3",
    "risk_score": "50",
    "on_time_delivery_rate": "0.85",
    "minimum_order_quantity": "100",
    "customs_clearance_status": "'not_applicable'",
    "stock_on_hand": "0",
    "stock_allocated": "0",
    "stock_in_transit": "0",
}

LOAD_RUN = "load_run"


def load_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that define load order. Only multi-run tables have ``LOAD_RUN``."""
    return [LOAD_RUN, "load_seq"] if LOAD_RUN in df.columns else ["load_seq"]


def date_text_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if field.name.endswith("_date") and field.dataType == TEXT
    ]


def read_dates(df: DataFrame) -> DataFrame:
    """Parse string date columns; blank and unparseable values become null."""
    return with_columns(
        df, **{column: parse_date_prefix(column) for column in date_text_columns(df)}
    )


def deduplicate_by_load_order(
    df: DataFrame, table: str, *, sifted: bool = False
) -> DataFrame:
    """Parse dates and keep the first loaded row per business key, even if it is incomplete.

    Parsing first makes different formats of the same date match and reduces shuffle size. With
    ``sifted``, rows with a unique key skip the shuffle.
    """
    deduplicate = keep_first_sifted if sifted else keep_first
    return deduplicate(read_dates(df), BUSINESS_KEYS[table], load_order_columns(df))


def _replace_invalid_with_defaults(df: DataFrame, **conditions: str) -> DataFrame:
    """Set each column to its default where its condition is false or null."""
    repaired = {
        name: f"if({is_valid}, {name}, {DEFAULTS[name]})"
        for name, is_valid in conditions.items()
    }
    return with_columns(df, **repaired)


def _coalesce_default(column: str) -> str:
    return f"coalesce({column}, {DEFAULTS[column]})"


def standardize_products(products: DataFrame) -> DataFrame:
    return with_columns(
        products,
        product_name="trim(product_name)",
        product_category=trim_lower("product_category"),
        product_sub_category=trim_lower("product_sub_category"),
        brand_name=trim_upper("brand_name"),
        storage_requirement=trim_lower(_coalesce_default("storage_requirement")),
    )


def repair_products(products: DataFrame) -> DataFrame:
    return _replace_invalid_with_defaults(
        products,
        unit_cost="unit_cost >= 0",
        unit_price="unit_price >= 0",
        lead_time_days="lead_time_days >= 0",
        weight_kg="weight_kg > 0",
    )


def clean_products(raw: DataFrame, *, sifted: bool = False) -> DataFrame:
    return repair_products(
        standardize_products(
            deduplicate_by_load_order(raw, "raw_products", sifted=sifted)
        )
    )


def standardize_suppliers(suppliers: DataFrame) -> DataFrame:
    return with_columns(
        suppliers,
        supplier_name="trim(supplier_name)",
        supplier_category=trim_lower("supplier_category"),
        supplier_country=trim_upper("supplier_country"),
        supplier_city=title_case("trim(supplier_city)"),
        contract_status=trim_lower("contract_status"),
        payment_terms=trim_upper(_coalesce_default("payment_terms")),
    )


def repair_suppliers(suppliers: DataFrame) -> DataFrame:
    """Replace out-of-range scores with the midpoint of their scale. Null scores stay null."""
    return _replace_invalid_with_defaults(
        suppliers,
        supplier_rating="(supplier_rating BETWEEN 1 AND 5) IS NOT FALSE",
        risk_score="(risk_score BETWEEN 0 AND 100) IS NOT FALSE",
        on_time_delivery_rate="on_time_delivery_rate IS NOT NULL",
        minimum_order_quantity="minimum_order_quantity IS NOT NULL",
    )


def clean_suppliers(raw: DataFrame) -> DataFrame:
    suppliers = repair_suppliers(
        standardize_suppliers(deduplicate_by_load_order(raw, "raw_suppliers"))
    )
    return impute_median(suppliers, "lead_time_variance_days")


def impute_lead_time_variance(raw: DataFrame, fallback: int = 0) -> DataFrame:
    """Impute missing supplier lead-time variance with both the overall and per-country median."""
    reported = standardize_suppliers(
        deduplicate_by_load_order(raw, "raw_suppliers")
    ).selectExpr(
        "supplier_id",
        "supplier_country",
        "lead_time_variance_days AS reported_days",
        "lead_time_variance_days AS overall_days",
        "lead_time_variance_days AS country_days",
    )
    overall_imputed = impute_median(reported, "overall_days", fallback=fallback)
    return with_columns(
        impute_median(overall_imputed, "country_days", within=["supplier_country"]),
        country_days=f"coalesce(country_days, {int(fallback)})",
        country_source="""CASE WHEN reported_days IS NOT NULL THEN 'reported'
                               WHEN country_days IS NOT NULL THEN 'median' ELSE 'fallback' END""",
    )


def standardize_orders(orders: DataFrame) -> DataFrame:
    return with_columns(
        orders,
        order_status=trim_lower("order_status"),
        shipping_mode=trim_lower("shipping_mode"),
        carrier_name=trim_upper("carrier_name"),
        customs_clearance_status=trim_lower(
            _coalesce_default("customs_clearance_status")
        ),
    )


def repair_orders(orders: DataFrame) -> DataFrame:
    """Apply all row-level rules: standardize codes, repair dates and fill missing amounts."""
    return fill_order_amounts(repair_order_dates(standardize_orders(orders)))


def drop_orphan_orders(
    orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    spread: SaltingStrategy,
    *,
    strict: bool = False,
) -> DataFrame:
    """Drop orders with an unknown product or supplier. Master tables may be raw or cleaned."""
    for master, key in ((products, "product_id"), (suppliers, "supplier_id")):
        orders = drop_orphans(orders, master, key, strict=strict, spread=spread)
    return orders


def clean_orders(
    raw: DataFrame, products: DataFrame, suppliers: DataFrame, *, strict: bool = False
) -> DataFrame:
    orders = repair_orders(deduplicate_by_load_order(raw, "raw_orders"))
    return drop_orphan_orders(
        orders, products, suppliers, SaltingStrategy(raw, "order_id"), strict=strict
    )


def repair_inventory(snapshots: DataFrame) -> DataFrame:
    return _replace_invalid_with_defaults(
        snapshots,
        stock_on_hand="stock_on_hand >= 0",
        stock_allocated="stock_allocated >= 0",
        stock_in_transit="stock_in_transit >= 0",
    )


def clean_inventory(raw: DataFrame, products: DataFrame) -> DataFrame:
    # Deduplication leaves one row per product and day, so the join has no hot keys.
    snapshots = repair_inventory(deduplicate_by_load_order(raw, "raw_inventory"))
    return drop_orphans(snapshots, products, "product_id")


def clean_incidents(raw: DataFrame, *, sifted: bool = False) -> DataFrame:
    return deduplicate_by_load_order(raw, "raw_incidents", sifted=sifted)
