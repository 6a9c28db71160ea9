"""Staging tables with surrogate keys, and the product, supplier and date dimensions."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import calendar_attributes, date_range
from freightloom.functions.numbers import case_when
from freightloom.functions.text import surrogate_key
from freightloom.schemas import ORDER_COLUMNS, PRODUCT_FIELDS, SUPPLIER_FIELDS

# Dimension attributes, in column order after the surrogate and business keys.
PRODUCT_ATTRIBUTES = (
    "product_name",
    "product_category",
    "product_sub_category",
    "brand_name",
    "unit_cost",
    "unit_price",
    "is_perishable",
    "storage_requirement",
    "reorder_point",
    "safety_stock_level",
    "lead_time_days",
    "weight_kg",
    "dimensions_cm",
    "price_tier",
    "margin_category",
)
SUPPLIER_ATTRIBUTES = (
    "supplier_name",
    "supplier_category",
    "supplier_country",
    "supplier_city",
    "supplier_rating",
    "contract_status",
    "payment_terms",
    "risk_score",
    "minimum_order_quantity",
    "lead_time_variance_days",
    "risk_category",
    "supplier_tier",
)

# Tier labels and their thresholds. The last tier has no threshold and is the default.
PRICE_TIER_THRESHOLDS = {
    "Budget Tier": "50",
    "Mid-Range Tier": "250",
    "Premium Tier": None,
}
MARKUP_THRESHOLDS = {
    "High Margin Profile": "0.4",
    "Medium Margin Profile": "0.15",
    "Low Margin Profile": None,
}
RISK_TIER_THRESHOLDS = {
    "Low Risk Tier": "25",
    "Medium Risk Operational Tier": "65",
    "High Strategic Risk Tier": None,
}
DELIVERY_RATE_THRESHOLDS = {
    "Elite Gold Vendor": "0.96",
    "Standard Silver Vendor": "0.88",
    "Restricted Bronze Vendor": None,
}

PRODUCT_KEY = f"{surrogate_key('product_id')} AS product_sk"
SUPPLIER_KEY = f"{surrogate_key('supplier_id')} AS supplier_sk"


def _classify(thresholds: dict[str, str | None], condition: str) -> str:
    *labels, default = thresholds
    return case_when(
        {label: condition.format(thresholds[label]) for label in labels}, default
    )


def price_tier(price: str) -> str:
    return _classify(PRICE_TIER_THRESHOLDS, f"{price} < {{}}")


def margin_category(price: str, cost: str) -> str:
    """Classify by markup on cost. Multiplying instead of dividing keeps the comparison exact."""
    return _classify(
        MARKUP_THRESHOLDS, f"{cost} > 0 AND {price} - {cost} > {{}} * {cost}"
    )


def risk_category(score: str) -> str:
    return _classify(RISK_TIER_THRESHOLDS, f"{score} <= {{}}")


def supplier_tier(on_time: str, out_of: str = "1") -> str:
    """Classify by on-time rate, given as a fraction or, to avoid rounding, as two counts."""
    return _classify(DELIVERY_RATE_THRESHOLDS, f"{on_time} >= {{}} * {out_of}")


class StagingView(NamedTuple):
    """A staging view, defined as a projection and filter over a cleaned table."""

    table: str
    columns: tuple[str, ...]
    condition: str = "true"

    def of(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition).selectExpr(*self.columns)

    def sql(self, source: str) -> str:
        return f"SELECT {', '.join(self.columns)} FROM {source} WHERE {self.condition}"


STAGING_VIEWS = {
    "stage_products": StagingView(
        "clean_products",
        (
            PRODUCT_KEY,
            *(field.name for field in PRODUCT_FIELDS[:-1]),
            SUPPLIER_KEY,
            "supplier_id",
        ),
    ),
    "stage_suppliers": StagingView(
        "clean_suppliers", (SUPPLIER_KEY, *(field.name for field in SUPPLIER_FIELDS))
    ),
    "stage_orders": StagingView(
        "clean_orders",
        (*ORDER_COLUMNS[:3], PRODUCT_KEY, SUPPLIER_KEY, *ORDER_COLUMNS[3:]),
        "order_date IS NOT NULL",
    ),
}


def stage_products(products: DataFrame) -> DataFrame:
    return STAGING_VIEWS["stage_products"].of(products)


def stage_suppliers(suppliers: DataFrame) -> DataFrame:
    return STAGING_VIEWS["stage_suppliers"].of(suppliers)


def stage_orders(orders: DataFrame, *, dated_only: bool = True) -> DataFrame:
    view = STAGING_VIEWS["stage_orders"]
    return view.of(orders) if dated_only else orders.selectExpr(*view.columns)


def dim_products(products: DataFrame) -> DataFrame:
    classified = with_columns(
        products,
        price_tier=price_tier("unit_price"),
        margin_category=margin_category("unit_price", "unit_cost"),
    )
    return classified.selectExpr(PRODUCT_KEY, "product_id", *PRODUCT_ATTRIBUTES)


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    classified = with_columns(
        suppliers,
        risk_category=risk_category("risk_score"),
        supplier_tier=supplier_tier("on_time_delivery_rate"),
    )
    return classified.selectExpr(SUPPLIER_KEY, "supplier_id", *SUPPLIER_ATTRIBUTES)


def order_date_bounds(orders: DataFrame, date_column: str = "order_date") -> DataFrame:
    return orders.agg(
        *named(first_date=f"min({date_column})", last_date=f"max({date_column})")
    )


def dim_date(orders: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Build one row per day from the first order date to the last; empty if all dates are null."""
    dates = order_date_bounds(orders, date_column).selectExpr(
        f"explode({date_range('first_date', 'last_date')}) AS date_sk"
    )
    return with_columns(dates, **calendar_attributes("date_sk"))
