"""Jobs that return cleaned tables, star schema tables and their extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freightloom.functions.columns import with_columns
from freightloom.operators.frames import union_with_source_label
from freightloom.sources.store import Store
from freightloom.sources.tables import InputTables, open_tables
from freightloom.warehouse import audit, cleaning, dimensions, order_repair
from freightloom.warehouse.price_history import build_price_periods
from freightloom.warehouse.tables import Warehouse
from freightloom.warehouse.terms import IS_ACTIVE, IS_ON_TIME
from freightloom.warehouse.views import create_temp_views

WIDE_FACT_COLUMNS = (
    "order_id",
    "date_sk",
    "order_status",
    "quantity_ordered",
    "gross_expected_revenue",
    "binary_is_on_time",
    "disruption_financial_loss",
)
WIDE_ATTRIBUTES = (
    "product_category",
    "brand_name",
    "price_tier",
    "margin_category",
    "supplier_country",
    "supplier_tier",
    "risk_category",
    "financial_period_code",
    "is_weekend_flag",
)
_ORDER_DATES = ("order_date", "promised_delivery_date", "actual_delivery_date")


def clean_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate products, standardize text and repair amounts, lead times and weights."""
    return Warehouse.open(spark, input_dir).products


def clean_suppliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate suppliers, standardize text, repair invalid scores and impute missing values."""
    return Warehouse.open(spark, input_dir).suppliers


def clean_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate orders, standardize codes, repair dates and drop product or supplier orphans."""
    return Warehouse.open(spark, input_dir).orders


def clean_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one snapshot per known product and day, with null and negative counts set to 0."""
    return Warehouse.open(spark, input_dir).inventory


def clean_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate delivery incidents, keeping the first loaded report."""
    return Warehouse.open(spark, input_dir).incidents


def stage_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cleaned products with surrogate keys for the product and its default supplier."""
    return dimensions.stage_products(clean_products(spark, input_dir))


def stage_suppliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cleaned suppliers with their surrogate key."""
    return dimensions.stage_suppliers(clean_suppliers(spark, input_dir))


def stage_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cleaned, dated orders with product and supplier surrogate keys."""
    return dimensions.stage_orders(clean_orders(spark, input_dir))


def dim_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the product dimension, with a price tier and a margin category."""
    return Warehouse.open(spark, input_dir).dim_products


def dim_suppliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the supplier dimension, with a risk category and a tier by reported on-time rate."""
    return Warehouse.open(spark, input_dir).dim_suppliers


def dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date dimension, covering every day from the first cleaned order to the last."""
    return Warehouse.open(spark, input_dir).dim_date


def fact_supply_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fact table: dated orders at order-incident grain, with prices, transit and stock."""
    return Warehouse.open(spark, input_dir).fact


def order_grain_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fact table at order grain, so orders with multiple incidents count once."""
    return Warehouse.open(spark, input_dir).order_grain_fact()


def orphan_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count all fact rows and those with no matching product, supplier or date dimension row."""
    warehouse = Warehouse.open(spark, input_dir)
    dims = {
        "dim_products": warehouse.dim_products,
        "dim_suppliers": warehouse.dim_suppliers,
    }
    if warehouse.holds("dim_date"):
        dims["dim_date"] = warehouse.dim_date
    return audit.orphan_audit(warehouse.weighted_fact(), dims)


def publish_star_views(
    spark: SparkSession, input_dir: str, deployments: int = 2
) -> DataFrame:
    """Deploy the seven SQL views, then read each by name and count its rows and non-null values.

    By default the views are deployed twice to check that they can be safely replaced on upgrade.
    """
    warehouse = Warehouse.open(spark, input_dir)
    view_names = create_temp_views(warehouse)
    for _ in range(deployments - 1):
        create_temp_views(warehouse)
    return audit.non_null_counts(
        {name: spark.table(name) for name in view_names}
    ).selectExpr("table_name AS view_name", "column_name", "row_count", "filled_rows")


def active_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders that are neither delivered nor cancelled, for operational dashboards."""
    active = clean_orders(spark, input_dir).filter(IS_ACTIVE)
    return Store(spark, output_dir).stored("active_orders", active)


def star_wide_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    attributes: Sequence[str] = WIDE_ATTRIBUTES,
) -> DataFrame:
    """Write a denormalized reporting table of all fact rows with selected dimension attributes."""
    extract = Warehouse.open(spark, input_dir).fact_rows(
        *WIDE_FACT_COLUMNS, *attributes
    )
    return Store(spark, output_dir).stored("star_wide_extract", extract)


def combine_order_extracts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the raw orders and their change log by column name, keeping every row."""
    inputs = InputTables(spark, input_dir)
    extracts = {name: inputs[name] for name in ("raw_orders", "order_changes")}
    columns = ("extract_name", "load_seq", *extracts["order_changes"].columns)
    return union_with_source_label(extracts, "extract_name").selectExpr(*columns)


def product_price_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build cost and price validity periods from the product master and its change log."""
    inputs = InputTables(spark, input_dir)
    return build_price_periods(Warehouse(inputs).products, inputs["product_changes"])


def impute_variance_with_fallback(
    spark: SparkSession, input_dir: str, fallback: int = 0
) -> DataFrame:
    """Impute missing lead-time variance with the overall and per-country median, or a fallback."""
    return cleaning.impute_lead_time_variance(
        open_tables(spark, input_dir)["raw_suppliers"], fallback
    )


def chronological_order_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repair all dates before the order date, and flag differences from the default repair."""
    dates = order_repair.DELIVERY_DATES
    orders = (
        Warehouse.open(spark, input_dir)
        .unrepaired_orders()
        .filter("order_date IS NOT NULL")
    )
    baseline = order_repair.repair_order_dates(
        with_columns(orders, loaded=dates)
    ).selectExpr("order_id", "order_date", "loaded.*", f"{dates} AS by_default")
    return order_repair.repair_chronologically(baseline).selectExpr(
        "order_id",
        *_ORDER_DATES,
        f"int({IS_ON_TIME}) AS binary_is_on_time",
        f"{dates} != by_default AS differs_from_default",
    )


def repair_dates_until_stable(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's dates after repeated repairs converge, with the number of passes."""
    converged = order_repair.repair_until_stable(
        Warehouse.open(spark, input_dir).unrepaired_orders()
    )
    return converged.select(
        "load_seq", "order_id", *_ORDER_DATES, "passes", "still_early"
    )
