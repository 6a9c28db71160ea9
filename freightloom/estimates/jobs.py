"""Approximate aggregation and sampling jobs."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.estimates import sketches
from freightloom.operators.frequent import heavy_values
from freightloom.operators.sampling import stratified_sample
from freightloom.sources.scratch import materialize
from freightloom.sources.store import Store
from freightloom.sources.tables import open_tables
from freightloom.warehouse.tables import Warehouse
from freightloom.warehouse.terms import IS_ON_TIME


def approx_distinct_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct products and suppliers per country and period from stored sketches."""
    orders = Warehouse.open(spark, input_dir).dated_orders("supplier_country")
    sketch_df = Store(spark, output_dir).stored(
        "monthly_sketches", sketches.monthly_sketches(orders)
    )
    return sketches.roll_up_sketches(sketch_df)


def approx_freight_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of shipping cost per mode and year."""
    return sketches.freight_quantiles(Warehouse.open(spark, input_dir).dated_orders())


def approx_heavy_products(
    spark: SparkSession, input_dir: str, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find heavy-hitter products in the raw orders, before cleaning and joins."""
    orders = open_tables(spark, input_dir)["raw_orders"]
    return heavy_values(orders, "product_id", share, error)


def stratified_audit_sample(
    spark: SparkSession, input_dir: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Draw a reproducible, weighted audit sample of orders, stratified by country and year."""
    strata = ["supplier_country", "calendar_year"]
    orders = Warehouse.open(spark, input_dir).dated_orders(*strata)
    population = materialize(
        orders.selectExpr("order_id", *strata, f"{IS_ON_TIME} IS TRUE AS is_on_time")
    )
    return stratified_sample(population, strata, "order_id", size, seed).selectExpr(
        "order_id",
        *strata,
        "stratum_size AS stratum_orders",
        "sample_weight",
        "is_on_time",
    )
